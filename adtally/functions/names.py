"""Normalize names for comparison, and convert column titles to import-safe field names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

# Replacements that convert a lowercased title to a field name. The order matters.
TITLE_REPLACEMENTS = (
    (".,", "_"),
    (",", "_"),
    ("(", ""),
    (")", ""),
    ("%", "percent"),
    (" - ", "_"),
    ("-", "_"),
    (" : ", "_"),
    (": ", " "),
    ("_:", " "),
    ("/", "_"),
    (" ", "_"),
)


def field_name(title: Column) -> Column:
    """The field name of a column title: ``Click Rate (%)`` gives ``click_rate_percent``."""
    name = F.lower(title)
    for old, new in TITLE_REPLACEMENTS:
        name = F.replace(name, F.lit(old), F.lit(new))
    return F.btrim(name, F.lit(ASCII_WHITESPACE))


def strip_commas_and_quotes(text: Column | str) -> Column:
    """Remove commas and double quotes. Market names are compared in this form."""
    return F.replace(F.replace(text, F.lit(",")), F.lit('"'))


def normalize_name(name: Column | str) -> Column:
    """Trim and lowercase a name so that its variants compare equal."""
    return F.lower(F.trim(name))
