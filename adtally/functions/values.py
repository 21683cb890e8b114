"""Strict number and date parsing, and helpers for reporting months.

A plain cast accepts padded numbers and partial dates; in a report those indicate corrupt data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_LENGTH = len("YYYY-MM")
DATE_LENGTH = len("YYYY-MM-DD")

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_one_byte(text: Column) -> Column:
    """Check for one-byte text, where a plain cast is strict. Most counters are a single digit."""
    return F.octet_length(text) == 1


def strict_integer(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 32-bit integer; null for anything else."""
    return F.when(
        is_one_byte(text) | text.rlike(_INTEGER_PATTERN), text.try_cast("int")
    )


def strict_date(text: Column) -> Column:
    """Parse a valid date in exact YYYY-MM-DD format; null for anything else."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def format_month(date_col: Column | str) -> Column:
    """Format a date as its reporting month, YYYY-MM."""
    return F.date_format(date_col, "yyyy-MM")


def format_date(date_col: Column | str) -> Column:
    """Format a date as YYYY-MM-DD."""
    return F.date_format(date_col, "yyyy-MM-dd")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first of its month, a cheaper grouping key than ``format_month``."""
    return F.trunc(date_col, "month")


def month_of_text(text: Column) -> Column:
    """Extract a date string's YYYY-MM prefix without validation; null if it is too short."""
    return F.when(F.length(text) >= MONTH_LENGTH, F.substring(text, 1, MONTH_LENGTH))


def timestamp_ntz_literal(text: str) -> Column:
    """Return a ``timestamp_ntz`` literal, comparable with load times in any session time zone."""
    return F.lit(text).cast("timestamp_ntz")


def array_median(values: Column) -> Column:
    """Return the exact median of a small array, or null if it is empty."""
    ordered = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(ordered, F.shiftright(size - 1, 1))
        + F.get(ordered, F.shiftright(size, 1))
    ) / 2


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range ``[low, high]``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
