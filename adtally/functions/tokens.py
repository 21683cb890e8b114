"""Lenient line tokenization, as used by the snapshot report job.

Tokens never contain commas or quotes, so ``"1,234"`` is a number. Empty values are dropped, which
shifts later tokens to the left. Parse cells instead when column positions must be preserved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value without inner quotes or carets: unquoted, or quoted with no comma next to either quote.
_SIMPLE_VALUE_PATTERN = r'(?:[^,"^]++|"(?!,)[^"^]++(?<!,)")'

# Replacing each match with its capture group removes quotes and non-delimiter commas.
_QUOTE_CLEANUP_PATTERN = r"""(?x)
    "                     # A quote goes. After it stays
    ( ,[^"]*+(?<=,)       # all text up to the next quote, if it starts and ends with a comma,
    | ,?                  # or else only a comma that touches the quote.
    )
    | ,(?=[^"])           # Any other comma goes, unless it touches the next quote.
"""


def split_tokens(line: Column) -> Column:
    """Split a line into non-empty tokens.

    A line without quotes is split on commas. Other lines are segmented wherever a comma is adjacent
    to a quote, and at every caret. A segment containing a quote becomes one token, with its commas
    and quotes removed; other segments are split on commas.
    """
    # Carets and line boundaries delimit segments exactly as an empty quoted value does.
    padded = F.concat(
        F.lit('",'), F.replace(line, F.lit("^"), F.lit(',"",')), F.lit(",")
    )
    unquoted = F.when(
        line.contains('"'), F.regexp_replace(padded, _QUOTE_CLEANUP_PATTERN, "$1")
    ).otherwise(line)
    return F.array_remove(F.split(unquoted, ","), "")


def keeps_its_places(line: Column) -> Column:
    """Return true only if each cell yields exactly one token. Most lines pass this fast check."""
    return line.rlike(rf"\A{_SIMPLE_VALUE_PATTERN}(?:,{_SIMPLE_VALUE_PATTERN})*+\z")
