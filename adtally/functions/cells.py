"""Parse a line into strict CSV cells, preserving the positions of empty cells.

Spark's CSV reader needs one schema for all files and repairs bad quoting silently. Downloads differ
in layout and malformed lines must be reported, so lines are split with a regex instead. Splitting
preserves the quotes; only the cells that a job uses are unquoted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.functions.names import strip_commas_and_quotes
from adtally.functions.values import is_one_byte

# Match a comma followed by a well-formed quoted cell, a malformed quote or an unquoted cell.
# Possessive quantifiers keep matching linear and prevent stack overflows on long lines.
_CELL_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?![^,])|"|[^,]*+)'
_INTEGER_CELL_PATTERN = r'\A(?:[+-]?[0-9]++|",*+[+-]?,*+[0-9][0-9,]*+")\z'


def split_cells(line: Column) -> Column:
    """Split a line into raw cells, quotes included. Check ``is_broken`` before using them."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL_PATTERN), 1)


def is_broken(cells: Column) -> Column:
    """Check whether a quoted cell is unterminated or followed by anything but a comma."""
    return F.array_contains(cells, '"')


def is_empty(cell: Column) -> Column:
    """Check whether a cell is empty, quoted or not."""
    return cell.isin("", '""')


def cell_text(cell: Column) -> Column:
    """Return a cell's unquoted text, or null if it is empty."""
    inner = cell.substr(F.lit(2), F.length(cell) - 2)
    return (
        F.when(is_empty(cell), None)
        .when(cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
        .otherwise(cell)
    )


def cell_integer(cell: Column, data_type: str = "int") -> Column:
    """Parse a cell as an integer, allowing thousands separators; null if invalid or on overflow."""
    digits = F.when(is_one_byte(cell), cell).when(
        cell.rlike(_INTEGER_CELL_PATTERN), strip_commas_and_quotes(cell)
    )
    return digits.try_cast(data_type)


def get_cell_text(cells: Column, position: Column | int) -> Column:
    """Return the text at a zero-based position, or null if the line is malformed or too short."""
    return F.when(~is_broken(cells), cell_text(F.get(cells, position)))
