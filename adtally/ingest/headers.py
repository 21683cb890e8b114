"""Normalize and catalog the header rows of downloads, and detect schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.cells import cell_text, is_broken, split_cells
from adtally.functions.evaluation import evaluate_once
from adtally.functions.names import ASCII_WHITESPACE, field_name
from adtally.sources.metadata import Header

HEADER_LINE = 10


def parse_header_rows(lines: DataFrame, title_line: int = HEADER_LINE) -> DataFrame:
    """Parse each file's header row into ``titles`` and normalized ``names``, in cell order.

    An empty title becomes a null entry. Both arrays are null if the header row is malformed CSV.
    """
    cells = F.col("cells")
    trimmed_line = F.rtrim("line", F.lit(ASCII_WHITESPACE))
    return (
        lines.where(F.col("line_no") == title_line)
        .select("file_id", evaluate_once(split_cells(trimmed_line)).alias("cells"))
        .select(
            "file_id",
            F.when(~is_broken(cells), F.transform(cells, cell_text)).alias("titles"),
        )
        .withColumn("names", evaluate_once(F.transform("titles", field_name)))
    )


def first_position(names: Column | str, name: Column | str) -> Column:
    """Return the zero-based index of a name's first occurrence in an array, or -1 if absent."""
    return (F.array_position(names, name) - 1).cast("int")


def clean_headers(lines: DataFrame, title_line: int = HEADER_LINE) -> DataFrame:
    """Return each file header's ``field_count`` and comma-joined ``fields``; null if malformed."""
    return _get_non_empty_headers(lines, title_line).select(
        "file_id",
        F.array_size("names").alias("field_count"),
        F.array_join("names", ",").alias("fields"),
    )


def build_header_catalog(lines: DataFrame) -> DataFrame:
    """Return one row per file and non-empty title, with the first index of its field name."""
    name = F.get("names", "field_index")
    return (
        _get_non_empty_headers(lines)
        .select(
            "file_id", "names", F.posexplode("titles").alias("field_index", "title")
        )
        .select(
            "file_id",
            "field_index",
            "title",
            name.alias("field_name"),
            first_position("names", name).alias("first_index"),
        )
    )


def compare_headers(lines: DataFrame, expected: Header) -> DataFrame:
    """Classify each file's fields as ``same``, ``moved``, ``missing`` or ``extra``."""
    expected_names = F.lit(list(expected.names))
    expected_index = F.col("expected_index")
    file_index = F.col("file_index")
    status = (
        F.when(file_index < 0, "missing")
        .when(expected_index < 0, "extra")
        .when(expected_index == file_index, "same")
        .otherwise("moved")
    )
    return (
        _get_non_empty_headers(lines)
        .withColumn("field_name", F.explode(F.array_union(expected_names, "names")))
        .select(
            "file_id",
            "field_name",
            first_position(expected_names, F.col("field_name")).alias("expected_index"),
            first_position("names", F.col("field_name")).alias("file_index"),
        )
        .withColumn("status", status)
    )


def _get_non_empty_headers(
    lines: DataFrame, title_line: int = HEADER_LINE
) -> DataFrame:
    return parse_header_rows(lines, title_line).withColumns(
        {name: F.array_compact(name) for name in ("titles", "names")}
    )
