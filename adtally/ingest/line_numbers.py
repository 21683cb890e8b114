"""Assign global line numbers across a dataset, and look up lines by number."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.operators.filters import build_pushdown_filter
from adtally.operators.joins import choose_join_strategy
from adtally.operators.ordering import with_running_total
from adtally.sources.lines import LineSet
from adtally.storage.scratch import checkpoint

_BUCKET_LINES = 100_000


def with_line_index(line_set: LineSet) -> DataFrame:
    """Add a global zero-based ``line_index``, ordered by file and then by line.

    Only the files are sorted. Each index is computed from the file's offset and the line number.
    """
    index = F.col("lines_before") + F.col("line_no") - 1
    lines_with_offsets = line_set.join_files(with_line_offsets(line_set.files))
    return lines_with_offsets.select(
        "file_id", "line_no", index.alias("line_index"), "line"
    )


def get_lines_by_number(
    line_set: LineSet, line_numbers: DataFrame | Iterable[int]
) -> DataFrame:
    """Look up lines by their global one-based number ``n``. Out-of-range numbers are ignored.

    Accepts a list or DataFrame of any size. The numbers are first resolved to file locations,
    which are pushed down as a filter so that the scan skips blocks with no requested lines.
    """
    if not isinstance(line_numbers, DataFrame):
        arrow_table = pa.table({"n": pa.array(line_numbers, pa.int64())})
        line_numbers = line_set.lines.sparkSession.createDataFrame(arrow_table)
    locations = checkpoint(_places(line_set.files, line_numbers.toDF("n").distinct()))
    candidates = line_set.lines.where(
        build_pushdown_filter(locations, "file_id")
        & build_pushdown_filter(locations, "line_no")
    )
    matched_df = candidates.join(
        locations.hint(choose_join_strategy(locations)), ["file_id", "line_no"]
    )
    return matched_df.select("n", "file_id", "line_no", "line")


def _places(files: DataFrame, line_numbers: DataFrame) -> DataFrame:
    def to_bucket(line_number: Column) -> Column:
        return F.call_function("div", line_number, F.lit(_BUCKET_LINES))

    offset = F.col("lines_before")
    count = F.col("line_count")
    return (
        with_line_offsets(files)
        .withColumn(
            "bucket",
            F.explode(F.sequence(to_bucket(offset + 1), to_bucket(offset + count))),
        )
        .join(line_numbers.withColumn("bucket", to_bucket(F.col("n"))), "bucket")
        .withColumn("line_no", F.col("n") - offset)
        .where(F.col("line_no").between(1, count))
        .select("n", "file_id", "line_no")
    )


def with_line_offsets(files: DataFrame) -> DataFrame:
    """Return each file's ``line_count`` and ``lines_before``, its offset in ``file_id`` order."""
    offset = F.col("running_total") - F.col("line_count")
    running_totals = with_running_total(files, "line_count", ["file_id"])
    return running_totals.select("file_id", "line_count", offset.alias("lines_before"))
