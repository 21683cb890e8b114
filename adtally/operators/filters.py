"""Select rows by value, by month, or by membership in a list."""

from __future__ import annotations

import operator
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.schema import UnknownFieldError

_MAX_SCAN_RANGES = 32


def resolve_column(rows: DataFrame, name: str) -> Column:
    """Return the column with exactly this name, or raise ``UnknownFieldError``."""
    if name not in rows.columns:
        raise UnknownFieldError(name, rows.columns)
    return F.col("`" + name.replace("`", "``") + "`")


def filter_equal(rows: DataFrame, column: str, value: object) -> DataFrame:
    """Return the rows where ``column`` equals ``value``."""
    return rows.where(resolve_column(rows, column) == F.lit(value))


def filter_month(rows: DataFrame, month: str, column: str = "report_date") -> DataFrame:
    """Filter to a YYYY-MM month, using a date range that is pushed down to the Parquet scan."""
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", str(month)):
        raise ValueError(f"a month is written as YYYY-MM, not as {month}")
    first_day = F.lit(f"{month}-01").cast("date")
    return rows.where(
        resolve_column(rows, column).between(first_day, F.last_day(first_day))
    )


def filter_in_list(rows: DataFrame, value: Column, lookup_df: DataFrame) -> DataFrame:
    """Return the rows whose value is in the single-column ``lookup_df``. Nulls never match."""
    return rows.join(lookup_df.toDF("_listed"), value == F.col("_listed"), "left_semi")


def filter_not_in_list(
    rows: DataFrame, value: Column, lookup_df: DataFrame
) -> DataFrame:
    """Return the complement of ``filter_in_list``, including rows with a null value."""
    return rows.join(lookup_df.toDF("_listed"), value == F.col("_listed"), "left_anti")


def flag_in_list(
    rows: DataFrame, output_col: str, value: Column, lookup_df: DataFrame
) -> DataFrame:
    """Add a boolean column that flags whether the value is in ``lookup_df``, in a single pass."""
    distinct_lookup_df = lookup_df.toDF("_listed").distinct()
    joined_df = rows.join(distinct_lookup_df, value == F.col("_listed"), "left")
    return joined_df.withColumn(output_col, F.col("_listed").isNotNull()).drop(
        "_listed"
    )


def build_pushdown_filter(values_df: DataFrame, column: str) -> Column:
    """Build a data-skipping predicate from a few ranges that cover all values of ``column``."""
    partitioned_df = values_df.select(column).repartitionByRange(
        _MAX_SCAN_RANGES, column
    )
    ranges = (
        partitioned_df.groupBy(F.spark_partition_id())
        .agg(F.min(column), F.max(column))
        .collect()
    )
    predicates = (F.col(column).between(lower, upper) for _, lower, upper in ranges)
    return reduce(operator.or_, predicates, F.lit(False))
