"""Row numbers, ranks, running totals and lags over groups of any size or a whole table.

A window sorts each group in a single task. These operators range-partition by the sort order,
process each range independently, and accumulate only one summary row per range across a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from adtally.storage.scratch import checkpoint

SortKeys = Sequence[Column | str]

_RANGE_KEY = ["_group", "_range"]
_HELPER_COLUMNS = (*_RANGE_KEY, "_rows_before", "_carried")


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: SortKeys,
    partition_by: Sequence[str] = (),
    data_type: str = "bigint",
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group, in the given order."""
    partitioned_df = _partition_by_range(df, order_by, partition_by)
    return partitioned_df.withColumn(
        output_col, _row_number(order_by).cast(data_type)
    ).drop(*_HELPER_COLUMNS)


def with_rank(
    df: DataFrame, output_col: str, order_by: SortKeys, data_type: str = "bigint"
) -> DataFrame:
    """Add a global 1-based rank. Ties share a rank and leave gaps, as in SQL ``RANK``."""
    rank = F.col("_rows_before") + F.rank().over(_within_range_window(order_by))
    return (
        _partition_by_range(df, order_by)
        .withColumn(output_col, rank.cast(data_type))
        .drop(*_HELPER_COLUMNS)
    )


def with_running_total(
    df: DataFrame, value_col: str, order_by: SortKeys, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``row_no``, plus the inclusive ``running_total`` and ``group_total`` of ``value_col``."""
    partitioned_df = _partition_by_range(
        df,
        order_by,
        partition_by,
        _sum_of_earlier_ranges(F.sum(value_col)).alias("_carried"),
        F.sum(F.sum(value_col)).over(Window.partitionBy("_group")).alias("group_total"),
    )
    running_window = _within_range_window(order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    new_cols = {
        "row_no": _row_number(order_by),
        "running_total": F.col("_carried") + F.sum(value_col).over(running_window),
    }
    return partitioned_df.withColumns(new_cols).drop(*_HELPER_COLUMNS)


def with_lag(df: DataFrame, column: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Order each group by a column, and add ``row_no`` and the column's ``previous`` value."""
    previous_range_max = F.lag(F.max(column)).over(_across_ranges_window())
    partitioned_df = _partition_by_range(
        df, [column], partition_by, previous_range_max.alias("_carried")
    )
    new_cols = {
        "row_no": _row_number([column]),
        "previous": F.coalesce(
            F.lag(column).over(_within_range_window([column])), "_carried"
        ),
    }
    return partitioned_df.withColumns(new_cols).drop(*_HELPER_COLUMNS)


def top_n_per_group(
    df: DataFrame, rank_col: str, n: int, order_by: SortKeys, keys: Sequence[str]
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For ``n`` up to 1000, Spark also applies this form of rank filter before the shuffle, so each
    task shuffles at most ``n`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).where(F.col(rank_col) <= n)


def _partition_by_range(
    df: DataFrame,
    order_by: SortKeys,
    partition_by: Sequence[str] = (),
    *aggregates: Column,
) -> DataFrame:
    """Range-partition ``df`` and add each range's ID, row offset in its group, and aggregates."""
    # Range bounds are sampled, so checkpoint to keep them consistent across both uses below.
    partitioned_df = checkpoint(
        df.repartitionByRange(*partition_by, *order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_group": F.struct(F.lit(0), *partition_by),
            }
        )
    )
    row_offset = _sum_of_earlier_ranges(F.count("*")).alias("_rows_before")
    range_stats_df = partitioned_df.groupBy(*_RANGE_KEY).agg(row_offset, *aggregates)
    return partitioned_df.join(range_stats_df.hint("shuffle_hash"), _RANGE_KEY)


def _across_ranges_window() -> WindowSpec:
    return Window.partitionBy("_group").orderBy("_range")


def _sum_of_earlier_ranges(aggregate: Column) -> Column:
    preceding_window = _across_ranges_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    return F.coalesce(F.sum(aggregate).over(preceding_window), F.lit(0))


def _within_range_window(order_by: SortKeys) -> WindowSpec:
    return Window.partitionBy(*_RANGE_KEY).orderBy(*order_by)


def _row_number(order_by: SortKeys) -> Column:
    return F.col("_rows_before") + F.row_number().over(_within_range_window(order_by))
