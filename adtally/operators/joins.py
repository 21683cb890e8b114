"""Joins that broadcast based on measured size and otherwise split skewed keys.

Catalyst knows the size of a join side read directly from files, so this library never adds a hint
in that case. The size of a derived side is unknown until it is computed, and by then adaptive query
execution (AQE) has already shuffled the large side. Derived sides are therefore materialized and
measured first.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.storage.scratch import checkpoint

BROADCAST_BYTES_SETTING = "spark.adtally.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20
CHUNK_ROWS_SETTING = "spark.adtally.chunkRows"
DEFAULT_CHUNK_ROWS = 100_000

_HASH_ENTRY_BYTES = 32
_KEY_BYTES = 8


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` fits the broadcast threshold. It should be cheap to scan again."""
    size_df = df.selectExpr(
        f"sum(octet_length(to_json(struct(*))) + {_HASH_ENTRY_BYTES})"
    )
    return (size_df.first()[0] or 0) <= _get_broadcast_threshold(df.sparkSession)


def keys_fit_broadcast(spark: SparkSession, num_keys: int) -> bool:
    """Check whether ``num_keys`` 64-bit keys fit the broadcast threshold."""
    return num_keys * (_KEY_BYTES + _HASH_ENTRY_BYTES) <= _get_broadcast_threshold(
        spark
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def choose_join_strategy(df: DataFrame) -> str:
    """Return the join hint for a checkpointed DataFrame: broadcast if small, otherwise merge.

    The sort-merge join shuffles both sides again, which lets AQE split skewed keys across
    multiple tasks.
    """
    return "broadcast" if fits_broadcast(df) else "merge"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and add a join hint based on its measured size."""
    checkpointed_df = checkpoint(df)
    return checkpointed_df.hint(choose_join_strategy(checkpointed_df))


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = (
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    )
    joined_df = left_df.join(
        right_df.withColumnsRenamed(right_keys), reduce(operator.and_, conditions), how
    )
    return joined_df.drop(*right_keys.values())


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row.

    A window would process each group in a single task. Instead, the aggregates are combined
    map-side and joined back. The null-safe keys force a dedicated shuffle on both sides of that
    join, which is the plan shape AQE needs to split a skewed group.
    """
    return join_null_safe(df, df.groupBy(*keys).agg(*aggregates), keys)


def range_join(
    df: DataFrame,
    ranges_df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    bounds: tuple[Column, Column],
    how: str = "inner",
) -> DataFrame:
    """Join consecutively numbered rows, such as a file's lines, to the row describing their range.

    ``ranges_df`` should be checkpointed, and ``bounds`` gives each range's minimum and maximum
    ``position_col``. If ``ranges_df`` is too large to broadcast, each range is replicated once per
    chunk of positions and the chunk ID is added to the join key. This distributes large ranges
    evenly without replicating small ones.
    """
    if fits_broadcast(ranges_df):
        return df.join(F.broadcast(ranges_df), list(keys), how)
    chunk_rows = int(
        df.sparkSession.conf.get(CHUNK_ROWS_SETTING, str(DEFAULT_CHUNK_ROWS))
    )

    def get_chunk_id(position: Column) -> Column:
        return F.call_function("div", position, F.lit(chunk_rows))

    chunked_ranges_df = ranges_df.withColumn(
        "_chunk", F.explode(F.sequence(*map(get_chunk_id, bounds)))
    )
    chunked_df = df.withColumn("_chunk", get_chunk_id(F.col(position_col)))
    return chunked_df.join(
        chunked_ranges_df.hint("merge"), [*keys, "_chunk"], how
    ).drop("_chunk")
