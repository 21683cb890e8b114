"""Exact-size sampling based on row key hashes, which is deterministic across task retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.operators.joins import broadcast_if_small, join_null_safe
from adtally.operators.ordering import top_n_per_group

SAMPLE_SIZE = 750

_MERGE_TASKS = 1024


def sample_exact(
    df: DataFrame, keys: Sequence[str], size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``size`` rows, or all rows if fewer. ``keys`` must form a unique key."""
    sort_keys = [F.xxhash64(F.lit(seed), *keys), *keys]
    # Each task keeps its own lowest hashes. Merge them in two stages so that no single task
    # receives the candidates from all the others.
    bucketed_df = df.withColumn("_merger", F.spark_partition_id() % _MERGE_TASKS)
    candidates_df = top_n_per_group(
        bucketed_df, "_rank", size, sort_keys, ["_merger"]
    ).drop("_merger", "_rank")
    return candidates_df.orderBy(*sort_keys).limit(size)


def sample_per_group(
    df: DataFrame, group_col: str, key_col: str, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``size`` distinct rows per group, keeping smaller groups in full.

    Rows with the same ``key_col`` must be exact duplicates. The added ``weight`` column is the
    number of rows that each sampled row represents.
    """
    group_sizes_df = df.groupBy(group_col).agg(F.count_distinct(key_col).alias("_rows"))
    key_hash = F.xxhash64(F.lit(seed), key_col)
    # The sample consists of the lowest hashes, so only shuffle and rank those below a threshold.
    # The probability that too few rows pass is below 1e-40 for any sample size.
    is_candidate = key_hash / 2.0**64 + 0.5 <= (2 * size + 250) / F.col("_rows")
    candidates_df = (
        join_null_safe(df, broadcast_if_small(group_sizes_df), [group_col])
        .where(is_candidate)
        .distinct()
    )
    sample_df = top_n_per_group(
        candidates_df, "_rank", size, [key_hash, key_col], [group_col]
    )
    weight = F.col("_rows") / F.least("_rows", F.lit(size))
    return sample_df.withColumn("weight", weight).drop("_rows", "_rank")


def is_sampled(
    group: Column,
    position: Column,
    row_count: Column,
    size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> Column:
    """Flag exactly ``size`` of a group's ``row_count`` consecutive positions, or all if fewer.

    The positions are split into ``size`` strata and one is sampled from each, so the predicate is
    evaluated per row without a sort or shuffle. Stratum sizes differ by at most one; a random
    starting offset still gives every row the same inclusion probability.
    """
    if size < 1:
        raise ValueError("a sample has at least one row")

    def get_stratum_start(stratum: Column) -> Column:
        return F.call_function("div", stratum * row_count + (size - 1), F.lit(size))

    row_count = F.greatest(row_count, F.lit(1))
    rotated_position = F.pmod(
        position + F.pmod(F.xxhash64(F.lit(seed), group), row_count), row_count
    )
    stratum = F.call_function("div", rotated_position * size, row_count)
    start = get_stratum_start(stratum)
    offset = F.pmod(
        F.xxhash64(F.lit(seed), group, stratum), get_stratum_start(stratum + 1) - start
    )
    return rotated_position == start + offset
