"""Strategies for merging changes into stored rows. All key comparisons are null-safe."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from adtally.functions.measures import sum_columns
from adtally.operators.joins import join_null_safe

# Sorting this many report rows uses about 100 MB of memory.
ROWS_PER_SORT = 300_000

_KEY_BUCKETS = 1024


def group_for_sort_aggregate(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys`` for struct aggregates, which Spark runs as a sort-based aggregation.

    Adds a hash of the keys, ``_key``, as the leading grouping column, so nearly all sort
    comparisons only need to compare one number.
    """
    return df.groupBy(F.xxhash64(*keys).alias("_key"), *keys)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate to the highest version per key. Hot keys are reduced before the shuffle."""
    value_cols = [column for column in df.columns if column not in (*keys, *version)]
    latest_df = group_for_sort_aggregate(df, keys).agg(
        F.max(F.struct(*version, *value_cols)).alias("_row")
    )
    return latest_df.select(*keys, "_row.*").select(*df.columns)


def upsert_latest(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    rows_per_task: int = ROWS_PER_SORT,
) -> DataFrame:
    """Upsert ``changes`` into ``stored``, keeping the highest version per key.

    ``stored`` must have unique keys. The rows are shuffled once, into key ranges small enough to
    sort in memory. The result is therefore clustered by the first key and can be written
    partitioned by that key without another shuffle.
    """
    bucket_counts_df = changes.groupBy(F.pmod(F.xxhash64(*keys), _KEY_BUCKETS)).count()
    num_changes, max_bucket_size = (
        bucket_counts_df.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    # Range partitioning cannot split a key, so deduplicate first if one is too large for a task.
    if max_bucket_size > num_changes / _KEY_BUCKETS + rows_per_task:
        changes = latest_per_key(changes, keys, version)
    parallelism = changes.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil((stored.count() + num_changes) / rows_per_task)
    )
    partitioned_df = stored.unionByName(changes).repartitionByRange(
        num_partitions, *keys
    )
    return latest_per_key(partitioned_df, keys, version)


def add_totals(stored: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the changes to the stored totals, summing every non-key column."""
    measure_cols = [column for column in stored.columns if column not in keys]
    return stored.unionByName(changes).groupBy(*keys).agg(*sum_columns(*measure_cols))


def overwrite_keys(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop the stored rows whose key appears in ``changes``, then append ``changes``."""
    return join_null_safe(stored, changes.select(*keys), keys, "left_anti").unionByName(
        changes
    )
