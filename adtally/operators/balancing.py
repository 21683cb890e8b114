"""Choose partition counts where Spark's size-based partitioning misjudges the work per task.

Parsing a line is far more expensive than reading it, and opening an output file has a fixed cost
regardless of its size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000

# A shuffle pays off once a partition exceeds this multiple of the average rows per core,
_SKEW_FACTOR = 2
# unless the partition is small enough to process faster than the shuffle would take.
_MIN_REBALANCE_ROWS = 20_000
# It also pays off once the task count, and so the file count, exceeds this multiple of the target.
_EXCESS_TASK_FACTOR = 3


def count_rows_per_partition(df: DataFrame) -> DataFrame:
    """Count the ``rows`` in each partition. For Parquet, this reads only file metadata."""
    return df.groupBy(F.spark_partition_id()).agg(F.count("*").alias("rows"))


def suggest_partition_count(partition_sizes_df: DataFrame) -> int | None:
    """Suggest a partition count from per-partition ``rows``; ``None`` if no shuffle is needed."""
    total_rows, max_rows, num_partitions = (
        partition_sizes_df.agg(F.sum("rows"), F.max("rows"), F.count("*"))
        .fillna(0)
        .first()
    )
    cores = partition_sizes_df.sparkSession.sparkContext.defaultParallelism
    target_count = max(cores, math.ceil(total_rows / ROWS_PER_TASK))
    is_skewed = max_rows > max(_SKEW_FACTOR * total_rows / cores, _MIN_REBALANCE_ROWS)
    return (
        target_count
        if is_skewed or num_partitions > _EXCESS_TASK_FACTOR * target_count
        else None
    )


def get_write_partition_count(spark: SparkSession) -> int:
    """Return the number of tasks to use when writing to many partition directories."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
