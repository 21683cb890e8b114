"""Shared helpers for reading input streams, starting streaming jobs and accessing their state.

Each job stores all of its data, including its checkpoint, in one folder on shared storage, and
resumes from that checkpoint on restart. Spark may then replay the last micro-batch, so every job
uses the batch ID to make its writes idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.operators.joins import keys_fit_broadcast
from adtally.session import overridden
from adtally.sources.tables import SCHEMAS
from adtally.storage.scratch import cached
from adtally.storage.stored_table import StoredTable

BatchWriter = Callable[[DataFrame, int], None]


def read_ad_row_stream(
    spark: SparkSession, landing_folder: str, **options: str | int
) -> DataFrame:
    """Stream ad rows from Parquet files under a landing folder, recursively.

    Options, such as ``maxBytesPerTrigger``, are passed to Spark's file source.
    """
    reader = spark.readStream.schema(SCHEMAS["ad_rows"]).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(landing_folder)


def start_job(
    stream: DataFrame,
    folder: str,
    write_batch: BatchWriter,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that triggers every ``interval``, such as ``"5 minutes"``.

    Without an interval, the query processes all available data and then stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_aggregation(
    aggregated: DataFrame, folder: str, write_batch: BatchWriter, interval: str | None
) -> StreamingQuery:
    """Start a streaming aggregation in update mode. Each batch contains the groups that changed."""

    def write_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # State is only committed when the batch is fully evaluated, so do this even on replay.
            batch_df.count()
            # Spark disables adaptive execution in a stateful query's cloned session. The remaining
            # work is a batch query, which needs it to handle skewed keys and size its output files.
            with overridden(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": True}
            ):
                write_batch(batch_df, batch_id)

    return start_job(aggregated, folder, write_cached_batch, interval, "update")


def open_monthly_table(spark: SparkSession, folder: str, name: str) -> StoredTable:
    """Open a job table partitioned by ``month``."""
    return StoredTable(spark, f"{folder}/{name}", partition_by=["month"])


def open_daily_table(spark: SparkSession, folder: str, name: str) -> StoredTable:
    """Open a state table partitioned by ``day``, so a late row touches only its own partition."""
    return StoredTable(spark, f"{folder}/{name}", partition_by=["day"])


def lookup_state(
    table: StoredTable, batch_df: DataFrame, join_key: Column
) -> DataFrame:
    """Return a superset of the state rows that match a same-schema batch on a 64-bit join key.

    State with one entry per input row would outgrow the executors' state stores and must not be
    expired by a watermark, so it is stored in a table. Each batch reads only the affected
    partitions, and filters them with a semi join if its keys are small enough to broadcast.
    """
    if not table.exists:
        return batch_df.limit(0)
    partition_counts = table.touched_by(batch_df)
    state_df = table.read(partition_counts)
    if not keys_fit_broadcast(batch_df.sparkSession, sum(partition_counts.values())):
        return state_df
    batch_keys = F.broadcast(batch_df.select(join_key.alias("_key")))
    return state_df.join(batch_keys, join_key == F.col("_key"), "left_semi")
