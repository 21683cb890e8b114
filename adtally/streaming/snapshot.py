"""Incrementally update the monthly snapshot as rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adtally.jobs.stored_snapshot import SnapshotStore
from adtally.reports.snapshot import build_monthly_snapshot
from adtally.streaming.runner import start_aggregation


def start_snapshot(
    rows: DataFrame, footprint: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Run the batch snapshot query as a streaming aggregation and upsert the changed cells.

    State holds one entry per cell. There is no watermark, because late rows must always be counted.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        SnapshotStore(batch_df.sparkSession, f"{folder}/snapshot").put_cells(
            batch_df, batch_id
        )

    return start_aggregation(
        build_monthly_snapshot(rows, footprint), folder, write_batch, interval
    )


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current monthly snapshot."""
    return SnapshotStore(spark, f"{folder}/snapshot").cells()
