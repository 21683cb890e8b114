"""Incrementally update the monthly snapshot table without reprocessing historical rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adtally.operators.merging import add_totals, overwrite_keys
from adtally.reports.snapshot import build_monthly_snapshot
from adtally.schema import SNAPSHOT_KEY
from adtally.storage.scratch import cached
from adtally.storage.stored_table import StoredTable


class SnapshotStore:
    """Snapshot table partitioned by month. Updates rewrite only the affected partitions.

    Each batch uses the footprint passed with it. To apply a new one to old rows, rebuild the table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = StoredTable(spark, folder, partition_by=["month"])

    def add_rows(self, ad_rows_df: DataFrame, footprint: DataFrame, batch: int) -> None:
        """Merge new or late-arriving rows in any batch order, skipping batches already applied."""
        with cached(build_monthly_snapshot(ad_rows_df, footprint)) as snapshot_df:
            self._table.merge(
                snapshot_df, partial(add_totals, keys=SNAPSHOT_KEY), batch
            )

    def put_cells(self, snapshot_df: DataFrame, batch: int) -> None:
        """Upsert snapshot rows by key. The input must be cached and hold complete totals."""
        self._table.merge(
            snapshot_df, partial(overwrite_keys, keys=SNAPSHOT_KEY), batch
        )

    def months_written_by(self, batch: int) -> set[str | None]:
        """Return the month partitions whose files were written by this batch."""
        return self._table.partitions(batch)

    def cells(self) -> DataFrame:
        """Read the snapshot. Filters on ``month`` benefit from partition pruning."""
        return self._table.read()
