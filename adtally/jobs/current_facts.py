"""Maintain a table with the latest version of each fact by upserting rows as they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adtally.functions.values import format_date
from adtally.operators.merging import upsert_latest
from adtally.reports.restatements import has_fact_key
from adtally.schema import FACT_KEY, FACT_VERSION
from adtally.storage.stored_table import StoredTable


class CurrentFactStore:
    """A fact table partitioned by day, with a quarantine for rows that have an incomplete key.

    The highest version is kept regardless of order, batching or duplicates, so merges are
    idempotent and can be replayed at any time. An interrupted merge preserves the previous state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._facts = StoredTable(
            spark, f"{folder}/facts", partition_by=["day"], rebalance=False
        )
        self._quarantine = StoredTable(spark, f"{folder}/quarantine")

    def merge(self, updates: DataFrame) -> None:
        """Upsert new and restated facts, rewriting only the affected day partitions.

        ``updates`` is read several times, so materialize it first if it is expensive or can change.
        """
        invalid_rows = updates.where(~has_fact_key()).distinct()
        if self._quarantine.exists:
            invalid_rows = invalid_rows.join(self.quarantine(), "row_id", "left_anti")
        self._quarantine.append(invalid_rows)
        valid_rows = updates.where(has_fact_key()).withColumn(
            "day", format_date("report_date")
        )
        self._facts.merge(
            valid_rows, partial(upsert_latest, keys=FACT_KEY, version=FACT_VERSION)
        )

    def facts(self) -> DataFrame:
        """Return one row per fact, with the same columns as the merged input."""
        return self._facts.read().drop("day")

    def quarantine(self) -> DataFrame:
        """Return the distinct rows that are missing a report date or placement."""
        return self._quarantine.read()
