"""Near-real-time daily campaign totals, with deduplication and a cutoff for late-arriving data.

Lateness is based on each row's load time rather than a watermark, so results do not depend on batch
sizes or restarts, and late rows go to a separate table instead of being dropped.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.measures import count_where, total
from adtally.functions.values import format_date, format_month
from adtally.operators.merging import add_totals
from adtally.storage.scratch import cached
from adtally.storage.stored_table import StoredTable
from adtally.streaming.runner import (
    open_daily_table,
    open_monthly_table,
    lookup_state,
    start_job,
)

OPEN_DAYS = 7

_DAY_KEY = ("month", "report_date", "campaign")


def start_closed_days(
    rows: DataFrame,
    folder: str,
    interval: str | None = None,
    open_days: int = OPEN_DAYS,
) -> StreamingQuery:
    """Start a stream that deduplicates by ``row_id`` and updates daily campaign totals.

    Rows loaded more than ``open_days`` days after their report date are counted separately.
    """
    day = format_date("report_date").alias("day")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        seen_table = open_daily_table(spark, folder, "seen_rows")
        if seen_table.has_applied(batch_id):
            return
        seen_ids = lookup_state(
            seen_table, batch_df.select("row_id", day), F.col("row_id")
        )
        with cached(
            batch_df.distinct().join(seen_ids, "row_id", "left_anti")
        ) as new_df:
            totals = open_monthly_table(spark, folder, "days")
            totals.merge(
                _aggregate_daily_totals(new_df),
                partial(add_totals, keys=_DAY_KEY),
                batch_id,
            )
            late_df = new_df.where(F.isnotnull("late_row")).select("late_row.*")
            StoredTable(spark, f"{folder}/late_rows").append(late_df, batch_id)
            # Commit the deduplication state last, so a retried batch treats the same rows as new.
            seen_table.append(new_df.select("row_id", day), batch_id)

    # Only late rows need every column, so prune the others to reduce shuffle size.
    is_late = F.datediff("loaded_at", "report_date") > open_days
    projected_df = rows.dropna(subset="report_date").select(
        "row_id",
        format_month("report_date").alias("month"),
        "report_date",
        "campaign",
        "impressions",
        "clicks",
        F.when(is_late, F.struct(*rows.columns)).alias("late_row"),
    )
    return start_job(projected_df, folder, write_batch, interval)


def read_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read on-time and late row counts and totals per day and campaign."""
    return open_monthly_table(spark, folder, "days").read().drop("month")


def read_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the deduplicated rows that arrived after the cutoff for their report date."""
    return StoredTable(spark, f"{folder}/late_rows").read()


def _aggregate_daily_totals(rows: DataFrame) -> DataFrame:
    is_late = F.isnotnull("late_row")
    return rows.groupBy(*_DAY_KEY).agg(
        count_where(~is_late).alias("row_count"),
        total("impressions", where=~is_late).alias("impressions"),
        total("clicks", where=~is_late).alias("clicks"),
        count_where(is_late).alias("late_rows"),
        total("impressions", where=is_late).alias("late_imps"),
    )
