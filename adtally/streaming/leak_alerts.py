"""Alert when most of a publisher's delivery over a sliding week falls outside the footprint."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.measures import sum_columns, total
from adtally.functions.values import format_month
from adtally.operators.merging import add_totals
from adtally.reports.footprint import flag_footprint
from adtally.storage.scratch import cached
from adtally.storage.stored_table import StoredTable
from adtally.streaming.runner import open_monthly_table, start_job

_WINDOW_KEY = ["publisher", "window_start", "month"]


@dataclass(frozen=True)
class LeakRule:
    """Alert thresholds for impression volume and out-of-footprint share over a ``days`` window."""

    days: int = 7
    min_impressions: int = 10_000
    max_share: float = 0.5

    def is_broken(self) -> Column:
        """Return a predicate that is true when a window's totals should trigger an alert."""
        impressions = F.col("total_imps")
        exceeds_max_share = F.col("out_imps") > impressions * self.max_share
        return exceeds_max_share & (impressions >= self.min_impressions)


DEFAULT_LEAK_RULE = LeakRule()


def start_leak_alerts(
    rows: DataFrame,
    footprint: DataFrame,
    folder: str,
    interval: str | None = None,
    rule: LeakRule = DEFAULT_LEAK_RULE,
) -> StreamingQuery:
    """Maintain the open alerts and log an event whenever one is raised or withdrawn.

    State is stored in a table with one row per publisher and window. Each batch overwrites only the
    affected month partitions. State never expires, since an arbitrarily late row can clear an alert.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        alerts = open_monthly_table(spark, folder, "alerts")
        if alerts.has_applied(batch_id):
            return
        with cached(_aggregate_sliding_windows(batch_df, rule.days)) as deltas:
            months = alerts.touched_by(deltas)
            previous = (
                alerts.read(months)
                if alerts.exists
                else _flag_leaking_windows(deltas.limit(0), rule)
            )
            updated = _flag_leaking_windows(
                add_totals(previous.drop("is_open"), deltas, _WINDOW_KEY), rule
            )
            events = _detect_alert_events(previous, updated).withColumn(
                "batch", F.lit(batch_id).cast("bigint")
            )
            StoredTable(spark, f"{folder}/events").append(events, batch_id)
            # Commit state last, so a batch retried before this point produces the same events.
            alerts.replace(updated, months, batch_id)

    flagged = flag_footprint(
        rows.dropna(subset=["report_date", "publisher"]), footprint
    )
    projected = flagged.select(
        "publisher", "report_date", "impressions", "in_footprint"
    )
    return start_job(projected, folder, write_batch, interval)


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the windows that currently have an open alert."""
    alerts = (
        open_monthly_table(spark, folder, "alerts")
        .read()
        .where("is_open")
        .drop("month", "is_open")
    )
    return alerts.withColumn("out_share", F.try_divide("out_imps", "total_imps"))


def read_alert_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``raised`` or ``withdrawn`` event with the window totals after its ``batch``."""
    return StoredTable(spark, f"{folder}/events").read().drop("month")


def _flag_leaking_windows(windows: DataFrame, rule: LeakRule) -> DataFrame:
    return windows.withColumn("is_open", rule.is_broken())


def _detect_alert_events(previous: DataFrame, updated: DataFrame) -> DataFrame:
    """Return the windows whose alert status changed, labeled ``raised`` or ``withdrawn``."""
    open_alerts = previous.where("is_open").select(
        *_WINDOW_KEY, F.lit(True).alias("was_open")
    )
    return (
        updated.join(open_alerts, _WINDOW_KEY, "left")
        .where(F.col("is_open") != F.isnotnull("was_open"))
        .withColumn("event", F.when(F.col("is_open"), "raised").otherwise("withdrawn"))
        .drop("is_open", "was_open")
    )


def _aggregate_sliding_windows(rows: DataFrame, days: int) -> DataFrame:
    """Compute per-window deltas, pre-aggregating by day so that only daily totals are exploded."""
    report_date = F.col("report_date")
    return (
        rows.groupBy("publisher", report_date)
        .agg(
            total("impressions").alias("total_imps"),
            total("impressions", where=~F.col("in_footprint")).alias("out_imps"),
        )
        .withColumn(
            "window_start",
            F.explode(F.array(*(report_date - offset for offset in range(days)))),
        )
        .withColumn("month", format_month("window_start"))
        .groupBy(*_WINDOW_KEY)
        .agg(*sum_columns("total_imps", "out_imps"))
    )
