"""Running monthly campaign totals in which a restated row replaces its earlier version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.measures import add_counters
from adtally.functions.values import format_date, format_month
from adtally.operators.merging import add_totals, group_for_sort_aggregate
from adtally.reports.restatements import has_fact_key
from adtally.schema import FACT_KEY, FACT_VERSION, ORDERS
from adtally.storage.scratch import cached
from adtally.streaming.runner import (
    open_daily_table,
    open_monthly_table,
    lookup_state,
    start_job,
)

_TOTAL_KEY = ("month", "campaign")
_METRIC_COLUMNS = {
    "impressions": ("impressions",),
    "clicks": ("clicks",),
    "order_count": ORDERS,
}


def start_restated_totals(
    rows: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Add each fact's latest version to the totals and retract the version it supersedes."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        versions = open_daily_table(spark, folder, "versions")
        if versions.has_applied(batch_id):
            return
        state_df = lookup_state(versions, batch_df, F.xxhash64(*FACT_KEY))
        with cached(_find_changed_facts(state_df, batch_df)) as facts:
            open_monthly_table(spark, folder, "totals").merge(
                _compute_deltas(facts), _apply_deltas, batch_id
            )
            # Commit state last, so a batch retried before this point detects the same changes.
            versions.append(facts.select(*FACT_KEY, "day", "current.*"), batch_id)

    projected = rows.where(has_fact_key()).select(
        *FACT_KEY,
        format_date("report_date").alias("day"),
        *FACT_VERSION,
        "campaign",
        *(
            add_counters(*counters).alias(name)
            for name, counters in _METRIC_COLUMNS.items()
        ),
    )
    return start_job(projected, folder, write_batch, interval)


def read_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current fact count and metric totals per month and campaign."""
    return open_monthly_table(spark, folder, "totals").read()


def _find_changed_facts(state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return new or updated facts with their ``current`` and, if any, ``replaced`` versions."""
    version = F.struct(*FACT_VERSION, "campaign", *_METRIC_COLUMNS)
    combined = state_df.withColumn("known", F.lit(True)).unionByName(
        batch_df, allowMissingColumns=True
    )
    facts = group_for_sort_aggregate(combined, [*FACT_KEY, "day"]).agg(
        F.max(version).alias("current"),
        F.max(F.when(F.col("known"), version)).alias("replaced"),
    )
    return facts.where("current.row_id IS DISTINCT FROM replaced.row_id")


def _compute_deltas(facts: DataFrame) -> DataFrame:
    signed_versions = (
        facts.withColumn("month", format_month("report_date"))
        .selectExpr("month", "stack(2, 1, current, -1, replaced) AS (sign, version)")
        .where("version IS NOT NULL")
        .select("month", "sign", "version.*")
    )
    metric_sums = (
        F.sum(F.col("sign") * F.col(name)).alias(name) for name in _METRIC_COLUMNS
    )
    return signed_versions.groupBy(*_TOTAL_KEY).agg(
        F.sum("sign").alias("fact_count"), *metric_sums
    )


def _apply_deltas(totals: DataFrame, changes: DataFrame) -> DataFrame:
    return add_totals(totals, changes, _TOTAL_KEY).where("fact_count > 0")
