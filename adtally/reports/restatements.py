"""Point-in-time and change history reports for late-arriving, duplicate and restated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.measures import add_counters
from adtally.functions.values import timestamp_ntz_literal
from adtally.operators.joins import broadcast_if_small
from adtally.operators.merging import latest_per_key
from adtally.operators.ordering import with_lag
from adtally.reports.snapshot import build_monthly_snapshot, sum_by_month
from adtally.schema import COUNTERS, FACT_KEY, FACT_VERSION, ORDERS

_CHANGE_MEASURES = {
    "imps_change": ("impressions",),
    "clks_change": ("clicks",),
    "orders_change": ORDERS,
}


def has_fact_key() -> Column:
    """Check that the date and placement ID are non-null. A null market is a valid key value."""
    return F.col("report_date").isNotNull() & F.col("placement_id").isNotNull()


def get_latest_versions(df: DataFrame) -> DataFrame:
    """Return the latest version of each fact. All columns are kept, so prune unused ones first."""
    return latest_per_key(df.where(has_fact_key()), FACT_KEY, FACT_VERSION)


def monthly_snapshot_as_of(
    df: DataFrame, footprint: DataFrame, cutoff: str
) -> DataFrame:
    """Build the monthly snapshot from the latest version of each fact loaded before ``cutoff``."""
    as_of_df = df.where(F.col("loaded_at") < timestamp_ntz_literal(cutoff)).select(
        *FACT_KEY, *FACT_VERSION, "campaign", "publisher", "buy_model", *COUNTERS
    )
    return build_monthly_snapshot(get_latest_versions(as_of_df), footprint)


def build_change_log(df: DataFrame) -> DataFrame:
    """Return one row per restatement of a fact, with the deltas from its previous version."""
    measures = (
        add_counters(*counters).alias(name)
        for name, counters in _CHANGE_MEASURES.items()
    )
    version = F.struct(*FACT_VERSION, *measures).alias("version")
    versions = _filter_restated_facts(df).select("fact", *FACT_KEY, version).distinct()
    restatements = with_lag(versions, "version", ["fact", *FACT_KEY]).where(
        "row_no > 1"
    )
    return restatements.select(
        "version.row_id",
        F.col("row_no").cast("int").alias("version_no"),
        F.col("previous.row_id").alias("previous_row_id"),
        F.datediff("version.loaded_at", "previous.loaded_at").alias("days_later"),
        *(
            F.expr(f"version.{name} - previous.{name}").alias(name)
            for name in _CHANGE_MEASURES
        ),
    )


def _filter_restated_facts(df: DataFrame) -> DataFrame:
    """Pre-filter to restated facts by key hash (``fact``). They are rare, so most rows skip the sort."""
    hashed_df = df.where(has_fact_key()).withColumn("fact", F.xxhash64(*FACT_KEY))
    is_restated = F.min("row_id") < F.max("row_id")
    restated_keys = (
        hashed_df.groupBy("fact")
        .agg(is_restated.alias("is_restated"))
        .where("is_restated")
    )
    return hashed_df.join(
        broadcast_if_small(restated_keys.select("fact")), "fact", "left_semi"
    )


def arrival_delay_distribution(df: DataFrame) -> DataFrame:
    """Count rows by month and arrival delay in days, with the cumulative share within each month."""
    dated_df = df.dropna(subset="report_date")
    lag_df = dated_df.withColumn("lag_days", F.datediff("loaded_at", "report_date"))
    lag_counts = sum_by_month(
        lag_df, ["lag_days"], F.count_distinct("row_id").alias("row_count")
    )
    month_window = Window.partitionBy("month")
    cumulative_count = F.sum("row_count").over(month_window.orderBy("lag_days"))
    return lag_counts.withColumn(
        "arrived_share", cumulative_count / F.sum("row_count").over(month_window)
    )


def publisher_history(df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each placement's publisher name, with validity dates."""
    daily_key = ["placement_id", "report_date"]
    valid_df = df.select(*daily_key, *FACT_VERSION, "publisher").dropna()
    placement_window = Window.partitionBy("placement_id").orderBy("report_date")
    return (
        latest_per_key(valid_df, daily_key, FACT_VERSION)
        .withColumn(
            "unchanged",
            F.col("publisher").eqNullSafe(F.lag("publisher").over(placement_window)),
        )
        .where("NOT unchanged")
        .select(
            "placement_id",
            F.row_number().over(placement_window).alias("version_no"),
            "publisher",
            F.col("report_date").alias("valid_from"),
            F.lead("report_date").over(placement_window).alias("valid_to"),
        )
    )
