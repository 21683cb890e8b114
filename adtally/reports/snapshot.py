"""Snapshot of total and out-of-footprint delivery by month, campaign, publisher and buying model.

All twelve measures are computed in a single pass that flags rows against the footprint and
aggregates them map-side. The other reports derive from the monthly snapshot, which is checkpointed
wherever it is reused to avoid rescanning the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.measures import footprint_sums, sum_columns
from adtally.functions.values import format_month, month_start
from adtally.operators.joins import join_null_safe, with_group_aggregates
from adtally.operators.ordering import with_row_number
from adtally.reports.footprint import flag_footprint
from adtally.schema import BUY_KEY, MEASURE_COLUMNS, SNAPSHOT_KEY
from adtally.storage.scratch import checkpoint

PRINT_ORDER = ("month_seen", "campaign", "publisher_seen", "buy_model_seen")


def sum_by_month(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Aggregate by ``month`` and ``keys``, formatting the month once per group instead of per row."""
    aggregated_df = df.groupBy(month_start("report_date").alias("month"), *keys).agg(
        *aggregates
    )
    return aggregated_df.withColumn("month", format_month("month"))


def footprint_totals(
    df: DataFrame, footprint: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the twelve measures per group. Without keys, empty input yields one row of zeros."""
    totals = flag_footprint(df, footprint).groupBy(*keys).agg(*footprint_sums())
    return totals if keys else totals.fillna(0)


def build_monthly_snapshot(df: DataFrame, footprint: DataFrame) -> DataFrame:
    """Aggregate the measures by month and ``BUY_KEY``. Accepts batch or streaming input."""
    return sum_by_month(flag_footprint(df, footprint), BUY_KEY, *footprint_sums())


def build_lifetime_snapshot(monthly_df: DataFrame) -> DataFrame:
    """Compute lifetime totals per ``BUY_KEY``, repeated for every month the campaign ran."""
    monthly_df = checkpoint(monthly_df)
    lifetime_df = monthly_df.groupBy(*BUY_KEY).agg(*sum_columns(*MEASURE_COLUMNS))
    return join_null_safe(
        monthly_df.select("month", "campaign").distinct(), lifetime_df, ["campaign"]
    )


def build_printable_snapshot(monthly_df: DataFrame) -> DataFrame:
    """Build the lifetime snapshot with ``PRINT_ORDER`` sort keys. Requires a ``first_seen`` column.

    Months are ordered by first occurrence, campaigns ascending within a month, and each campaign's
    publishers and their buying models by first occurrence. Measure columns are optional.
    """
    monthly_df = checkpoint(monthly_df)
    measures = [column for column in monthly_df.columns if column in MEASURE_COLUMNS]
    lifetime_df = monthly_df.groupBy(*BUY_KEY).agg(
        F.min("first_seen").alias("buy_model_seen"), *sum_columns(*measures)
    )
    lifetime_df = with_group_aggregates(
        lifetime_df,
        ["campaign", "publisher"],
        F.min("buy_model_seen").alias("publisher_seen"),
    )
    month_order = monthly_df.groupBy("month").agg(
        F.min("first_seen").alias("month_seen")
    )
    campaign_months = join_null_safe(
        monthly_df.select("month", "campaign").distinct(), month_order, ["month"]
    )
    return join_null_safe(campaign_months, lifetime_df, ["campaign"])


def number_in_print_order(df: DataFrame) -> DataFrame:
    """Return lifetime snapshot keys with a print-order ``row_no``, using ``row_id`` as input order."""
    monthly_df = sum_by_month(df, BUY_KEY, F.min("row_id").alias("first_seen"))
    numbered_df = with_row_number(
        build_printable_snapshot(monthly_df), "row_no", PRINT_ORDER
    )
    return numbered_df.select(*SNAPSHOT_KEY, "row_no")


def with_subtotals(
    aggregated_df: DataFrame, keys: Sequence[str] = SNAPSHOT_KEY
) -> DataFrame:
    """Add rollup subtotals for every prefix of ``keys``, including a grand total.

    ``depth`` is the number of grouping keys in use, which distinguishes rollup nulls from data nulls.
    Rolling up pre-aggregated data avoids expanding the large fact table.
    """
    depth = (len(keys) - F.bit_count(F.grouping_id())).alias("depth")
    measures = [column for column in aggregated_df.columns if column not in keys]
    return (
        aggregated_df.rollup(*keys)
        .agg(depth, *sum_columns(*measures))
        .select("depth", *keys, *measures)
    )


def campaigns_per_month(df: DataFrame) -> DataFrame:
    """List the campaigns that ran in each month, with ``campaign_rank`` in ascending name order."""
    campaign_months = sum_by_month(df, ["campaign"], F.count("*").alias("rows")).drop(
        "rows"
    )
    return with_row_number(
        campaign_months, "campaign_rank", ["campaign"], ["month"], "int"
    )
