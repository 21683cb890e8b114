"""Plans that build the snapshot report and its variants from the typed ad rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.ingest.market_list import build_footprint
from adtally.operators.filters import filter_equal, filter_month
from adtally.plans import sql_parts as sql
from adtally.plans.inputs import ad_rows, read_footprint
from adtally.reports import snapshot
from adtally.reports.footprint import compare_footprints, order_ratios
from adtally.reports.restatements import monthly_snapshot_as_of
from adtally.sources.tables import Warehouse, read_table


def snapshot_by_month(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Aggregate total and out-of-footprint delivery by month, campaign, publisher and buying model."""
    return snapshot.build_monthly_snapshot(
        ad_rows(spark, warehouse), read_footprint(spark, warehouse)
    )


SNAPSHOT_BY_MONTH_SQL = f"""
SELECT month, campaign, publisher, buy_model, {sql.MEASURES} FROM {sql.with_month_and_footprint_flag()} GROUP BY ALL
"""


def snapshot_all_months(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Build the snapshot with each campaign's lifetime totals repeated for every month it ran."""
    return snapshot.build_lifetime_snapshot(snapshot_by_month(spark, warehouse))


SNAPSHOT_ALL_MONTHS_SQL = f"""
SELECT ran.month, buys.*
FROM (SELECT DISTINCT {sql.MONTH} AS month, campaign FROM ad_rows) ran
JOIN (SELECT campaign, publisher, buy_model, {sql.MEASURES} FROM {sql.with_month_and_footprint_flag()} GROUP BY ALL) buys
    ON ran.campaign IS NOT DISTINCT FROM buys.campaign
"""


def snapshot_row_order(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Assign row numbers to the lifetime snapshot in report order."""
    return snapshot.number_in_print_order(ad_rows(spark, warehouse))


SNAPSHOT_ROW_ORDER_SQL = f"""
WITH seen AS (
    SELECT {sql.MONTH} AS month, campaign, publisher, buy_model,
        min(row_id) OVER (PARTITION BY {sql.MONTH}) AS month_seen,
        min(row_id) OVER (PARTITION BY campaign, publisher) AS publisher_seen,
        min(row_id) OVER (PARTITION BY campaign, publisher, buy_model) AS buy_seen
    FROM ad_rows)
SELECT month, ran.campaign, publisher, buy_model, row_number() OVER (
    ORDER BY month_seen, ran.campaign NULLS FIRST, publisher_seen, buy_seen) AS row_no
FROM (SELECT DISTINCT month, campaign, month_seen FROM seen) ran
JOIN (SELECT DISTINCT campaign, publisher, buy_model, publisher_seen, buy_seen FROM seen) buys
    ON ran.campaign IS NOT DISTINCT FROM buys.campaign
"""


def snapshot_subtotals(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Roll up the monthly snapshot with publisher, campaign and month subtotals and a grand total."""
    return snapshot.with_subtotals(snapshot_by_month(spark, warehouse))


SNAPSHOT_SUBTOTALS_SQL = f"""
SELECT (4 - bit_count(grouping(month, campaign, publisher, buy_model)))::INT AS depth,
    month, campaign, publisher, buy_model, {sql.MEASURES}
FROM {sql.with_month_and_footprint_flag()} GROUP BY ROLLUP (month, campaign, publisher, buy_model) HAVING count(*) > 0
"""


def snapshot_as_of(
    spark: SparkSession, warehouse: Warehouse, cutoff: str = "2015-01-15"
) -> DataFrame:
    """Build the monthly snapshot from the latest version of each fact loaded before ``cutoff``."""
    return monthly_snapshot_as_of(
        ad_rows(spark, warehouse), read_footprint(spark, warehouse), cutoff
    )


SNAPSHOT_AS_OF_SQL = f"""
WITH known AS (
    SELECT * FROM ad_rows WHERE loaded_at < '2015-01-15' AND {sql.HAS_FACT_KEY}
    QUALIFY {sql.IS_CURRENT})
SELECT month, campaign, publisher, buy_model, {sql.MEASURES}
FROM {sql.with_month_and_footprint_flag("known")} GROUP BY ALL
"""


def campaign_drilldown(
    spark: SparkSession,
    warehouse: Warehouse,
    campaign: str = "Fiber TV Always On",
    month: str = "2015-01",
    buy_model: str = "CPM",
) -> DataFrame:
    """Compute the snapshot metrics per placement for one campaign, month and buying model."""
    filtered_df = (
        ad_rows(spark, warehouse)
        .transform(filter_equal, "campaign", campaign)
        .transform(filter_equal, "buy_model", buy_model)
        .transform(filter_month, month)
    )
    return snapshot.footprint_totals(
        filtered_df, read_footprint(spark, warehouse), ["publisher", "placement_id"]
    )


CAMPAIGN_DRILLDOWN_SQL = f"""
SELECT publisher, placement_id, {sql.MEASURES} FROM {sql.with_month_and_footprint_flag()}
WHERE campaign = 'Fiber TV Always On' AND month = '2015-01' AND buy_model = 'CPM' GROUP BY ALL
"""


def footprint_metrics(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Compute the twelve summary metrics (total and out-of-footprint) across all rows."""
    return snapshot.footprint_totals(
        ad_rows(spark, warehouse), read_footprint(spark, warehouse)
    )


FOOTPRINT_METRICS_SQL = (
    f"SELECT {sql.MEASURES} FROM {sql.with_month_and_footprint_flag()}"
)


def in_out_order_ratios(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Compute the in-footprint to out-of-footprint ratio for each of the four order counters."""
    return order_ratios(ad_rows(spark, warehouse), read_footprint(spark, warehouse))


_ORDER_RATIOS = ", ".join(
    f"{sql.sum_or_zero(name, 'inside')} / nullif({sql.sum_or_zero(name, 'NOT inside')}, 0) AS {name}_ratio"
    for name in ("am_ct", "am_vt", "nc_ct", "nc_vt")
)
IN_OUT_ORDER_RATIOS_SQL = f"""
SELECT campaign, publisher, buy_model, {_ORDER_RATIOS} FROM {sql.with_month_and_footprint_flag()} GROUP BY ALL
"""


def campaigns_by_month(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return the campaigns that ran in each month, ranked by name in ascending order."""
    return snapshot.campaigns_per_month(ad_rows(spark, warehouse))


CAMPAIGNS_BY_MONTH_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY month ORDER BY campaign NULLS FIRST)::INT AS campaign_rank
FROM (SELECT DISTINCT {sql.MONTH} AS month, campaign FROM ad_rows)
"""


def footprint_change_impact(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Sum each campaign's impressions that the new market list moves into or out of the footprint."""
    old_footprint_df = build_footprint(read_table(spark, warehouse, "market_lines"))
    return compare_footprints(
        ad_rows(spark, warehouse), old_footprint_df, read_footprint(spark, warehouse)
    )


FOOTPRINT_CHANGE_IMPACT_SQL = f"""
SELECT campaign, {sql.sum_or_zero("impressions")} AS total_imps,
    {sql.sum_or_zero("impressions", "NOT was_inside")} AS old_out_imps,
    {sql.sum_or_zero("impressions", "NOT inside")} AS new_out_imps,
    {sql.sum_or_zero("impressions", "inside AND NOT was_inside")} AS gained_imps,
    {sql.sum_or_zero("impressions", "was_inside AND NOT inside")} AS lost_imps
FROM (SELECT *, coalesce({sql.bare("market")} IN {sql.LISTED_FOOTPRINT}, false) AS was_inside
      FROM {sql.with_month_and_footprint_flag()})
GROUP BY campaign
"""
