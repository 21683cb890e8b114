"""Plans for the spend and performance reports used by media buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.plans import sql_parts as sql
from adtally.plans.inputs import ad_rows, read_footprint
from adtally.reports import performance
from adtally.sources.tables import Warehouse, read_table


def publisher_leak_ranking(
    spark: SparkSession, warehouse: Warehouse, top: int = 10
) -> DataFrame:
    """Return each month's top publishers by out-of-footprint impressions, with the wasted spend."""
    return performance.top_out_of_footprint_publishers(
        ad_rows(spark, warehouse), read_footprint(spark, warehouse), top
    )


PUBLISHER_LEAK_RANKING_SQL = f"""
SELECT month,
    row_number() OVER (PARTITION BY month ORDER BY out_imps DESC, publisher)::INT AS leak_rank,
    publisher, total_imps, out_imps, out_cost, out_imps / nullif(total_imps, 0) AS out_share
FROM (SELECT month, publisher, {sql.sum_or_zero("impressions")} AS total_imps,
          {sql.sum_or_zero("impressions", "NOT inside")} AS out_imps,
          coalesce(sum(media_cost) FILTER (NOT inside), 0)::DECIMAL(22, 2) AS out_cost
      FROM {sql.with_month_and_footprint_flag()} WHERE month IS NOT NULL AND publisher IS NOT NULL GROUP BY ALL)
WHERE out_imps > 0 QUALIFY leak_rank <= 10
"""


def campaign_funnel(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Build each campaign's impression-to-order funnel, inside and outside the footprint."""
    return performance.build_funnel(
        ad_rows(spark, warehouse), read_footprint(spark, warehouse)
    )


CAMPAIGN_FUNNEL_SQL = f"""
SELECT * EXCLUDE (view_orders), clicks / nullif(impressions, 0) AS click_rate,
    qualifications / nullif(impressions, 0) AS qualification_rate,
    order_count / nullif(qualifications, 0) AS close_rate,
    view_orders / nullif(order_count, 0) AS view_share
FROM (SELECT campaign, inside AS in_footprint, {sql.sum_or_zero("impressions")} AS impressions,
          {sql.sum_or_zero("clicks")} AS clicks, {sql.sum_or_zero(sql.QUALIFICATIONS)} AS qualifications,
          {sql.sum_or_zero(sql.ORDERS)} AS order_count,
          {sql.sum_or_zero(sql.add_counters("am_vt", "nc_vt"))} AS view_orders
      FROM {sql.with_month_and_footprint_flag()} GROUP BY ALL)
"""


def buy_model_costs(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Compute effective unit costs per month and buying model, including in-footprint CPM."""
    return performance.effective_prices(
        ad_rows(spark, warehouse), read_footprint(spark, warehouse)
    )


BUY_MODEL_COSTS_SQL = f"""
SELECT month, buy_model, coalesce(sum(media_cost), 0)::DECIMAL(22, 2) AS spend,
    1000 * spend / nullif(sum(impressions), 0) AS cost_per_thousand,
    1000 * spend / nullif(sum(impressions) FILTER (inside), 0) AS cost_per_thousand_inside,
    spend / nullif(sum(clicks), 0) AS cost_per_click,
    spend / nullif(sum({sql.ORDERS}), 0) AS cost_per_order
FROM {sql.with_month_and_footprint_flag()} GROUP BY month, buy_model
"""


def market_expansion_ranking(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Rank out-of-footprint markets by existing demand, measured in qualifications."""
    return performance.rank_expansion_candidates(
        ad_rows(spark, warehouse), read_footprint(spark, warehouse)
    )


MARKET_EXPANSION_RANKING_SQL = f"""
SELECT {sql.bare("market")} AS market, {sql.sum_or_zero("impressions")} AS impressions,
    {sql.sum_or_zero(sql.QUALIFICATIONS)} AS qualifications, {sql.sum_or_zero(sql.ORDERS)} AS order_count,
    count(DISTINCT campaign) AS campaigns,
    rank() OVER (ORDER BY qualifications DESC)::INT AS demand_rank
FROM {sql.with_month_and_footprint_flag()} WHERE NOT inside AND market IS NOT NULL GROUP BY 1
"""


def region_state_rollup(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Roll up delivery by region and state. Markets spanning several service areas count once."""
    return performance.regional_totals(
        ad_rows(spark, warehouse), read_table(spark, warehouse, "markets")
    )


REGION_STATE_ROLLUP_SQL = f"""
WITH homes AS (
    SELECT {sql.bare("dma")} AS name, region_name, state_code FROM markets
    WHERE region_name IS NOT NULL AND state_code IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY name ORDER BY count(*) DESC, region_name, state_code) = 1)
SELECT (2 - bit_count(grouping(region_name, state_code)))::INT AS depth, region_name, state_code,
    count(*) AS row_count, {sql.sum_or_zero("impressions")} AS impressions,
    {sql.sum_or_zero("clicks")} AS clicks, {sql.sum_or_zero(sql.ORDERS)} AS order_count
FROM ad_rows LEFT JOIN homes ON name = {sql.bare("market")}
GROUP BY ROLLUP (region_name, state_code) HAVING count(*) > 0
"""


def placement_spend_concentration(
    spark: SparkSession, warehouse: Warehouse, percent: int = 80
) -> DataFrame:
    """Return the top placements that together cover ``percent`` percent of each campaign's spend."""
    return performance.spend_concentration(ad_rows(spark, warehouse), percent)


PLACEMENT_SPEND_CONCENTRATION_SQL = """
SELECT campaign, placement_id, row_number() OVER ranked::INT AS spend_rank, spend,
    sum(spend) OVER ranked / sum(spend) OVER whole AS running_share
FROM (SELECT campaign, placement_id, sum(media_cost)::DECIMAL(22, 2) AS spend FROM ad_rows
      WHERE campaign IS NOT NULL AND placement_id IS NOT NULL GROUP BY ALL HAVING spend > 0)
WINDOW whole AS (PARTITION BY campaign),
    ranked AS (PARTITION BY campaign ORDER BY spend DESC, placement_id)
QUALIFY 5 * (sum(spend) OVER ranked - spend) < 4 * sum(spend) OVER whole
"""


def contested_delivery(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Measure each campaign's overlap with other campaigns on the same publisher, market and day."""
    return performance.campaign_overlap(ad_rows(spark, warehouse))


CONTESTED_DELIVERY_SQL = f"""
SELECT campaign, count(DISTINCT slot) AS slots,
    count(DISTINCT slot) FILTER (rivals > 0) AS contested_slots,
    {sql.sum_or_zero("impressions")} AS impressions,
    {sql.sum_or_zero("impressions", "rivals > 0")} AS contested_imps, max(rivals) AS max_rivals
FROM (SELECT *, (report_date, publisher, market) AS slot,
          count(DISTINCT campaign) OVER (PARTITION BY report_date, publisher, market) - 1 AS rivals
      FROM ad_rows
      WHERE impressions > 0 AND report_date IS NOT NULL
          AND campaign || publisher || market IS NOT NULL)
GROUP BY campaign
"""
