"""Plans for pacing reports, which track delivery over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.plans import sql_parts as sql
from adtally.plans.inputs import ad_rows
from adtally.reports import pacing
from adtally.sources.tables import Warehouse

_DAYS = f"""days AS (
    SELECT campaign, report_date, {sql.sum_or_zero("impressions")} AS impressions,
        {sql.sum_or_zero("clicks")} AS clicks, coalesce(sum(media_cost), 0) AS spend
    FROM ad_rows WHERE report_date IS NOT NULL GROUP BY ALL)"""


def month_over_month_change(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Compute the month-over-month change in delivery per campaign and publisher."""
    return pacing.monthly_change(ad_rows(spark, warehouse))


MONTH_OVER_MONTH_CHANGE_SQL = f"""
WITH months AS (
    SELECT campaign, publisher, {sql.MONTH} AS month, {sql.sum_or_zero("impressions")} AS impressions,
        {sql.sum_or_zero(sql.ORDERS)} AS order_count, 12 * year(report_date) + month(report_date) AS n
    FROM ad_rows WHERE report_date IS NOT NULL GROUP BY ALL)
SELECT this.* EXCLUDE (n), past.impressions AS previous_imps, past.order_count AS previous_orders,
    if(previous_imps > 0, (this.impressions - previous_imps) / previous_imps, NULL) AS imps_growth
FROM months this LEFT JOIN months past ON past.n = this.n - 1
    AND past.campaign IS NOT DISTINCT FROM this.campaign
    AND past.publisher IS NOT DISTINCT FROM this.publisher
"""


def rolling_campaign_delivery(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return daily delivery per campaign with rolling 7-day, month-to-date and lifetime totals."""
    return pacing.rolling_totals(ad_rows(spark, warehouse))


_IN_WEEK = "this.report_date - past.report_date < 7"
_IN_MONTH = "past.report_date >= date_trunc('month', this.report_date)"
ROLLING_CAMPAIGN_DELIVERY_SQL = f"""
WITH {_DAYS}
SELECT this.campaign, this.report_date, this.impressions, this.clicks,
    {sql.sum_or_zero("past.impressions", _IN_WEEK)} AS imps_7d,
    {sql.sum_or_zero("past.impressions", _IN_MONTH)} AS imps_mtd,
    {sql.sum_or_zero("past.impressions")} AS imps_to_date,
    {sql.sum_or_zero("past.clicks", _IN_WEEK)} / nullif(imps_7d, 0) AS click_rate_7d
FROM days this JOIN days past
    ON past.campaign IS NOT DISTINCT FROM this.campaign AND past.report_date <= this.report_date
GROUP BY 1, 2, 3, 4
"""


def campaign_flights(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Find each campaign's flights (runs of consecutive delivery days) and the gaps between them."""
    return pacing.find_flights(ad_rows(spark, warehouse))


CAMPAIGN_FLIGHTS_SQL = f"""
WITH {_DAYS},
live AS (
    SELECT *, report_date - 1 - lag(report_date) OVER (
        PARTITION BY campaign ORDER BY report_date) AS pause
    FROM days WHERE campaign IS NOT NULL AND impressions > 0),
numbered AS (
    SELECT *, count(*) FILTER (pause IS DISTINCT FROM 0) OVER (
        PARTITION BY campaign ORDER BY report_date)::INT AS flight_no
    FROM live)
SELECT campaign, flight_no, min(report_date) AS start_date, max(report_date) AS end_date,
    sum(impressions)::BIGINT AS impressions, sum(spend)::DECIMAL(22, 2) AS spend,
    nullif(max(pause), 0)::INT AS pause_days
FROM numbered GROUP BY ALL
"""


def delivery_anomalies(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Detect days when a campaign's impressions are far above or below its trailing median."""
    return pacing.detect_anomalies(ad_rows(spark, warehouse))


DELIVERY_ANOMALIES_SQL = f"""
WITH {_DAYS}
SELECT this.campaign, this.report_date, this.impressions, median(past.impressions) AS baseline,
    if(this.impressions > baseline, 'spike', 'drop') AS kind
FROM days this JOIN days past
    ON past.campaign = this.campaign AND this.report_date - past.report_date BETWEEN 1 AND 28
GROUP BY 1, 2, 3
HAVING count(*) >= 7 AND baseline > 0 AND this.impressions NOT BETWEEN baseline / 4 AND baseline * 4
"""
