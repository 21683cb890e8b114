"""Plans for data quality reports on the typed ad rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from adtally.plans import sql_parts as sql
from adtally.plans.inputs import ad_rows
from adtally.reports import quality, restatements
from adtally.sources.tables import Warehouse, read_table

NAME_COLUMNS = ("campaign", "publisher", "placement", "buy_model", "market")


def name_column_profile(
    spark: SparkSession, warehouse: Warehouse, columns: Sequence[str] = NAME_COLUMNS
) -> DataFrame:
    """Profile the name columns for missing values, spelling variants, length and skew."""
    return quality.profile_text_columns(ad_rows(spark, warehouse), columns)


NAME_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count,
        count(*) FILTER (trim({name}, ' ') = '') AS blank_count,
        count(DISTINCT {name}) AS distinct_count,
        count(DISTINCT lower(trim({name}, ' '))) AS folded_count,
        max(length({name}))::INT AS max_length,
        first({name} ORDER BY alike DESC, {name}) AS top_value, nullif(max(alike), 0) AS top_count
    FROM (SELECT {name}, count({name}) OVER (PARTITION BY {name}) AS alike FROM ad_rows)"""
    for name in NAME_COLUMNS
)


def suspect_rows(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return one record for each data quality rule that a row violates."""
    return quality.find_rule_violations(ad_rows(spark, warehouse))


SUSPECT_ROWS_SQL = f"""
SELECT * FROM (
    SELECT row_id, unnest([
        if(report_date IS NULL OR campaign || publisher || buy_model IS NULL, 'missing_key', NULL),
        if(list_count([{sql.COUNTER_COLUMNS_SQL}]) < 8, 'missing_counter', NULL),
        if(least({sql.COUNTER_COLUMNS_SQL}) < 0, 'negative_counter', NULL),
        if(impressions >= 0 AND clicks > impressions, 'clicks_over_impressions', NULL),
        if(copies > 1, 'repeated', NULL)]) AS rule, copies
    FROM (SELECT *, count(*) AS copies FROM ad_rows GROUP BY ALL))
WHERE rule IS NOT NULL
"""


def unlisted_market_matches(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Suggest the closest listed match for each market name missing from the market list."""
    return quality.suggest_markets(
        ad_rows(spark, warehouse), read_table(spark, warehouse, "markets")
    )


def publisher_identity_groups(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Resolve renamed and re-registered sites to their canonical publisher."""
    return quality.resolve_publishers(ad_rows(spark, warehouse))


PUBLISHER_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE names AS (
    SELECT DISTINCT site_id, lower(trim(publisher, ' ')) AS name
    FROM ad_rows WHERE site_id IS NOT NULL),
reached(site_id, other) AS (
    SELECT site_id, site_id FROM names
    UNION
    SELECT reached.site_id, far.site_id
    FROM reached JOIN names near ON near.site_id = other JOIN names far ON far.name = near.name
    WHERE near.name <> ''),
sites AS (SELECT site_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL),
latest AS (
    SELECT group_id,
        first(publisher ORDER BY report_date DESC NULLS LAST, row_id DESC) AS current_name
    FROM ad_rows JOIN sites USING (site_id) WHERE trim(publisher, ' ') <> '' GROUP BY group_id)
SELECT sites.*, current_name FROM sites LEFT JOIN latest USING (group_id)
"""


def restatement_changes(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Build a change log of restated facts, with the deltas between consecutive versions."""
    return restatements.build_change_log(ad_rows(spark, warehouse))


RESTATEMENT_CHANGES_SQL = f"""
SELECT row_id, row_number() OVER fact::INT AS version_no, lag(row_id) OVER fact AS previous_row_id,
    (loaded_at::DATE - lag(loaded_at::DATE) OVER fact)::INT AS days_later,
    imps - lag(imps) OVER fact AS imps_change, clks - lag(clks) OVER fact AS clks_change,
    orders - lag(orders) OVER fact AS orders_change
FROM (SELECT DISTINCT *, {sql.add_counters("impressions")} AS imps, {sql.add_counters("clicks")} AS clks,
          {sql.ORDERS} AS orders
      FROM ad_rows WHERE {sql.HAS_FACT_KEY})
WINDOW fact AS (PARTITION BY report_date, placement_id, market ORDER BY loaded_at, row_id)
QUALIFY version_no > 1
"""


def arrival_completeness(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Compute each month's distribution of arrival delay in days, to judge when its report is reliable."""
    return restatements.arrival_delay_distribution(ad_rows(spark, warehouse))


ARRIVAL_COMPLETENESS_SQL = f"""
SELECT DISTINCT month, lag_days, count(*) OVER (PARTITION BY month, lag_days) AS row_count,
    cume_dist() OVER (PARTITION BY month ORDER BY lag_days) AS arrived_share
FROM (SELECT DISTINCT row_id, {sql.MONTH} AS month, (loaded_at::DATE - report_date)::INT AS lag_days
      FROM ad_rows WHERE report_date IS NOT NULL)
"""


def placement_publisher_history(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Build an SCD Type 2 history of the publisher name reported for each placement."""
    return restatements.publisher_history(ad_rows(spark, warehouse))


PLACEMENT_PUBLISHER_HISTORY_SQL = f"""
WITH days AS (
    SELECT placement_id, report_date, first(publisher ORDER BY loaded_at DESC, row_id DESC) AS name
    FROM ad_rows WHERE {sql.HAS_FACT_KEY} AND publisher IS NOT NULL GROUP BY ALL),
changes AS (
    SELECT * FROM days
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY placement_id ORDER BY report_date))
SELECT placement_id, row_number() OVER history::INT AS version_no, name AS publisher,
    report_date AS valid_from, lead(report_date) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY placement_id ORDER BY report_date)
"""
