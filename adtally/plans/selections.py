"""Plans that filter and split the typed ad rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.measures import sum_columns
from adtally.operators.filters import filter_equal, filter_month
from adtally.plans import sql_parts as sql
from adtally.plans.inputs import ad_rows, resolve_output_folder, read_footprint
from adtally.reports.footprint import filter_in_footprint, filter_out_of_footprint
from adtally.sources.sinks import SUBSET_COLUMN, read_split, write_split
from adtally.sources.tables import Warehouse


def filter_by_buy_model(
    spark: SparkSession, warehouse: Warehouse, buy_model: str = "CPM"
) -> DataFrame:
    """Return the rows for the given buying model (cost structure)."""
    return filter_equal(ad_rows(spark, warehouse), "buy_model", buy_model)


FILTER_BY_BUY_MODEL_SQL = "SELECT * FROM ad_rows WHERE buy_model = 'CPM'"


def filter_by_month(
    spark: SparkSession, warehouse: Warehouse, month: str = "2015-01"
) -> DataFrame:
    """Return the rows for the given reporting month."""
    return filter_month(ad_rows(spark, warehouse), month)


FILTER_BY_MONTH_SQL = f"SELECT * FROM ad_rows WHERE {sql.MONTH} = '2015-01'"


def in_footprint_rows(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return the rows delivered inside the digital footprint."""
    return filter_in_footprint(
        ad_rows(spark, warehouse), read_footprint(spark, warehouse)
    )


IN_FOOTPRINT_ROWS_SQL = f"SELECT * FROM ad_rows WHERE {sql.IN_FOOTPRINT}"


def out_of_footprint_rows(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return the rows delivered outside the digital footprint, including unknown markets."""
    return filter_out_of_footprint(
        ad_rows(spark, warehouse), read_footprint(spark, warehouse)
    )


OUT_OF_FOOTPRINT_ROWS_SQL = f"SELECT * FROM ad_rows WHERE NOT {sql.IN_FOOTPRINT}"


def split_by_campaign(
    spark: SparkSession,
    warehouse: Warehouse,
    column: str = "campaign",
    folder: str | None = None,
) -> DataFrame:
    """Write one dataset per value of ``column``, then read each back and summarize it."""
    ad_rows_df = ad_rows(spark, warehouse)
    folder = resolve_output_folder(spark, folder)
    write_split(ad_rows_df, column, folder)
    grouped = read_split(spark, folder, ad_rows_df.schema).groupBy(
        SUBSET_COLUMN, column
    )
    return grouped.agg(
        F.count("*").alias("row_count"),
        *sum_columns("impressions", "clicks"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
    ).drop(SUBSET_COLUMN)


SPLIT_BY_CAMPAIGN_SQL = f"""
SELECT campaign, count(*) AS row_count, {sql.sum_or_zero("impressions")} AS impressions,
    {sql.sum_or_zero("clicks")} AS clicks, min(report_date) AS first_date, max(report_date) AS last_date
FROM ad_rows GROUP BY campaign
"""
