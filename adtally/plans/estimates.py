"""Approximate reports based on samples and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.operators.sampling import SAMPLE_SIZE, sample_per_group
from adtally.plans.inputs import ad_rows, resolve_output_folder, read_footprint
from adtally.reports import estimates
from adtally.sources.tables import Warehouse


def stratified_campaign_sample(
    spark: SparkSession, warehouse: Warehouse, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return a weighted sample, stratified by campaign so that small campaigns are represented."""
    df = ad_rows(spark, warehouse).select(
        "row_id", "campaign", "report_date", "impressions"
    )
    return sample_per_group(df, "campaign", "row_id", size)


def sampled_footprint_estimate(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Estimate monthly total and out-of-footprint impressions from a 10 percent sample."""
    return estimates.estimate_impressions_from_sample(
        ad_rows(spark, warehouse), read_footprint(spark, warehouse)
    )


def approx_publisher_breadth(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Estimate distinct placements and placement-market pairs per publisher and month."""
    return estimates.estimate_publisher_cardinality(ad_rows(spark, warehouse))


def approx_active_placements(
    spark: SparkSession, warehouse: Warehouse, folder: str | None = None
) -> DataFrame:
    """Write daily sketches, then estimate active placements over trailing windows from them."""
    sketches_df = estimates.build_daily_placement_sketches(ad_rows(spark, warehouse))
    folder = resolve_output_folder(spark, folder)
    sketches_df.write.parquet(folder)
    return estimates.trailing_active_placements(
        spark.read.schema(sketches_df.schema).parquet(folder)
    )


def approx_impression_quantiles(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Estimate the median and tail quantiles of impressions per row, by month and buying model."""
    return estimates.impression_quantiles(ad_rows(spark, warehouse))


def heavy_publisher_markets(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Find the publisher-market pairs that account for at least 0.2 percent of all impressions."""
    return estimates.find_heavy_hitter_pairs(ad_rows(spark, warehouse))


HEAVY_PUBLISHER_MARKETS_SQL = """
SELECT publisher, market, sum(impressions)::BIGINT AS est_imps FROM ad_rows
WHERE impressions > 0 AND publisher IS NOT NULL AND market IS NOT NULL
GROUP BY publisher, market QUALIFY 500 * sum(impressions) >= sum(sum(impressions)) OVER ()
"""
