"""Approximate aggregates from samples and mergeable sketches, for when exact ones are too costly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.measures import total
from adtally.reports.footprint import flag_footprint
from adtally.reports.snapshot import sum_by_month

# 2^13 HyperLogLog (HLL) registers: at most 8 KB per sketch, with a standard error of about 1.2%.
SKETCH_BITS = 13
# Limits the relative rank error of approximate quantiles to 1/10,000.
QUANTILE_ACCURACY = 10_000


def estimate_impressions_from_sample(
    df: DataFrame, footprint: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate monthly total and out-of-footprint impressions from a random sample."""
    dated_df = df.select("report_date", "market", "impressions").dropna(
        subset="report_date"
    )
    return sum_by_month(
        flag_footprint(
            dated_df.sample(fraction=1 / downsample_factor, seed=seed), footprint
        ),
        [],
        (total("impressions") * downsample_factor).alias("est_total_imps"),
        (total("impressions", where=~F.col("in_footprint")) * downsample_factor).alias(
            "est_out_imps"
        ),
    )


def estimate_publisher_cardinality(df: DataFrame) -> DataFrame:
    """Estimate distinct placements and placement-market pairs per month and publisher."""
    has_placement_and_market = (
        F.col("placement_id").isNotNull() & F.col("market").isNotNull()
    )

    def approx_distinct(column: Column) -> Column:
        return _estimate_distinct_count(F.hll_sketch_agg(column, SKETCH_BITS))

    return sum_by_month(
        df,
        ["publisher"],
        F.count("*").alias("row_count"),
        approx_distinct(F.col("placement_id")).alias("placements"),
        approx_distinct(
            F.when(has_placement_and_market, F.xxhash64("placement_id", "market"))
        ).alias("placement_markets"),
    )


def build_daily_placement_sketches(df: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of active placements per buying model and day, to store for reuse."""
    active_df = df.where("impressions > 0").dropna(
        subset=["report_date", "placement_id"]
    )
    sketch = F.hll_sketch_agg("placement_id", SKETCH_BITS)
    return active_df.groupBy("buy_model", "report_date").agg(sketch.alias("sketch"))


def trailing_active_placements(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct active placements per buying model and day over each trailing window."""
    date_window = Window.partitionBy("buy_model").orderBy(F.unix_date("report_date"))

    def estimate_active_count(days: int) -> Column:
        trailing_window = date_window.rangeBetween(1 - days, 0)
        return _estimate_distinct_count(F.hll_union_agg("sketch").over(trailing_window))

    counts = (
        estimate_active_count(days).alias(f"active_{days}d") for days in window_days
    )
    return sketches.select("buy_model", "report_date", *counts)


def active_placements_between(
    sketches: DataFrame, start_date: str, end_date: str
) -> DataFrame:
    """Estimate distinct ``active`` placements per buying model over an inclusive date range."""
    in_range_df = sketches.where(F.col("report_date").between(start_date, end_date))
    active_count = _estimate_distinct_count(F.hll_union_agg("sketch"))
    return in_range_df.groupBy("buy_model").agg(active_count.alias("active"))


def impression_quantiles(
    df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of row-level impressions per month and buying model."""
    quantiles = F.percentile_approx(
        "impressions",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return sum_by_month(
        df.dropna(subset="impressions"),
        ["buy_model"],
        F.count("*").alias("row_count"),
        *(
            quantiles[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def find_heavy_hitter_pairs(df: DataFrame, threshold_divisor: int = 500) -> DataFrame:
    """Return publisher-market pairs with at least ``1 / threshold_divisor`` of all impressions.

    Map-side aggregation is effective on these keys, so exact sums cost no more than a sketch.
    """
    pair_totals = (
        df.where("impressions > 0")
        .dropna(subset=["publisher", "market"])
        .groupBy("publisher", "market")
        .agg(F.sum("impressions").alias("est_imps"))
    )
    threshold_df = pair_totals.agg(
        F.ceil(F.sum("est_imps").cast("decimal(19,0)") / threshold_divisor)
    )
    return pair_totals.where(F.col("est_imps") >= threshold_df.scalar())


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate a sketch's cardinality. The self-union makes the result independent of row order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
