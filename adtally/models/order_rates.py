"""Smooth placement order rates with empirical Bayes.

Most placements have few orders, so their raw rates are mostly noise. Orders are modelled as
Poisson, with a gamma prior on the rate centred on the overall rate. The prior's weight, in
impressions, is chosen to maximise the marginal likelihood of the observed orders.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.measures import total
from adtally.schema import ORDERS
from adtally.storage.scratch import checkpoint

MIN_PRIOR_WEIGHT, MAX_PRIOR_WEIGHT = 1.0, 1e9

# Two passes with this grid size locate the weight to within 1.7 percent.
_GRID_SIZE = 37
_GRID_SEARCH_PASSES = 2
# Stirling's series is accurate to 1e-7 for arguments at or above this value.
_STIRLING_THRESHOLD = 6


def smooth_order_rates(df: DataFrame) -> DataFrame:
    """Return each placement's ``smoothed_rate``, shrunk toward the overall rate by ``prior_weight``."""
    placements_df = checkpoint(
        df.where("impressions > 0 AND placement_id IS NOT NULL")
        .groupBy("placement_id")
        .agg(
            F.sum("impressions").alias("impressions"),
            F.greatest(total(*ORDERS), F.lit(0)).alias("order_count"),
        )
    )
    overall_rate = (
        placements_df.selectExpr("sum(order_count) / sum(impressions)").first()[0]
        or 0.0
    )
    weight = (
        fit_prior_weight(placements_df, overall_rate)
        if overall_rate
        else MIN_PRIOR_WEIGHT
    )
    smoothed_rate = (F.col("order_count") + overall_rate * weight) / (
        F.col("impressions") + weight
    )
    return placements_df.withColumns(
        {"prior_weight": F.lit(weight), "smoothed_rate": smoothed_rate}
    )


def fit_prior_weight(placements_df: DataFrame, overall_rate: float) -> float:
    """Fit the prior weight by coarse-to-fine grid search, with one pass over the data per grid."""
    outcomes_df = placements_df.groupBy("impressions", "order_count").count()
    weight = F.col("weight")
    impressions = F.col("impressions")
    orders = F.col("order_count")
    shape = weight * overall_rate
    log_likelihood = (
        log_rising_factorial(shape, orders)
        - shape * F.log1p(impressions / weight)
        - orders * F.log(weight + impressions)
    )
    low, high = MIN_PRIOR_WEIGHT, MAX_PRIOR_WEIGHT
    for _ in range(_GRID_SEARCH_PASSES):
        grid = np.geomspace(low, high, _GRID_SIZE)
        scores_df = (
            outcomes_df.select("*", F.posexplode(F.lit(grid)).alias("index", "weight"))
            .groupBy("index")
            .agg(F.sum(F.col("count") * log_likelihood).alias("score"))
        )
        best_index = scores_df.orderBy(F.desc("score"), "index").first()["index"]
        low = grid[max(best_index - 1, 0)]
        high = grid[min(best_index + 1, _GRID_SIZE - 1)]
    return float(grid[best_index])


def log_rising_factorial(base: Column, count: Column) -> Column:
    """Compute log Gamma(base + count) - log Gamma(base), avoiding catastrophic cancellation."""

    def remainder(x: Column) -> Column:
        return (1 - 1 / (30 * x * x)) / (12 * x)

    shifted = base + _STIRLING_THRESHOLD
    stirling = (shifted - 0.5) * F.log1p(count / shifted) + count * (
        F.log(shifted + count) - 1
    )
    shift_correction = sum(
        F.log1p(count / (base + step)) for step in range(_STIRLING_THRESHOLD)
    )
    return stirling + remainder(shifted + count) - remainder(shifted) - shift_correction
