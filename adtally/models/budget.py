"""Incrementally reallocate each campaign's budget to publishers with higher in-footprint yield.

A publisher's orders are assumed to be proportional to ``spend ** elasticity``. Total orders are
then maximised by weighting spend by ``yield ** (1 / (1 - elasticity))``. The plan raises that
exponent from 0 in equal steps. Each step preserves the campaign's budget and increases expected
orders, so a planner can stop at any of them. All steps are derived from a single aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.measures import total, total_cost
from adtally.functions.values import clamp
from adtally.operators.joins import with_group_aggregates
from adtally.reports.footprint import flag_footprint
from adtally.schema import ORDERS
from adtally.storage.scratch import checkpoint

# At this many expected orders, the publisher and campaign order rates are weighted equally.
_PRIOR_ORDERS = 5.0
# This floor makes campaigns without orders still penalise delivery outside the footprint.
_MIN_CAMPAIGN_ORDERS = 0.5
_MONEY_TYPE = "decimal(22,2)"


def reallocate_budget(
    df: DataFrame,
    footprint: DataFrame,
    steps: int = 5,
    elasticity: float = 0.5,
    max_multiplier: float = 2.0,
) -> DataFrame:
    """Return planned spend per campaign, paid publisher and ``step``; step 0 is current spend.

    ``max_multiplier`` limits extrapolation: a publisher's weight in its campaign is scaled up or
    down by at most this factor. Unpaid publishers are excluded, as they have no budget to move.
    """
    if not 0 < elasticity < 1:
        raise ValueError(
            "elasticity lies between 0 and 1: more spend buys more, but ever less"
        )
    if steps < 1:
        raise ValueError("a plan has at least one step")
    multiplier = clamp(
        F.col("relative_yield") ** (1 / (1 - elasticity)),
        1 / max_multiplier,
        max_multiplier,
    )
    weighted_df = (
        _with_relative_yield(_estimate_orders(df, footprint))
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(steps))))
        .withColumn(
            "weight", F.col("current_spend") * multiplier ** (F.col("step") / steps)
        )
    )
    spend_ratio = F.col("planned_spend").cast("double") / F.col("current_spend")
    return _allocate_budget_by_weight(weighted_df).select(
        "campaign",
        "publisher",
        "step",
        "out_share",
        "relative_yield",
        "current_spend",
        "planned_spend",
        (F.col("orders") * spend_ratio**elasticity).alias("expected_orders"),
    )


def _with_relative_yield(buys_df: DataFrame) -> DataFrame:
    """Add ``relative_yield``: a publisher's orders per unit of spend relative to its campaign's."""
    campaign_yield = (F.sum("orders") / F.sum("current_spend")).alias("campaign_yield")
    relative_yield = F.try_divide(
        F.col("orders") / F.col("current_spend"), "campaign_yield"
    )
    yields_df = with_group_aggregates(checkpoint(buys_df), ["campaign"], campaign_yield)
    return yields_df.withColumn(
        "relative_yield", F.coalesce(relative_yield, F.lit(1.0))
    )


def _allocate_budget_by_weight(weighted_df: DataFrame) -> DataFrame:
    """Split each step's budget by ``weight``, to the cent. The largest share absorbs rounding."""
    group_keys = ["campaign", "step"]
    scale = (F.sum("current_spend") / F.sum("weight")).alias("scale")
    share = (F.col("weight") * F.col("scale")).cast(_MONEY_TYPE)
    shares_df = checkpoint(
        with_group_aggregates(weighted_df, group_keys, scale).withColumn("share", share)
    )
    allocations_df = with_group_aggregates(
        shares_df,
        group_keys,
        F.sum(F.col("current_spend") - F.col("share")).alias("rounding"),
        F.max_by("publisher", F.struct("share", "publisher")).alias("largest"),
    )
    adjustment = F.when(
        F.col("publisher") == F.col("largest"), F.col("rounding")
    ).otherwise(0)
    return allocations_df.withColumn(
        "planned_spend", (F.col("share") + adjustment).cast(_MONEY_TYPE)
    )


def _estimate_orders(df: DataFrame, footprint: DataFrame) -> DataFrame:
    """Estimate each paid publisher's in-footprint ``orders``, shrunk toward the campaign rate."""
    in_footprint = F.col("in_footprint")
    out_share = F.try_divide(
        total("impressions", where=~in_footprint), total("impressions")
    )
    buys_df = checkpoint(
        flag_footprint(df.dropna(subset=["campaign", "publisher"]), footprint)
        .groupBy("campaign", "publisher")
        .agg(
            total_cost().alias("current_spend"),
            F.greatest(total("impressions", where=in_footprint), F.lit(0)).alias(
                "reach"
            ),
            F.greatest(total(*ORDERS, where=in_footprint), F.lit(0)).alias("observed"),
            out_share.alias("out_share"),
        )
        .where("current_spend > 0")
    )
    campaign_orders = F.greatest(F.sum("observed"), F.lit(_MIN_CAMPAIGN_ORDERS))
    campaign_rate = F.coalesce(
        F.try_divide(campaign_orders, F.sum("reach")), F.lit(0.0)
    )
    expected = F.col("reach") * F.col("campaign_rate")
    smoothed_orders = (
        expected * (F.col("observed") + _PRIOR_ORDERS) / (expected + _PRIOR_ORDERS)
    )
    rates_df = with_group_aggregates(
        buys_df, ["campaign"], campaign_rate.alias("campaign_rate")
    )
    return rates_df.withColumn("orders", smoothed_orders)
