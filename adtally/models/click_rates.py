"""Estimate publisher and market effects on click rate, and predict the rates of future buys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.measures import sum_columns
from adtally.functions.names import strip_commas_and_quotes
from adtally.functions.values import clamp
from adtally.models.factors import FactorModel
from adtally.schema import NAME_FIELDS
from adtally.storage.scratch import checkpoint

MAX_SWEEPS = 1000

# Strength of the shrinkage toward the overall rate, as a pseudo-count of clicks.
_PRIOR_CLICKS = 5.0
_RATE_EPSILON = 1e-9


def filter_valid_delivery(df: DataFrame) -> DataFrame:
    """Keep rows with a report date, positive impressions and clicks between 0 and impressions."""
    return df.where(
        "report_date IS NOT NULL AND impressions > 0 AND clicks BETWEEN 0 AND impressions"
    )


def fit_publisher_market_effects(
    df: DataFrame, rel_tol: float = 0.001, abs_tol: float = 0.1
) -> DataFrame:
    """Decompose each publisher-market click rate into a publisher factor and a market factor.

    This makes publishers comparable regardless of market mix. The fit converges when the expected
    clicks of every publisher and market are within ``rel_tol`` or ``abs_tol`` of observed clicks.
    """
    pairs_df = checkpoint(
        df.where("impressions > 0 AND clicks >= 0")
        .dropna(subset=["publisher", "market"])
        .groupBy("publisher", strip_commas_and_quotes("market").alias("market"))
        .agg(F.sum("impressions").alias("exposure"), F.sum("clicks").alias("events"))
    )
    model = FactorModel(pairs_df, ["publisher", "market"])
    for _ in range(MAX_SWEEPS):
        model.sweep()
        # Markets are fitted last, so their totals already match exactly.
        if model.is_balanced("publisher", rel_tol, abs_tol):
            renames = {
                "exposure": "impressions",
                "events": "clicks",
                "expected": "expected_clicks",
            }
            return model.predict(pairs_df).withColumnsRenamed(renames)
    raise RuntimeError(f"the factors did not settle in {MAX_SWEEPS} sweeps")


def predict_click_rates(
    df: DataFrame, cutoff_date: str, tolerance: float = 0.01
) -> DataFrame:
    """Train on rows before ``cutoff_date`` and predict click rates for buys on or after it.

    Returns one row per campaign, publisher, buying model and market in the prediction period, with
    actual ``impressions`` and ``clicks`` and the ``predicted_rate``. Unseen values get a factor of
    1. The fit converges when a sweep's relative change in expected clicks is within ``tolerance``.
    """
    cells_df = checkpoint(
        filter_valid_delivery(df)
        .groupBy((F.col("report_date") < cutoff_date).alias("is_past"), *NAME_FIELDS)
        .agg(*sum_columns("impressions", "clicks"))
    )
    history_df = cells_df.where("is_past")
    impressions, clicks = (
        history_df.agg(*sum_columns("impressions", "clicks")).fillna(0).first()
    )
    overall_rate = (clicks + 0.5) / (impressions + 1)

    training_df = history_df.withColumns(
        {"events": F.col("clicks"), "exposure": F.col("impressions") * overall_rate}
    )
    model = FactorModel(
        training_df, ["buy_model", "publisher", "campaign", "market"], _PRIOR_CLICKS
    )
    model.settle(tolerance, MAX_SWEEPS)

    scoring_df = cells_df.where("NOT is_past").withColumn(
        "exposure", F.lit(overall_rate)
    )
    predictions_df = model.predict(scoring_df)
    rate = clamp(F.col("expected"), _RATE_EPSILON, 1 - _RATE_EPSILON)
    return predictions_df.select(
        *NAME_FIELDS, "impressions", "clicks", rate.alias("predicted_rate")
    )
