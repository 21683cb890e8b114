"""Predict a row's order probability from delivery metrics alone, before its conversions mature."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.measures import add_counters
from adtally.functions.values import clamp
from adtally.models.click_rates import filter_valid_delivery
from adtally.reports.footprint import flag_footprint
from adtally.schema import ORDERS
from adtally.storage.scratch import checkpoint

_INPUT_COLUMNS = ("impressions", "clicks", "in_footprint")
_PROBABILITY_EPSILON = 1e-6


def predict_orders(df: DataFrame, footprint: DataFrame, cutoff_date: str) -> DataFrame:
    """Train on deduplicated rows before ``cutoff_date`` and score those on or after it.

    Returns each scored ``row_id`` with its ``has_order`` label and the ``probability`` predicted
    by a logistic regression on impressions, clicks and the in-footprint flag.
    """
    delivery_df = flag_footprint(filter_valid_delivery(df), footprint)
    labelled_df = delivery_df.withColumn("has_order", add_counters(*ORDERS) > 0)
    is_training = F.col("report_date") < cutoff_date
    # Aggregate identical inputs into weighted examples so iterations never scan the full table.
    examples_df = checkpoint(
        labelled_df.where(is_training)
        .groupBy(*_INPUT_COLUMNS, "has_order")
        .agg(F.count_distinct("row_id").alias("rows"))
    )
    probability = 1 / (1 + F.exp(-_fit_log_odds(examples_df)))
    scoring_df = (
        labelled_df.where(~is_training)
        .select("row_id", "has_order", *_INPUT_COLUMNS)
        .distinct()
    )
    return scoring_df.select(
        "row_id",
        "has_order",
        clamp(probability, _PROBABILITY_EPSILON, 1 - _PROBABILITY_EPSILON).alias(
            "probability"
        ),
    )


def _build_features() -> list[Column]:
    log_impressions = F.log("impressions")
    log_clicks = F.log1p("clicks")
    in_footprint = F.col("in_footprint").cast("double")
    return [log_impressions, log_clicks, in_footprint, in_footprint * log_clicks]


def _fit_log_odds(examples_df: DataFrame) -> Column:
    counts_df = examples_df.selectExpr("sum(rows)", "sum(if(has_order, rows, 0))")
    row_count, positive_count = counts_df.fillna(0).first()
    if positive_count in (0, row_count):
        return F.log(F.lit((positive_count + 0.5) / (row_count - positive_count + 0.5)))
    features = _build_features()
    training_df = examples_df.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("has_order").cast("double").alias("label"),
        "rows",
    )
    estimator = LogisticRegression(
        weightCol="rows", regParam=1 / row_count, tol=1e-4, family="binomial"
    )
    model = estimator.fit(training_df)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
