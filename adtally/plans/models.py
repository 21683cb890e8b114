"""Plans that fit models to warehouse data. Predictive models hold out data from a cutoff date on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.models.budget import reallocate_budget
from adtally.models.click_rates import predict_click_rates, fit_publisher_market_effects
from adtally.models.forecast import forecast_delivery
from adtally.models.media_mix import attribute_orders
from adtally.models.order_rates import smooth_order_rates
from adtally.models.propensity import predict_orders
from adtally.models.segments import build_placement_profiles, segment_placements
from adtally.models.similarity import find_similar_campaigns
from adtally.plans.inputs import ad_rows, read_footprint
from adtally.sources.tables import Warehouse, read_table

FIRST_PREDICTED_DAY = "2015-02-01"


def similar_campaigns(
    spark: SparkSession, warehouse: Warehouse, count: int = 5
) -> DataFrame:
    """Find each campaign's nearest neighbors by market mix, for use as benchmarks."""
    return find_similar_campaigns(ad_rows(spark, warehouse), count)


def publisher_market_effects(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Estimate the separate effects of publisher and market on click rate."""
    return fit_publisher_market_effects(ad_rows(spark, warehouse))


def budget_reallocation(
    spark: SparkSession, warehouse: Warehouse, steps: int = 5
) -> DataFrame:
    """Build a stepwise plan that reallocates spend to publishers yielding more in-footprint orders."""
    return reallocate_budget(
        ad_rows(spark, warehouse), read_footprint(spark, warehouse), steps
    )


def smoothed_order_rates(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Shrink each placement's order rate toward the overall rate using a fitted prior strength."""
    return smooth_order_rates(ad_rows(spark, warehouse))


def click_rate_model(
    spark: SparkSession, warehouse: Warehouse, first_day: str = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Train on historical delivery and predict click rates for buys from ``first_day`` on."""
    return predict_click_rates(ad_rows(spark, warehouse), first_day)


def order_propensity_model(
    spark: SparkSession, warehouse: Warehouse, first_day: str = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Predict the probability that a row has an order, using only delivery features."""
    return predict_orders(
        ad_rows(spark, warehouse), read_footprint(spark, warehouse), first_day
    )


def placement_segments(
    spark: SparkSession, warehouse: Warehouse, segments: int = 6
) -> DataFrame:
    """Cluster placements by volume, response and out-of-footprint delivery."""
    profiles_df = build_placement_profiles(
        ad_rows(spark, warehouse), read_footprint(spark, warehouse)
    )
    return segment_placements(profiles_df, segments)


def campaign_delivery_forecast(
    spark: SparkSession, warehouse: Warehouse, first_day: str = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Forecast each active campaign's daily impressions for the next week."""
    return forecast_delivery(ad_rows(spark, warehouse), first_day)


def media_mix_attribution(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Attribute orders to each publisher and buying model, modeling carry-over and saturation."""
    return attribute_orders(ad_rows(spark, warehouse), read_footprint(spark, warehouse))


def booked_order_attribution(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Attribute the advertiser's own booked orders to each publisher and buying model."""
    bookings_df = read_table(spark, warehouse, "booked_orders")
    return attribute_orders(
        ad_rows(spark, warehouse), read_footprint(spark, warehouse), bookings_df
    )
