"""Forecast daily impressions for each active campaign.

Delivery has level shifts as placements start and stop, weekly seasonality shared by all campaigns,
and single-day outliers. The forecast is therefore the campaign's current level (the median of its
last few deseasonalised days) multiplied by a weekday factor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.values import array_median
from adtally.reports.pacing import daily_delivery
from adtally.storage.scratch import checkpoint

DAYS_PER_WEEK = 7
ACTIVE_LOOKBACK_DAYS = 28
# Weekly seasonality is fitted on the full history, exponentially weighted with this half-life.
SEASONALITY_HALF_LIFE_DAYS = 28
LEVEL_DAYS = 3

# Prevents occasional delivery on a normally inactive weekday from inflating the level.
_MIN_WEEKDAY_FACTOR = 0.05


def forecast_delivery(
    df: DataFrame, start_date: str, horizon_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Return ``forecast_imps`` and any known ``actual_imps`` for each day of the horizon.

    A campaign is active if it has a row in the 28 days before ``start_date``. Only rows before
    that date are used to fit the forecast.
    """
    origin = F.lit(start_date).cast("date")
    offset = F.col("offset")
    daily_df = checkpoint(
        daily_delivery(df.dropna(subset="campaign"))
        .where(F.col("report_date") < F.date_add(origin, horizon_days))
        .select(
            "campaign", F.datediff("report_date", origin).alias("offset"), "impressions"
        )
    )
    weekday_factors = F.lit(_fit_weekday_factors(daily_df.where(offset < 0)))

    def get_weekday_factor(day: Column) -> Column:
        return F.get(weekday_factors, F.pmod(day, DAYS_PER_WEEK))

    def get_impressions(day: Column) -> Column:
        return F.coalesce(F.col("by_offset")[day], F.lit(0))

    daily_entries = F.collect_list(F.struct("offset", "impressions"))
    recent_days = F.sequence(F.lit(-LEVEL_DAYS), F.lit(-1))
    deseasonalised = F.transform(
        recent_days, lambda day: get_impressions(day) / get_weekday_factor(day)
    )
    level = F.greatest(array_median(deseasonalised), F.lit(0.0))
    return (
        daily_df.where(offset >= -ACTIVE_LOOKBACK_DAYS)
        .groupBy("campaign")
        .agg(
            F.map_from_entries(daily_entries).alias("by_offset"),
            F.bool_or(offset.between(-ACTIVE_LOOKBACK_DAYS, -1)).alias("is_running"),
        )
        .where("is_running")
        .withColumn("level", level)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1))))
        .select(
            "campaign",
            F.date_add(origin, offset).alias("report_date"),
            get_impressions(offset).alias("actual_imps"),
            (F.col("level") * get_weekday_factor(offset)).alias("forecast_imps"),
        )
    )


def _fit_weekday_factors(history_df: DataFrame) -> list[float]:
    """Return each weekday's delivery relative to the mean, starting at the first forecast day."""
    daily_totals_df = history_df.groupBy("offset").agg(
        F.sum("impressions").alias("impressions")
    )
    weight = F.pow(2, F.col("offset") / SEASONALITY_HALF_LIFE_DAYS)
    weighted_mean = F.try_divide(F.sum(weight * F.col("impressions")), F.sum(weight))
    weekdays_df = (
        daily_totals_df.groupBy(F.pmod("offset", DAYS_PER_WEEK))
        .agg(weighted_mean)
        .dropna()
    )
    weekday_means = dict(weekdays_df.collect())
    average = sum(weekday_means.values()) / max(len(weekday_means), 1)
    if average <= 0:
        return [1.0] * DAYS_PER_WEEK
    return [
        max(weekday_means.get(weekday, average) / average, _MIN_WEEKDAY_FACTOR)
        for weekday in range(DAYS_PER_WEEK)
    ]
