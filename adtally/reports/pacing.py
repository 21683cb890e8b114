"""Delivery pacing reports. Rows are pre-aggregated by day or month to bound window partition size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.measures import sum_columns, total, total_cost
from adtally.functions.values import array_median, format_month, month_start
from adtally.schema import ORDERS


def daily_delivery(df: DataFrame) -> DataFrame:
    """Sum ``impressions``, ``clicks`` and ``spend`` per campaign for each day with data."""
    grouped = df.dropna(subset="report_date").groupBy("campaign", "report_date")
    return grouped.agg(
        *sum_columns("impressions", "clicks"), total_cost().alias("spend")
    )


def monthly_change(df: DataFrame) -> DataFrame:
    """Compute month-over-month change per campaign and publisher; null if the prior month is absent."""
    monthly_totals = (
        df.dropna(subset="report_date")
        .groupBy("campaign", "publisher", month_start("report_date").alias("first_day"))
        .agg(
            total("impressions").alias("impressions"),
            total(*ORDERS).alias("order_count"),
        )
    )
    month_window = Window.partitionBy("campaign", "publisher").orderBy("first_day")

    def lag_one_month(column: str) -> Column:
        is_consecutive = F.lag("first_day").over(month_window) == F.add_months(
            "first_day", -1
        )
        return F.when(is_consecutive, F.lag(column).over(month_window))

    previous_imps = F.col("previous_imps")
    return monthly_totals.select(
        "campaign",
        "publisher",
        format_month("first_day").alias("month"),
        "impressions",
        "order_count",
        lag_one_month("impressions").alias("previous_imps"),
        lag_one_month("order_count").alias("previous_orders"),
    ).withColumn(
        "imps_growth",
        F.when(
            previous_imps > 0, (F.col("impressions") - previous_imps) / previous_imps
        ),
    )


def rolling_totals(df: DataFrame) -> DataFrame:
    """Compute trailing 7-day, month-to-date and cumulative impressions per campaign and day."""
    epoch_day = F.unix_date("report_date")
    cumulative_window = Window.partitionBy("campaign").orderBy(epoch_day)
    window_7d = cumulative_window.rangeBetween(-6, 0)
    mtd_window = Window.partitionBy("campaign", month_start("report_date")).orderBy(
        epoch_day
    )
    impressions = F.sum("impressions")
    return daily_delivery(df).select(
        "campaign",
        "report_date",
        "impressions",
        "clicks",
        impressions.over(window_7d).alias("imps_7d"),
        impressions.over(mtd_window).alias("imps_mtd"),
        impressions.over(cumulative_window).alias("imps_to_date"),
        F.try_divide(
            F.sum("clicks").over(window_7d), impressions.over(window_7d)
        ).alias("click_rate_7d"),
    )


def find_flights(df: DataFrame) -> DataFrame:
    """Find each campaign's flights (consecutive days with delivery) and the gap before each one."""
    active_days = daily_delivery(df.dropna(subset="campaign")).where("impressions > 0")
    # Gaps and islands: date minus row number is constant across consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy("campaign").orderBy("report_date")
    )
    flight_key = F.date_sub("report_date", row_number)
    flight_window = Window.partitionBy("campaign").orderBy("start_date")
    return (
        active_days.withColumn("run", flight_key)
        .groupBy("campaign", "run")
        .agg(
            F.min("report_date").alias("start_date"),
            F.max("report_date").alias("end_date"),
            F.sum("impressions").alias("impressions"),
            F.sum("spend").cast("decimal(22,2)").alias("spend"),
        )
        .select(
            "campaign",
            F.row_number().over(flight_window).alias("flight_no"),
            "start_date",
            "end_date",
            "impressions",
            "spend",
            (F.datediff("start_date", F.lag("end_date").over(flight_window)) - 1).alias(
                "pause_days"
            ),
        )
    )


def detect_anomalies(
    df: DataFrame, baseline_days: int = 28, min_days: int = 7, factor: float = 4
) -> DataFrame:
    """Return campaign days with impressions over ``baseline * factor`` or under ``baseline / factor``.

    The baseline is the exact median of the preceding ``baseline_days``, ignoring days without data.
    """
    date_window = Window.partitionBy("campaign").orderBy(F.unix_date("report_date"))
    baseline_window = date_window.rangeBetween(-baseline_days, -1)
    impressions = F.col("impressions")
    baseline = F.col("baseline")
    is_spike = impressions > baseline * factor
    is_drop = impressions < baseline / factor
    return (
        daily_delivery(df.dropna(subset="campaign"))
        .withColumn("lately", F.collect_list("impressions").over(baseline_window))
        .where(F.size("lately") >= min_days)
        .select(
            "campaign",
            "report_date",
            "impressions",
            array_median(F.col("lately")).alias("baseline"),
        )
        .withColumn("kind", F.when(is_spike, "spike").when(is_drop, "drop"))
        .where((baseline > 0) & F.col("kind").isNotNull())
    )
