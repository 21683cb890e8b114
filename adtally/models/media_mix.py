"""Estimate incremental orders per channel (publisher and buying model) with a media mix model.

The ad server uses last-touch attribution. This model ignores that attribution and explains each
market's daily orders as::

    market baseline + response * adstock(pressure)
    pressure = sum over the channels of lift * saturated impressions

The adstock and saturation curves, and the response inside and outside the footprint, come from a
within-market regression that pools all channels. The lifts are then fitted as a Poisson model by
expectation-maximisation: each pass allocates every day's orders among their possible causes.
Channels are only combined through sums, so their number is unlimited, and a window partition holds
one row per day for a single market. Days with no rows for a market count as zero.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.measures import total, total_cost
from adtally.functions.names import strip_commas_and_quotes
from adtally.operators.joins import choose_join_strategy
from adtally.reports.footprint import flag_footprint
from adtally.schema import ORDERS
from adtally.storage.scratch import checkpoint, materialize_to_scratch

# Grid search candidates: the fraction of an effect that remains after one day, and the daily
# impressions per channel and market at which the average impression is half as effective as the
# first.
DECAY_RATES = (0.0, 0.25, 0.5, 0.75)
HALF_SATURATIONS = (1e3, 1e4, 1e5, 1e6, 1e7, 1e8)

# Adstock is truncated once at most this fraction of the effect remains.
_ADSTOCK_CUTOFF = 0.001
# A channel's lift stays near 1 until it accounts for about this many orders.
_PRIOR_ORDERS = 2.0
# Minimum share of a market's orders assigned to its baseline, however much advertising explains.
_MIN_BASELINE_SHARE = 0.02
# Fraction of the previous update reapplied in each pass; roughly halves the number of passes.
_MOMENTUM = 0.5
_MARKET_DAY_KEY = ["market", "day"]


class ResponseCurves(NamedTuple):
    """Adstock decay, half-saturation point and response inside and outside the footprint."""

    decay: float = 0.0
    half_saturation: float = HALF_SATURATIONS[-1]
    response_inside: float = 0.0
    response_outside: float = 0.0


def attribute_orders(
    df: DataFrame,
    footprint: DataFrame,
    bookings_df: DataFrame | None = None,
    tolerance: float = 0.01,
    max_passes: int = 500,
) -> DataFrame:
    """Return one row per channel with its ``reported_orders`` and modelled ``caused_orders``.

    The target is the advertiser's own ``bookings_df`` if given, otherwise the orders in ``df``.
    ``lift`` is the effect of a channel's impression relative to an average one. The fit converges
    when a pass's relative change in caused orders is within ``tolerance``, and raises
    ``RuntimeError`` after ``max_passes``. Rows and bookings without a date or market are dropped.
    """
    delivery_df = checkpoint(_aggregate_daily_delivery(df))
    outcomes_df = (
        delivery_df if bookings_df is None else _select_daily_bookings(bookings_df)
    )
    calendar_df = checkpoint(
        flag_footprint(_build_market_calendar(delivery_df, outcomes_df), footprint)
    )
    curves = _fit_curves(delivery_df, calendar_df)
    lifts_df = _fit_lifts(delivery_df, calendar_df, curves, tolerance, max_passes)
    reported_df = delivery_df.groupBy("channel").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("spend").cast("decimal(22,2)").alias("spend"),
        F.sum("orders").alias("reported_orders"),
    )
    cost_per_order = F.try_divide(F.col("spend").cast("double"), "caused_orders")
    return reported_df.join(lifts_df, "channel").select(
        "channel.*",
        "impressions",
        "spend",
        "reported_orders",
        "caused_orders",
        "lift",
        cost_per_order.alias("cost_per_caused_order"),
        F.lit(curves.decay).alias("decay"),
        F.lit(curves.half_saturation).alias("half_saturation"),
    )


def _aggregate_daily_delivery(df: DataFrame) -> DataFrame:
    market = strip_commas_and_quotes("market")
    day = F.unix_date("report_date")
    return (
        df.dropna(subset=["report_date", "market"])
        .groupBy("publisher", "buy_model", market.alias("market"), day.alias("day"))
        .agg(
            total("impressions").alias("impressions"),
            total(*ORDERS).alias("orders"),
            total_cost().alias("spend"),
        )
        .withColumn("channel", F.struct("publisher", "buy_model"))
        .drop("publisher", "buy_model")
    )


def _select_daily_bookings(bookings_df: DataFrame) -> DataFrame:
    valid_df = bookings_df.dropna(subset=["order_date", "market"]).distinct()
    return valid_df.select(
        strip_commas_and_quotes("market").alias("market"),
        F.unix_date("order_date").alias("day"),
        F.col("order_count").alias("orders"),
    )


def _build_market_calendar(delivery_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Build a date spine of zero-filled ``orders`` for every active market.

    Covers each active day and its longest adstock horizon, up to the last active day.
    """
    active_df = checkpoint(
        outcomes_df.select(*_MARKET_DAY_KEY, "orders")
        .where("orders <> 0")
        .union(delivery_df.where("impressions > 0").select(*_MARKET_DAY_KEY, F.lit(0)))
        .groupBy(*_MARKET_DAY_KEY)
        .agg(F.sum("orders").alias("orders"))
    )
    active_days = np.array(
        [row["day"] for row in active_df.select("day").distinct().collect()], np.int32
    )
    days = np.unique(
        active_days[:, None]
        + np.arange(_adstock_horizon(max(DECAY_RATES)) + 1, dtype=np.int32)
    )
    date_spine = F.explode(F.lit(days[days <= max(active_days, default=0)]))
    zeros_df = (
        active_df.select("market").distinct().select("market", date_spine, F.lit(0))
    )
    orders = F.greatest(F.sum("orders"), F.lit(0)).alias("orders")
    return active_df.union(zeros_df).groupBy(*_MARKET_DAY_KEY).agg(orders)


def _adstock_horizon(decay: float) -> int:
    """Return the number of days an impression's effect carries over before it is truncated."""
    return math.floor(math.log(_ADSTOCK_CUTOFF, decay)) if decay else 0


def _fit_curves(delivery_df: DataFrame, calendar_df: DataFrame) -> ResponseCurves:
    """Grid search for the curves that explain the most within-market variance in orders."""
    pressures = F.array(
        *(F.sum(_apply_saturation(candidate)) for candidate in HALF_SATURATIONS)
    )
    # Order variance is close to the mean, so large markets would dominate an unweighted fit.
    weight = F.count("*") / (F.avg("orders") + 1)
    market_stats_df = (
        _join_daily_exposure(delivery_df, calendar_df, pressures.alias("pressures"))
        .select("*", F.posexplode("pressures").alias("curve", "pressure"))
        .withColumn(
            "lately",
            _collect_window_values(
                "pressure", -_adstock_horizon(max(DECAY_RATES)), "curve"
            ),
        )
        .withColumn("decay", F.explode(F.lit(list(DECAY_RATES))))
        .withColumn("carried", _decayed_sum("lately", F.col("decay")))
        .groupBy("market", "curve", "decay", "in_footprint")
        .agg(
            (weight * F.covar_pop("orders", "carried")).alias("covariance"),
            (weight * F.var_pop("carried")).alias("variance"),
        )
    )
    responses, explained_variance = [], F.lit(0.0)
    for footprint_filter in (F.col("in_footprint"), ~F.col("in_footprint")):
        covariance = F.sum(F.when(footprint_filter, F.col("covariance")).otherwise(0.0))
        variance = F.sum(F.when(footprint_filter, F.col("variance")))
        responses.append(F.greatest(F.try_divide(covariance, variance), F.lit(0.0)))
        explained_variance += responses[-1] * covariance
    half_saturation = F.get(F.lit(list(HALF_SATURATIONS)), "curve").alias(
        "half_saturation"
    )
    best_params = (
        market_stats_df.groupBy("decay", half_saturation)
        .agg(*responses, explained_variance.alias("explained"))
        .orderBy(F.desc("explained"), "decay", F.desc("half_saturation"))
        .drop("explained")
        .first()
    )
    return ResponseCurves(*best_params) if best_params else ResponseCurves()


def _fit_lifts(
    delivery_df: DataFrame,
    calendar_df: DataFrame,
    curves: ResponseCurves,
    tolerance: float,
    max_passes: int,
) -> DataFrame:
    exposures_df = delivery_df.withColumn(
        "exposure", _apply_saturation(curves.half_saturation)
    )
    channels_df = checkpoint(
        exposures_df.selectExpr("channel", "1D AS lift", "1D AS trial").distinct()
    )
    channel_join_hint = choose_join_strategy(channels_df)
    calendar_join_hint = choose_join_strategy(calendar_df)
    for _ in range(max_passes):
        lifts_df = channels_df.select("channel", "lift", "trial")
        exposure_lifts_df = exposures_df.join(
            lifts_df.hint(channel_join_hint), "channel"
        )
        response_df = _compute_exposure_response(
            exposure_lifts_df, calendar_df, curves
        ).hint(calendar_join_hint)
        attribution_df = exposure_lifts_df.join(
            response_df, _MARKET_DAY_KEY, "left"
        ).fillna(0, ["due", "credit"])
        channels_df = materialize_to_scratch(_refit_lifts(attribution_df), "lifts")
        exceeds_tolerance = channels_df.agg(
            F.sum("moved") > F.sum("caused_orders") * tolerance
        ).first()[0]
        if not exceeds_tolerance:
            return channels_df
    raise RuntimeError(f"the lifts did not settle in {max_passes} passes")


def _compute_exposure_response(
    exposure_lifts_df: DataFrame, calendar_df: DataFrame, curves: ResponseCurves
) -> DataFrame:
    """Compute the orders per unit of pressure for each market and day, using the ``trial`` lifts.

    ``due`` is the unit's expected orders on that day and over the adstock horizon, and ``credit``
    is the observed orders attributed to it.
    """
    decay = F.lit(curves.decay)
    market_window = Window.partitionBy("market")
    response_inside = F.when(F.col("in_footprint"), curves.response_inside)
    response = response_inside.otherwise(curves.response_outside)
    mean_orders = F.avg("orders").over(market_window)
    baseline = F.greatest(
        mean_orders - F.avg("driven").over(market_window),
        mean_orders * _MIN_BASELINE_SHARE,
    )
    observed_to_expected = F.coalesce(
        F.try_divide("orders", baseline + F.col("driven")), F.lit(0.0)
    )
    pressure = F.coalesce(F.sum(F.col("trial") * F.col("exposure")), F.lit(0.0))
    decay_weight_sum = (1 - decay ** F.size("ahead")) / (1 - decay)
    return (
        _join_daily_exposure(exposure_lifts_df, calendar_df, pressure.alias("pressure"))
        .withColumn(
            "lately",
            _collect_window_values("pressure", -_adstock_horizon(curves.decay)),
        )
        .withColumn("driven", response * _decayed_sum("lately", decay))
        .withColumn("surprise", observed_to_expected)
        .withColumn(
            "ahead", _collect_window_values("surprise", _adstock_horizon(curves.decay))
        )
        .select(
            *_MARKET_DAY_KEY,
            (response * decay_weight_sum).alias("due"),
            (response * _decayed_sum("ahead", decay)).alias("credit"),
        )
    )


def _refit_lifts(attribution_df: DataFrame) -> DataFrame:
    """Sum each channel's attributed orders and update its lift so expected orders match them."""
    attributed_orders = F.sum(F.col("trial") * F.col("exposure") * F.col("credit"))
    expected_orders = F.sum(F.col("exposure") * F.col("due"))
    lift = (attributed_orders + _PRIOR_ORDERS) / (expected_orders + _PRIOR_ORDERS)
    return attribution_df.groupBy("channel").agg(
        attributed_orders.alias("caused_orders"),
        (F.abs(lift - F.max("trial")) * expected_orders).alias("moved"),
        (lift * (lift / F.max("lift")) ** _MOMENTUM).alias("trial"),
        lift.alias("lift"),
    )


def _join_daily_exposure(
    delivery_df: DataFrame, calendar_df: DataFrame, pressure: Column
) -> DataFrame:
    """Add the ``pressure`` aggregate of each market's daily delivery to the calendar rows."""
    daily_df = (
        calendar_df.unionByName(delivery_df.drop("orders"), allowMissingColumns=True)
        .groupBy(*_MARKET_DAY_KEY)
        .agg(
            *(F.max(name).alias(name) for name in ("orders", "in_footprint")), pressure
        )
        .where("orders IS NOT NULL")
    )
    # The data is small but its windows are expensive, so size-based partitioning would idle cores.
    return daily_df.repartition(
        delivery_df.sparkSession.sparkContext.defaultParallelism, "market"
    )


def _apply_saturation(half_saturation: float) -> Column:
    impressions = F.greatest("impressions", F.lit(0))
    return impressions / (1 + impressions / half_saturation)


def _collect_window_values(
    column: str, offset_days: int, *partition_cols: str
) -> Column:
    """Collect a market's values from ``offset_days`` ahead (back if negative) to the row's day."""
    sort_order = F.col("day") if offset_days < 0 else F.desc("day")
    window = Window.partitionBy("market", *partition_cols).orderBy(sort_order)
    return F.collect_list(column).over(window.rangeBetween(-abs(offset_days), 0))


def _decayed_sum(array_col: str, decay: Column) -> Column:
    """Sum a ``_collect_window_values`` array, decaying each value by its distance in days."""
    return F.aggregate(array_col, F.lit(0.0), lambda acc, value: acc * decay + value)
