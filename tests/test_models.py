"""Tests for model accuracy on held-out days and the invariants of converged fits."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import reduce
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtally.models.budget import reallocate_budget
from adtally.models.click_rates import predict_click_rates
from adtally.models.forecast import forecast_delivery
from adtally.models.media_mix import attribute_orders
from adtally.models.order_rates import log_rising_factorial, smooth_order_rates
from adtally.models.propensity import predict_orders
from adtally.models.segments import build_placement_profiles
from adtally.models.similarity import find_similar_campaigns
from adtally.plans import inputs, models
from adtally.plans import sql_parts as sql
from adtally.schema import ORDERS, QUALIFICATIONS
from adtally.sources.tables import SCHEMAS
from tests.support.brute_force import cosine_similarity
from tests.support.builders import ad_rows, make_footprint
from tests.support.compare import collect_sorted_rows, run_sql

FIRST_DAY = models.FIRST_PREDICTED_DAY
TRAINING_FILTER = f"report_date < '{FIRST_DAY}' AND impressions > 0 AND clicks BETWEEN 0 AND impressions"


def log_loss(successes, trials, rate):
    return -np.sum(successes * np.log(rate) + (trials - successes) * np.log1p(-rate))


def with_future_zeroed(rows, counter):
    return rows.withColumn(
        counter, F.expr(f"if(report_date < '{FIRST_DAY}', {counter}, 0)")
    )


def test_fitted_clicks_match_publisher_and_market_marginals(spark, tables):
    effects = models.publisher_market_effects(spark, tables).toPandas()
    product_of_factors = (
        effects.impressions * effects.publisher_factor * effects.market_factor
    )
    np.testing.assert_allclose(effects.expected_clicks, product_of_factors)
    for dimension in ("publisher", "market"):
        # Group by bytes because pandas compares strings only up to the first NUL byte.
        groups = effects.groupby(effects[dimension].map(str.encode))
        assert (groups[f"{dimension}_factor"].nunique() == 1).all()
        clicks = groups.clicks.sum()
        expected = groups.expected_clicks.sum()
        assert ((expected - clicks).abs() <= np.maximum(clicks * 0.001, 0.1)).all()


def test_click_rate_model_beats_global_rate_on_holdout_month(spark, warehouse):
    (training_stats,) = run_sql(
        warehouse,
        f"SELECT sum(clicks) / sum(impressions) AS rate FROM ad_rows WHERE {TRAINING_FILTER}",
    )
    predictions = models.click_rate_model(spark, warehouse).toPandas()
    observed_rates = np.clip(
        predictions.clicks / predictions.impressions, 1e-15, 1 - 1e-15
    )
    saturated_loss, model_loss, baseline_loss = (
        log_loss(predictions.clicks, predictions.impressions, rate)
        for rate in (observed_rates, predictions.predicted_rate, training_stats["rate"])
    )
    assert model_loss - saturated_loss <= 0.7 * (baseline_loss - saturated_loss)


def test_click_rate_model_does_not_leak_future_clicks(spark, awkward_warehouse):
    ads_df = inputs.ad_rows(spark, awkward_warehouse).where(
        "clicks BETWEEN 0 AND impressions"
    )
    rates, masked_rates = (
        [row[-1] for row in collect_sorted_rows(predict_click_rates(df, FIRST_DAY))]
        for df in (ads_df, with_future_zeroed(ads_df, "clicks"))
    )
    assert rates == pytest.approx(masked_rates)
    assert 0 < min(rates) and max(rates) < 1


def test_propensity_model_meets_auc_and_log_loss_thresholds_on_holdout_month(
    spark, warehouse
):
    (training_stats,) = run_sql(
        warehouse,
        f"""SELECT avg(({sql.ORDERS} > 0)::INT) AS share
        FROM (SELECT DISTINCT * FROM ad_rows WHERE {TRAINING_FILTER})""",
    )
    predictions = models.order_propensity_model(spark, warehouse).toPandas()
    labels = predictions.has_order.astype(int)
    mean_positive_rank = predictions.probability.rank()[predictions.has_order].mean()
    auc = (mean_positive_rank - (labels.sum() + 1) / 2) / (1 - labels).sum()
    assert auc >= 0.8
    assert log_loss(labels, 1, predictions.probability) <= 0.85 * log_loss(
        labels, 1, training_stats["share"]
    )


def test_each_holdout_row_gets_one_valid_probability(spark, awkward_warehouse):
    holdout_filter = TRAINING_FILTER.replace("<", ">=", 1)
    expected = run_sql(
        awkward_warehouse, f"SELECT DISTINCT row_id FROM ad_rows WHERE {holdout_filter}"
    )
    predictions = models.order_propensity_model(spark, awkward_warehouse).toPandas()
    assert sorted(predictions.row_id) == sorted(row["row_id"] for row in expected)
    assert predictions.probability.between(0, 1, inclusive="neither").all()


def test_prior_weight_maximizes_likelihood(spark, tables):
    placements = models.smoothed_order_rates(spark, tables).toPandas()
    orders = placements.order_count
    impressions = placements.impressions
    global_rate = orders.sum() / impressions.sum()

    def log_likelihood(weight):
        shape = global_rate * weight
        gamma_terms = sum(
            math.lgamma(shape + count) - math.lgamma(shape) for count in orders
        )
        power_terms = shape * np.log1p(impressions / weight) + orders * np.log(
            weight + impressions
        )
        return gamma_terms - power_terms.sum()

    (weight,) = placements.prior_weight.unique()
    assert weight == pytest.approx(
        max(np.geomspace(1, 1e9, 2000), key=log_likelihood), rel=0.03
    )
    expected = (orders + global_rate * weight) / (impressions + weight)
    np.testing.assert_allclose(placements.smoothed_rate, expected)


def test_log_rising_factorial_matches_sum_of_logs(spark):
    cases_df = spark.createDataFrame(
        product([1e-6, 0.5, 7.0, 1e7], [0, 1, 300]), "base double, n int"
    )
    results_df = cases_df.withColumn(
        "log", log_rising_factorial(F.col("base"), F.col("n"))
    )
    for base, count, result in results_df.collect():
        expected = sum(math.log(base + step) for step in range(count))
        assert result == pytest.approx(expected, abs=1e-6)


def test_segment_clusters_are_compact_and_converged(spark, warehouse):
    placements = models.placement_segments(spark, warehouse).toPandas()
    features = placements.drop(columns=["placement_id", "segment"])
    z_scores = (features - features.mean()) / features.std(ddof=0)
    centroids = z_scores.groupby(placements.segment).mean()
    squared_distances = (
        (z_scores.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (
        squared_distances[np.arange(len(z_scores)), placements.segment].sum()
        <= 0.6 * z_scores.size
    )
    assert (squared_distances.argmin(axis=1) == placements.segment).mean() >= 0.95


def test_forecast_beats_seasonal_naive_baseline(spark, warehouse):
    daily_totals = run_sql(
        warehouse,
        "SELECT campaign, report_date, sum(impressions) AS imps FROM ad_rows GROUP BY ALL",
    )
    actuals = {
        (row["campaign"], row["report_date"]): row["imps"] or 0 for row in daily_totals
    }
    forecast_error = baseline_error = 0
    for campaign, day, actual, forecast in collect_sorted_rows(
        models.campaign_delivery_forecast(spark, warehouse)
    ):
        assert actual == actuals.get((campaign, day), 0)
        forecast_error += abs(forecast - actual)
        baseline_error += abs(actuals.get((campaign, day - timedelta(7)), 0) - actual)
    assert forecast_error < baseline_error


def test_forecast_does_not_leak_future_impressions(spark, awkward_warehouse):
    ads_df = inputs.ad_rows(spark, awkward_warehouse)
    forecasts, masked_forecasts = (
        [row[-1] for row in collect_sorted_rows(forecast_delivery(df, FIRST_DAY))]
        for df in (ads_df, with_future_zeroed(ads_df, "impressions"))
    )
    assert forecasts == pytest.approx(masked_forecasts)
    assert 0 <= min(forecasts) and max(forecasts) < math.inf


@pytest.mark.parametrize("block_rows", [10, 1000])
def test_similar_campaigns_match_brute_force_search(spark, tables, block_rows):
    market_totals = run_sql(
        tables,
        f"""SELECT campaign, {sql.bare("market")} AS name, sum(impressions)::DOUBLE AS imps
        FROM ad_rows WHERE impressions > 0 AND campaign || market IS NOT NULL GROUP BY ALL""",
    )
    vectors = defaultdict(Counter)
    for row in market_totals:
        vectors[row["campaign"]][row["name"]] = row["imps"]
    exact_similarities = {
        campaign: {
            other: cosine_similarity(vector, vectors[other])
            for other in vectors
            if other != campaign
        }
        for campaign, vector in vectors.items()
    }
    neighbours_df = find_similar_campaigns(
        inputs.ad_rows(spark, tables), block_rows=block_rows
    )
    top_k_hits = 0
    for campaign, neighbour, _, similarity in collect_sorted_rows(neighbours_df):
        assert similarity == pytest.approx(exact_similarities[campaign][neighbour])
        top_k_hits += (
            sum(
                score > similarity + 1e-9
                for score in exact_similarities[campaign].values()
            )
            < 5
        )
    assert top_k_hits == sum(
        min(np.count_nonzero([*scores.values()]), 5)
        for scores in exact_similarities.values()
    )


def test_budget_steps_preserve_total_spend_and_never_reduce_expected_orders(
    spark, tables
):
    plan = models.budget_reallocation(spark, tables).toPandas()
    metric_columns = ["current_spend", "planned_spend", "expected_orders"]
    step_totals = plan.groupby(["campaign", "step"])[metric_columns].sum()
    assert (step_totals.planned_spend == step_totals.current_spend).all()
    gains = step_totals.groupby("campaign").expected_orders.diff().dropna()
    assert gains.min() > -1e-6 and gains.sum() > 0
    assert (plan.planned_spend > 0).all()


@pytest.mark.parametrize("orders", [0, 50])
def test_reallocates_budget_away_from_out_of_footprint_and_costly_publishers(
    spark, orders
):
    base_row = {"impressions": 10_000, "am_ct": orders, "media_cost": 100}
    ads_df = ad_rows(
        spark,
        {**base_row, "publisher": "Good"},
        {**base_row, "publisher": "Leaking", "market": "Far"},
        {**base_row, "publisher": "Costly", "media_cost": 900},
    )
    plan_df = reallocate_budget(ads_df, make_footprint(spark, "Alpha"), steps=2).where(
        "step = 2"
    )
    increased_spend_df = plan_df.where("planned_spend > current_spend")
    assert collect_sorted_rows(increased_spend_df, "publisher") == [("Good",)]


def test_media_mix_attributes_orders_to_causal_channel(spark):
    # Synthetic data: one channel drives orders over several days, but they are reported under the other.
    rng = np.random.default_rng(4)
    rows, true_effect = [], 0
    for market in range(12):
        causal_imps, noncausal_imps = rng.integers(0, 4000, (2, 80)) * (
            rng.random((2, 80)) < 0.5
        )
        incremental_orders = np.convolve(
            causal_imps / (1 + causal_imps / 1e4) / 100, 0.5 ** np.arange(8)
        )[:80]
        true_effect += incremental_orders.sum()
        for day, orders in enumerate(
            rng.poisson(5 + market + incremental_orders).tolist()
        ):
            base_row = {
                "market": f"M{market}",
                "report_date": date(2015, 1, 1) + timedelta(day),
            }
            rows.append(
                {**base_row, "publisher": "Cause", "impressions": int(causal_imps[day])}
            )
            rows.append(
                {**base_row, "impressions": int(noncausal_imps[day]), "am_vt": orders}
            )

    attribution_df = attribute_orders(
        ad_rows(spark, *rows), make_footprint(spark, "M0", "M1", "M2")
    )
    causal_channel, noncausal_channel = attribution_df.orderBy("publisher").collect()
    assert causal_channel.decay == 0.5
    assert (causal_channel.reported_orders, causal_channel.caused_orders) == (
        0,
        pytest.approx(true_effect, rel=0.15),
    )
    assert noncausal_channel.caused_orders < 0.1 * noncausal_channel.reported_orders


def test_media_mix_recovers_known_effect_from_sparse_and_zero_filled_series(spark):
    # Synthetic data: impressions on about one day in twelve, and bookings only on days with orders.
    rng = np.random.default_rng(5)
    rows = []
    zero_rows = []
    bookings = []
    true_effect = 0
    for market in map(str, range(10)):
        impressions = rng.integers(500, 3000, 90) * (rng.random(90) < 1 / 12)
        incremental_orders = np.convolve(impressions / 400, 0.75 ** np.arange(90))[:90]
        true_effect += incremental_orders.sum()
        for day_index, orders in enumerate(
            rng.poisson(0.3 + incremental_orders).tolist()
        ):
            day = date(2015, 1, 1) + timedelta(day_index)
            row = {
                "market": market,
                "report_date": day,
                "impressions": int(impressions[day_index]),
            }
            (rows if row["impressions"] else zero_rows).append(row)
            bookings += [(len(bookings), day, market, orders)] * 2 * bool(orders)
    bookings_df = spark.createDataFrame(bookings, SCHEMAS["booked_orders"])
    sparse_fit, zero_filled_fit = (
        attribute_orders(
            ad_rows(spark, *input_rows), make_footprint(spark), bookings_df
        ).first()
        for input_rows in (rows, rows + zero_rows)
    )
    assert (sparse_fit.decay, sparse_fit.caused_orders) == (
        0.75,
        pytest.approx(true_effect, rel=0.1),
    )
    assert zero_filled_fit.caused_orders == pytest.approx(sparse_fit.caused_orders)
    with pytest.raises(RuntimeError, match="did not settle"):
        attribute_orders(
            ad_rows(spark, *rows), make_footprint(spark), bookings_df, 0, max_passes=1
        )


def test_raises_when_fit_does_not_converge(spark, warehouse, monkeypatch):
    monkeypatch.setattr("adtally.models.click_rates.MAX_SWEEPS", 1)
    monkeypatch.setattr("adtally.models.segments.MAX_ITERATIONS", 1)
    for model in (models.click_rate_model, models.placement_segments):
        with pytest.raises(RuntimeError, match="did not settle"):
            model(spark, warehouse)


def test_forecast_learns_weekly_seasonality_from_older_history(spark):
    origin = date.fromisoformat(FIRST_DAY)
    older_rows = [
        {"report_date": origin - timedelta(n), "impressions": 0 if n % 7 == 6 else 60}
        for n in range(70, 98)
    ]
    recent_rows = [
        {"report_date": origin - timedelta(n), "impressions": 60} for n in (1, 2, 3)
    ]
    forecasts = [
        row[-1]
        for row in collect_sorted_rows(
            forecast_delivery(ad_rows(spark, *older_rows, *recent_rows), FIRST_DAY)
        )
    ]
    assert forecasts[0] == pytest.approx(60) and forecasts[1] < 5


def test_propensity_model_does_not_leak_future_orders(spark, awkward_warehouse):
    ads_df = inputs.ad_rows(spark, awkward_warehouse)
    footprint = make_footprint(spark, "Beta")
    masked_df = reduce(with_future_zeroed, (*QUALIFICATIONS, *ORDERS), ads_df)
    probabilities, masked_probabilities = (
        dict(
            collect_sorted_rows(
                predict_orders(df, footprint, FIRST_DAY), "row_id", "probability"
            )
        )
        for df in (ads_df, masked_df)
    )
    assert probabilities == pytest.approx(masked_probabilities, rel=1e-4)


def test_placement_models_aggregate_features_from_ad_rows(spark):
    ads_df = ad_rows(
        spark,
        {"impressions": 750, "clicks": 6, "loopq_ct": 1, "am_ct": 2},
        {"impressions": 250, "clicks": 4, "loopq_vt": 4, "nc_vt": 1, "market": "Far"},
        {"impressions": 999, "placement_id": 2, "am_vt": None},
    )
    (profile,) = collect_sorted_rows(
        build_placement_profiles(ads_df, make_footprint(spark, "Alpha"))
    )
    assert profile == pytest.approx((1, math.log(1000), 0.01, 0.005, 0.25))
    totals = collect_sorted_rows(
        smooth_order_rates(ads_df), "placement_id", "impressions", "order_count"
    )
    assert totals == [(1, 1000, 3), (2, 999, 0)]
