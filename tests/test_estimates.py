"""Tests comparing sample- and sketch-based estimates with exact results."""

import pytest

from adtally.plans import estimates
from adtally.plans import sql_parts as sql
from adtally.reports.estimates import (
    active_placements_between,
    build_daily_placement_sketches,
    estimate_publisher_cardinality,
    trailing_active_placements,
)
from adtally.schema import NAME_FIELDS
from tests.support.builders import ad_rows
from tests.support.compare import collect_sorted_rows, run_sql


def pair_with_exact(estimated_df, exact, *key_columns):
    """Pair estimated and exact rows by key, asserting that both sides have the same keys."""
    estimated = {
        tuple(row[column] for column in key_columns): row
        for row in estimated_df.collect()
    }
    exact = {tuple(row[column] for column in key_columns): row for row in exact}
    assert estimated.keys() == exact.keys()
    return [(estimated[key], exact[key]) for key in exact]


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_publisher_cardinality_estimates_are_within_tolerance(spark, tables):
    exact = run_sql(
        tables,
        f"""SELECT {sql.MONTH} AS month, publisher, count(*) AS row_count,
            count(DISTINCT placement_id) AS placements,
            count(DISTINCT placement_id || ':' || market) AS pairs
        FROM ad_rows GROUP BY ALL""",
    )
    estimated_df = estimates.approx_publisher_breadth(spark, tables)
    for row, expected in pair_with_exact(estimated_df, exact, "month", "publisher"):
        assert row.row_count == expected["row_count"]
        assert row.placements == approx_count(expected["placements"])
        assert row.placement_markets == approx_count(expected["pairs"])


def test_active_placement_estimates_are_within_tolerance(spark, tables):
    daily_placements = run_sql(
        tables,
        f"""SELECT buy_model, report_date, list(DISTINCT placement_id) AS placements
        FROM ad_rows WHERE impressions > 0 AND {sql.HAS_FACT_KEY} GROUP BY ALL""",
    )
    estimated_df = estimates.approx_active_placements(spark, tables)
    for row, _ in pair_with_exact(
        estimated_df, daily_placements, "buy_model", "report_date"
    ):
        history = [day for day in daily_placements if day["buy_model"] == row.buy_model]
        for window_days in (1, 7, 28):
            active_placements = {
                placement
                for day in history
                if 0 <= (row.report_date - day["report_date"]).days < window_days
                for placement in day["placements"]
            }
            assert row[f"active_{window_days}d"] == approx_count(len(active_placements))


def test_estimates_are_invariant_to_duplicates_and_row_order(spark):
    input_df = spark.range(0, 20_000, 1, 1).selectExpr(
        "id AS placement_id",
        "date_add('2015-01-01', int(id % 3)) AS report_date",
        "1 AS impressions",
        *(f"'any' AS {name}" for name in NAME_FIELDS),
    )
    shuffled_df = input_df.union(input_df.where("placement_id < 7000")).repartition(3)

    def collect_estimates(df):
        active_df = trailing_active_placements(build_daily_placement_sketches(df))
        return collect_sorted_rows(
            estimate_publisher_cardinality(df).drop("row_count")
        ), collect_sorted_rows(active_df)

    cardinalities, active_counts = collect_estimates(input_df)
    assert cardinalities[0][-1] == approx_count(20_000) and active_counts[-1][
        -1
    ] == approx_count(20_000)
    assert collect_estimates(shuffled_df) == (cardinalities, active_counts)


def test_counts_active_placements_in_date_range(spark):
    deliveries = [(1, 1), (2, 1), (2, 2), (3, 2), (3, 3), (4, 4)]
    ads_df = ad_rows(
        spark,
        *(
            {
                "report_date": f"2015-01-0{day}",
                "placement_id": placement,
                "impressions": 1,
            }
            for day, placement in deliveries
        ),
    )
    active_df = active_placements_between(
        build_daily_placement_sketches(ads_df), "2015-01-02", "2015-01-03"
    )
    assert collect_sorted_rows(active_df) == [("CPM", 3)]


def test_impression_quantiles_are_within_rank_error_bounds(spark, tables):
    exact = run_sql(
        tables,
        f"""SELECT {sql.MONTH} AS month, buy_model, list(impressions) AS impressions
        FROM ad_rows WHERE impressions IS NOT NULL GROUP BY ALL""",
    )
    estimated_df = estimates.approx_impression_quantiles(spark, tables)
    for row, expected in pair_with_exact(estimated_df, exact, "month", "buy_model"):
        values = expected["impressions"]
        assert row.row_count == len(values)
        for probability, quantile in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert quantile in values
            assert (
                sum(value < quantile for value in values)
                <= (probability + 0.002) * len(values) + 1
            )
            assert (
                sum(value <= quantile for value in values)
                >= (probability - 0.002) * len(values) - 1
            )


def test_sampled_impressions_are_within_six_standard_errors(spark, tables):
    exact = run_sql(
        tables,
        f"""SELECT month, sum(imps) AS total, 3 * sqrt(sum(imps * imps)) AS total_error,
            sum(imps) FILTER (NOT inside) AS outside,
            3 * sqrt(sum(imps * imps) FILTER (NOT inside)) AS outside_error
        FROM (SELECT *, impressions::DOUBLE AS imps FROM {sql.with_month_and_footprint_flag()})
        WHERE month IS NOT NULL GROUP BY month""",
    )
    for row, expected in pair_with_exact(
        estimates.sampled_footprint_estimate(spark, tables), exact, "month"
    ):
        assert row.est_total_imps == pytest.approx(
            expected["total"], abs=6 * expected["total_error"]
        )
        assert row.est_out_imps == pytest.approx(
            expected["outside"], abs=6 * expected["outside_error"]
        )


def test_stratified_sample_draws_source_rows_and_weights_sum_to_stratum_size(
    spark, tables
):
    exact = run_sql(
        tables,
        "SELECT campaign, list(DISTINCT row_id) AS ids FROM ad_rows GROUP BY ALL",
    )
    sample = estimates.stratified_campaign_sample(spark, tables).collect()
    for campaign in exact:
        sampled_rows = [row for row in sample if row.campaign == campaign["campaign"]]
        source_ids = set(campaign["ids"])
        assert (
            len(sampled_rows)
            == len({row.row_id for row in sampled_rows} & source_ids)
            == min(len(source_ids), 750)
        )
        assert sum(row.weight for row in sampled_rows) == pytest.approx(len(source_ids))
