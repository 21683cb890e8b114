"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime

import pytest

from adtally.ingest import download_audit, token_lines
from adtally.ingest.headers import compare_headers
from adtally.plans import prepared
from adtally.reports import pacing, performance, quality, restatements
from adtally.sources.lines import LineSet
from adtally.sources.metadata import Header
from adtally.sources.tables import SCHEMAS
from tests.support.builders import (
    FIELD_NAMES,
    ad_rows,
    make_download,
    make_footprint,
    make_line_table,
    make_line_rows,
    make_report_line,
)
from tests.support.compare import collect_sorted_rows, collect_sorted_values


def january(day):
    return date(2015, 1, day)


@pytest.fixture
def table(spark):
    """Return a factory that builds ad rows from space-separated column names and row tuples."""
    return lambda columns, *rows: ad_rows(
        spark, *(dict(zip(columns.split(), row)) for row in rows)
    )


@pytest.fixture
def alpha(spark):
    return make_footprint(spark, "Alpha")


def test_monthly_change_is_null_after_missing_month(table):
    rows = [
        ("2014-10-31", 9),
        ("2014-12-01", 40),
        ("2015-01-01", 20),
        ("2015-01-31", 30),
    ]
    changes_df = pacing.monthly_change(table("report_date impressions", *rows))
    assert collect_sorted_rows(changes_df, "month", "previous_imps", "imps_growth") == [
        ("2014-10", None, None),
        ("2014-12", None, None),
        ("2015-01", 40, 0.25),
    ]


def test_rolling_window_spans_seven_calendar_days_for_null_campaign(table):
    rows = [
        (None, "2014-12-31", 1),
        (None, "2015-01-06", 10),
        (None, "2015-01-07", 100),
    ]
    totals_df = pacing.rolling_totals(table("campaign report_date impressions", *rows))
    actual = collect_sorted_rows(totals_df, "imps_7d", "imps_mtd", "imps_to_date")
    assert actual == [(1, 1, 1), (11, 10, 11), (110, 110, 111)]


def test_day_with_zero_net_impressions_ends_flight(table):
    rows = [
        (january(day), imps) for day, imps in [(1, 5), (2, 5), (3, 4), (3, -4), (5, 1)]
    ]
    flights_df = pacing.find_flights(table("report_date impressions", *rows))
    assert collect_sorted_rows(flights_df.drop("campaign", "spend")) == [
        (1, january(1), january(2), 10, None),
        (2, january(5), january(5), 1, 2),
    ]


def test_exactly_four_times_median_is_not_an_anomaly(table):
    daily_impressions = enumerate([900, *[100] * 6, 400, 401, 25, 24], start=1)
    anomalies_df = pacing.detect_anomalies(
        table(
            "report_date impressions",
            *((january(day), imps) for day, imps in daily_impressions)
        )
    )
    assert collect_sorted_rows(anomalies_df, "impressions", "baseline", "kind") == [
        (24, 100, "drop"),
        (401, 100, "spike"),
    ]


def test_out_of_footprint_ranking_breaks_ties_by_publisher_name(table, alpha):
    rows = [
        ("B", "Far", 5),
        ("A", None, 5),
        ("A", "Alpha", 15),
        ("C", "Far", 4),
        (None, "Far", 9),
    ]
    ranked_df = performance.top_out_of_footprint_publishers(
        table("publisher market impressions", *rows), alpha, 2
    )
    assert collect_sorted_rows(ranked_df, "leak_rank", "publisher", "out_share") == [
        (1, "A", 0.25),
        (2, "B", 1),
    ]


def test_funnel_rates_and_prices_are_null_for_zero_denominator(table, alpha):
    columns = "market impressions clicks loopq_ct am_ct nc_vt media_cost"
    df = table(columns, ("Alpha", 1000, 10, 8, 1, 3, 20), ("Far", 3000, 0, 0, 0, 0, 20))
    funnel_columns = (
        "in_footprint",
        "click_rate",
        "qualification_rate",
        "close_rate",
        "view_share",
    )
    assert collect_sorted_rows(
        performance.build_funnel(df, alpha), *funnel_columns
    ) == [
        (False, 0, 0, None, None),
        (True, 0.01, 0.008, 0.5, 0.75),
    ]
    prices = collect_sorted_rows(
        performance.effective_prices(df, alpha).drop("month", "buy_model")
    )
    assert prices == [(40, 10, 40, 4, 10)]


def test_markets_with_equal_demand_share_a_rank(table, alpha):
    df = table(
        "market loopq_vt", ("X, Y", 1), ("X Y", 2), ("Z", 3), ("W", 1), ("Alpha", 9)
    )
    ranked_df = performance.rank_expansion_candidates(df, alpha)
    assert collect_sorted_rows(ranked_df, "demand_rank", "market") == [
        (1, "X Y"),
        (1, "Z"),
        (3, "W"),
    ]


def test_market_in_two_states_is_counted_once(spark, table):
    market_rows = [
        ("Alpha", "East", "BB"),
        ("Alpha", "East", "BB"),
        ("Alpha", "West", "AA"),
    ]
    markets_df = spark.createDataFrame(
        market_rows, ["dma", "region_name", "state_code"]
    )
    totals_df = performance.regional_totals(
        table("market impressions", ("Alpha", 5), ("Far", 2)), markets_df
    )
    assert collect_sorted_rows(
        totals_df, "region_name", "state_code", "impressions"
    ) == [
        *[(None, None, 2)] * 2,
        (None, None, 7),
        ("East", None, 5),
        ("East", "BB", 5),
    ]


def test_spend_concentration_stops_at_exactly_eighty_percent(table):
    rows = [
        ("A", 1, 50),
        ("A", 2, 30),
        ("A", 3, 20),
        ("B", 1, "79.99"),
        ("B", 2, "20.01"),
    ]
    top_placements_df = performance.spend_concentration(
        table("campaign placement_id media_cost", *rows)
    )
    assert collect_sorted_rows(top_placements_df, "campaign", "placement_id") == [
        ("A", 1),
        ("A", 2),
        ("B", 1),
        ("B", 2),
    ]


def test_campaign_does_not_overlap_with_itself(table):
    rows = [("A", "X", 1), ("A", "X", 2), ("A", "Y", 4), ("B", "Y", 8), ("C", "X", 0)]
    overlap_df = performance.campaign_overlap(
        table("campaign market impressions", *rows)
    )
    assert collect_sorted_rows(overlap_df) == [
        ("A", 2, 1, 7, 4, 1),
        ("B", 1, 1, 8, 8, 1),
    ]


def test_versions_are_ordered_by_load_time_and_then_by_id(table, alpha):
    versions = [
        (7, "2015-01-02", 10),
        (2, "2015-01-05", 4),
        *[(1, "2015-01-05", 30)] * 2,
    ]
    df = table("row_id loaded_at impressions", *versions)
    changes_df = restatements.build_change_log(df).drop("clks_change", "orders_change")
    assert collect_sorted_rows(changes_df) == [(1, 2, 7, 3, 20), (2, 3, 1, 0, -26)]
    for cutoff, expected_impressions in (("2015-01-05", 10), ("2015-01-06", 4)):
        snapshot_df = restatements.monthly_snapshot_as_of(df, alpha, cutoff)
        assert collect_sorted_values(snapshot_df, "total_imps") == [
            expected_impressions
        ]
    delays_df = restatements.arrival_delay_distribution(df)
    assert collect_sorted_rows(delays_df, "lag_days", "row_count", "arrived_share") == [
        (1, 1, 1 / 3),
        (4, 2, 1),
    ]


def test_reverted_publisher_name_creates_new_version(table):
    rows = [
        (january(day), name)
        for day, name in enumerate(["A", None, "A", "B", "A"], start=1)
    ]
    history_df = restatements.publisher_history(table("report_date publisher", *rows))
    assert collect_sorted_rows(history_df.drop("placement_id")) == [
        (1, "A", january(1), january(4)),
        (2, "B", january(4), january(5)),
        (3, "A", january(5), None),
    ]


def test_reports_every_rule_violation_per_row(table):
    rows = [
        (1, "C", 5, 5),
        (2, None, 1, 2),
        (3, "C", -1, None),
        (4, "C", 1, 0),
        (4, "C", 1, 0),
    ]
    assert collect_sorted_rows(
        quality.find_rule_violations(table("row_id campaign impressions clicks", *rows))
    ) == [
        (2, "clicks_over_impressions", 1),
        (2, "missing_key", 1),
        (3, "missing_counter", 1),
        (3, "negative_counter", 1),
        (4, "repeated", 2),
    ]


def test_profiles_text_column(table):
    df = table(
        "campaign", *((name,) for name in ["b", "b", "a", "a", " A ", " ", None])
    )
    assert collect_sorted_rows(quality.profile_text_columns(df, ["campaign"])) == [
        ("campaign", 1, 1, 4, 3, 3, "a", 2)
    ]


def test_download_audit_finds_footer_mismatches_duplicates_and_coverage_gaps(spark):
    body = [make_report_line(impressions=2), make_report_line(impressions=3), "bad"]
    files = {
        1: make_download(
            body, period="2015-01-01,2015-01-10", footer="All rows:,,,,,5,0"
        ),
        2: make_download(
            body[::-1], period="2015-01-03,2015-01-04", footer="All rows:,,,,,6,0"
        ),
        3: make_download(body * 2, period="2015-01-13,2015-01-20", footer="cut off"),
    }
    lines_df = make_line_table(spark, files)
    reconciliation_df = download_audit.reconcile_footers(LineSet.of(lines_df))
    assert collect_sorted_rows(
        reconciliation_df, "file_id", "sound_lines", "status"
    ) == [
        (1, 2, "match"),
        (2, 2, "mismatch"),
        (3, 4, "no_footer"),
    ]
    file_metadata = [
        (file_id, "name", datetime(2015, 2, 9 - file_id)) for file_id in files
    ]
    duplicates_df = download_audit.find_duplicate_files(
        spark.createDataFrame(file_metadata, SCHEMAS["report_files"]), lines_df
    )
    assert collect_sorted_rows(duplicates_df) == [
        (1, 3, 2, 2),
        (2, 3, 2, 2),
        (3, 6, 1, 3),
    ]
    assert collect_sorted_rows(download_audit.find_coverage_gaps(lines_df)) == [
        ("A", january(11), january(12), 2)
    ]


def test_detects_schema_drift_and_token_mismatches(spark):
    header = Header(("date", "clicks", "campaign"))
    drift_df = compare_headers(
        make_line_table(spark, {1: make_download([], ["Date", "Campaign", "Cost"])}),
        header,
    )
    assert collect_sorted_rows(drift_df.drop("file_id")) == [
        ("campaign", 2, 1, "moved"),
        ("clicks", 1, -1, "missing"),
        ("cost", -1, 2, "extra"),
        ("date", 0, 0, "same"),
    ]
    mismatches_df = token_lines.find_token_mismatches(
        make_line_table(spark, {1: ['d,"1,000",c', "d,,c", '"open']}), header
    )
    assert collect_sorted_rows(mismatches_df) == [(1, 2, 3, 2, 1, "clicks")]


def test_reports_on_prepared_lines(spark):
    lines = [
        make_report_line("2015-02-01", impressions=2),
        make_report_line(market="Far", impressions=5),
        "x",
    ]
    tables = {
        "prepared_lines": make_line_rows({1: lines}),
        "header_files": [("fields.csv", ",".join(FIELD_NAMES))],
        "market_lines": [(1, "1,East,AA,,Alpha,Hub,A,Yes")],
    }

    def run_report(report_fn, *columns):
        result_df = report_fn(
            spark, lambda _, name: spark.createDataFrame(tables[name], SCHEMAS[name])
        )
        return collect_sorted_rows(result_df, *columns)

    assert run_report(prepared.filter_lines_by_month, "line_no") == [(2,)]
    assert run_report(prepared.distinct_line_months) == [("2015-01", 2), ("2015-02", 1)]
    flags = run_report(prepared.flag_footprint_lines, "line_no", "in_footprint")
    assert flags == [(1, True), (2, False), (3, False)]
    assert run_report(prepared.line_footprint_metrics, "total_imps", "out_imps") == [
        (7, 5)
    ]
    assert run_report(prepared.split_lines_by_field) == [(None, 1, 1), ("CPM", 2, 1)]
