"""Test streaming jobs across multiple batches, with failures before or after the final commit."""

from datetime import date
from functools import partial

import pytest

from adtally.reports.snapshot import build_monthly_snapshot
from adtally.sources.lines import number_in_name
from adtally.streaming.closed_days import (
    read_daily_totals,
    read_late_rows,
    start_closed_days,
)
from adtally.streaming.ingest import (
    read_ingested_daily_totals,
    read_ingested_lines,
    start_ingest,
    read_download_stream,
)
from adtally.streaming.leak_alerts import (
    LeakRule,
    read_alert_events,
    read_alerts,
    start_leak_alerts,
)
from adtally.streaming.placement_runs import read_runs, start_placement_runs
from adtally.streaming.restated_totals import read_totals, start_restated_totals
from adtally.streaming.runner import read_ad_row_stream
from adtally.streaming.snapshot import read_snapshot, start_snapshot
from tests.support.builders import (
    ad_rows,
    make_download,
    make_footprint,
    make_report_line,
    write_files,
)
from tests.support.compare import collect_sorted_rows
from tests.support.failures import stopped

pytestmark = pytest.mark.parametrize("when", ["before", "after"])


@pytest.fixture
def job(tmp_path):
    """Return the job's working directory."""
    return f"{tmp_path}/job"


@pytest.fixture
def deliver(spark, tmp_path, job):
    """Return a helper that writes any rows to the landing directory and runs a job to completion."""

    def write_and_run(start_query, *rows):
        if rows:
            ad_rows(spark, *rows).coalesce(1).write.mode("append").parquet(
                f"{tmp_path}/landing"
            )
        start_query(
            read_ad_row_stream(spark, f"{tmp_path}/landing"), folder=job
        ).awaitTermination()

    return write_and_run


def january(day):
    return date(2015, 1, day)


def test_ingests_each_download_exactly_once(spark, tmp_path, job, when):
    def write_and_run(files):
        landing_dir = write_files(tmp_path / "landing", files)
        start_ingest(
            read_download_stream(spark, landing_dir), job, file_id=number_in_name
        ).awaitTermination()

    write_and_run(
        {"2.csv": make_download([make_report_line(), make_report_line(), "not a row"])}
    )
    with stopped(when, "lines"):
        write_and_run(
            {"later/1.csv.gz": make_download([make_report_line(impressions=9)])}
        )
    write_and_run({})
    assert collect_sorted_rows(read_ingested_daily_totals(spark, job)) == [
        (1, january(1), 1, 9, 0),
        (2, january(1), 2, 2, 0),
    ]
    assert collect_sorted_rows(read_ingested_lines(spark, job).quarantine()) == [
        (2, 13, "width", "not a row")
    ]


def test_streaming_snapshot_matches_batch_snapshot(spark, deliver, job, when):
    footprint = make_footprint(spark, "Alpha")
    start_query = partial(start_snapshot, footprint=footprint)
    first_batch = [
        {"impressions": 5},
        {"campaign": None, "clicks": 1},
        {"report_date": None, "am_ct": 1},
    ]
    second_batch = [
        {"market": None, "impressions": 2},
        {"report_date": None, "nc_ct": 1},
    ]
    deliver(start_query, *first_batch)
    with stopped(when, "snapshot"):
        deliver(start_query, *second_batch)
    deliver(start_query)
    expected_df = build_monthly_snapshot(
        ad_rows(spark, *first_batch, *second_batch), footprint
    )
    assert collect_sorted_rows(read_snapshot(spark, job)) == collect_sorted_rows(
        expected_df
    )
    assert len(read_snapshot(spark, job).inputFiles()) == 2, "one file for each month"


def test_deduplicates_redelivered_rows_and_counts_late_rows_separately(
    spark, deliver, job, when, either_size
):
    on_time_row = {"row_id": 1, "loaded_at": "2015-01-08 23:59:59", "impressions": 10}
    late_row = {"row_id": 2, "loaded_at": "2015-01-09", "impressions": 3}
    deliver(
        start_closed_days, on_time_row, on_time_row, {"row_id": 9, "report_date": None}
    )
    with stopped(when, "seen_rows"):
        deliver(
            start_closed_days,
            on_time_row,
            late_row,
            late_row,
            {"row_id": 3, "clicks": 1},
        )
    deliver(start_closed_days, late_row)
    assert collect_sorted_rows(read_daily_totals(spark, job)) == [
        (january(1), "C", 2, 10, 1, 1, 3)
    ]
    assert collect_sorted_rows(read_late_rows(spark, job)) == collect_sorted_rows(
        ad_rows(spark, late_row)
    )


def test_restated_row_replaces_previous_version(spark, deliver, job, when, either_size):
    original = {"row_id": 5, "market": None, "campaign": "Old", "impressions": 10}
    restated = {
        "row_id": 6,
        "market": None,
        "campaign": None,
        "impressions": 4,
        "am_vt": 1,
    }
    outdated = {
        "row_id": 9,
        "market": None,
        "loaded_at": "2015-01-01",
        "impressions": 99,
    }
    deliver(start_restated_totals, original, {"row_id": 1, "clicks": 2})
    with stopped(when, "versions"):
        deliver(start_restated_totals, restated, restated)
    deliver(start_restated_totals, outdated, original, restated)
    expected = [("2015-01", None, 1, 4, 0, 1), ("2015-01", "C", 1, 0, 2, 0)]
    assert collect_sorted_rows(read_totals(spark, job)) == expected


def test_alerts_are_raised_and_withdrawn(spark, deliver, job, when):
    rule = LeakRule(days=2, min_impressions=100)
    start_query = partial(
        start_leak_alerts, footprint=make_footprint(spark, "Alpha"), rule=rule
    )
    below_threshold_row = {"publisher": "Small", "market": "Far", "impressions": 99}
    deliver(start_query, {"market": "Far", "impressions": 100}, below_threshold_row)
    with stopped(when, "alerts"):
        deliver(start_query, {"report_date": "2015-01-02", "impressions": 100})
    deliver(start_query)

    december_31 = date(2014, 12, 31)
    assert collect_sorted_rows(read_alerts(spark, job)) == [
        ("P", december_31, 100, 100, 1.0)
    ]
    events = collect_sorted_rows(
        read_alert_events(spark, job), "batch", "window_start", "event"
    )
    assert events == [
        (0, december_31, "raised"),
        (0, january(1), "raised"),
        (1, january(1), "withdrawn"),
    ]


def test_below_threshold_batches_accumulate_to_alert_across_month_boundary(
    spark, deliver, job, when
):
    rule = LeakRule(days=2, min_impressions=100)
    start_query = partial(
        start_leak_alerts, footprint=make_footprint(spark, "Alpha"), rule=rule
    )
    deliver(
        start_query, {"report_date": "2015-02-01", "market": "Far", "impressions": 60}
    )
    assert collect_sorted_rows(read_alerts(spark, job)) == []
    with stopped(when, "events"):
        deliver(start_query, {"report_date": "2015-01-31", "impressions": 40})
    deliver(start_query)
    assert collect_sorted_rows(read_alerts(spark, job)) == [
        ("P", january(31), 100, 60, 0.6)
    ]
    assert collect_sorted_rows(read_alert_events(spark, job), "batch", "event") == [
        (1, "raised")
    ]


def test_late_row_merges_two_placement_runs(spark, deliver, job, when):
    def make_rows_for_dates(*dates, impressions=1):
        return [{"report_date": day, "impressions": impressions} for day in dates]

    deliver(
        start_placement_runs,
        *make_rows_for_dates("2014-11-01", "2014-12-30", "2015-01-03", "2015-01-06"),
    )
    assert read_runs(spark, job).count() == 4
    with stopped(when, "runs"):
        deliver(start_placement_runs, *make_rows_for_dates("2015-01-01", "2015-01-03"))
    deliver(start_placement_runs, *make_rows_for_dates("2015-01-05", impressions=0))
    assert collect_sorted_rows(read_runs(spark, job)) == [
        (1, date(2014, 11, 1), date(2014, 11, 1), 1, 1),
        (1, date(2014, 12, 30), january(3), 3, 4),
        (1, january(6), january(6), 1, 1),
    ]
