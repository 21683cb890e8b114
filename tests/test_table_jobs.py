"""Test table maintenance jobs for idempotency, out-of-order input and failure recovery."""

from datetime import date, datetime

import pytest

from adtally.jobs.current_facts import CurrentFactStore
from adtally.jobs.load import load_downloads, load_prepared
from adtally.jobs.redownloads import LatestDownloadStore
from adtally.jobs.resumable_load import ResumableLoad
from adtally.jobs.stored_snapshot import SnapshotStore
from adtally.reports.snapshot import build_monthly_snapshot
from adtally.sources.lines import LineSet, number_in_name
from tests.support.builders import (
    FIELD_NAMES,
    COLUMN_HEADERS,
    ad_rows,
    make_download,
    make_footprint,
    make_line_table,
    make_report_line,
    write_files,
)
from tests.support.compare import (
    get_physical_plan,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.support.failures import stopped


def make_file_listing(spark, *file_ids):
    """Build a file listing, using each file ID as its download day in February 2015."""
    files = [(file_id, datetime(2015, 2, file_id)) for file_id in file_ids]
    return spark.createDataFrame(files, "file_id bigint, downloaded_at timestamp_ntz")


def test_every_body_line_is_loaded_or_quarantined_once(spark, tmp_path):
    # Synthetic malformed lines, keyed by their expected quarantine reason.
    malformed_lines = {
        "quoting": make_report_line(campaign='"open'),
        "width": "",
        "date": ",".join(COLUMN_HEADERS),
        "number": make_report_line(impressions=" 1"),
    }
    valid_lines = [
        make_report_line(campaign="", impressions='"1,200"'),
        make_report_line("2015-02-01 00:00"),
    ]
    files = {
        "1.csv": make_download([*valid_lines, *malformed_lines.values()]),
        "2.csv": make_download(["x"], ["Date"]),
    }
    download_dir = write_files(tmp_path / "downloads", files)
    for _ in range(2):
        store = load_downloads(
            spark, download_dir, f"{tmp_path}/table", file_id=number_in_name
        )

    facts = collect_sorted_rows(
        store.facts(), "line_no", "month", "campaign", "impressions"
    )
    assert facts == [(11, "2015-01", None, 1200), (12, "2015-02", "C", 1)]
    assert [row[2:] for row in collect_sorted_rows(store.quarantine())] == [
        *malformed_lines.items(),
        ("header", "x"),
    ]
    assert "PartitionFilters: [isnotnull(month" in get_physical_plan(
        store.facts().where("month = '2015-01'")
    )


def test_prepared_files_are_parsed_with_header_file_schema(spark, tmp_path):
    header = ",".join(["placement", *FIELD_NAMES])
    metadata_dir = write_files(
        tmp_path / "metadata", {"fields.csv": [header]}, line_end="\r"
    )
    files = {
        "a.csv.gz": ['"10"" screen, top",' + make_report_line(market="")],
        "b.csv": [make_report_line()],
    }
    store = load_prepared(
        spark, write_files(tmp_path / "data", files), metadata_dir, f"{tmp_path}/table"
    )
    facts = collect_sorted_rows(store.facts(), "placement", "market", "impressions")
    assert facts == [('10" screen, top', None, 1)]
    assert collect_sorted_rows(store.quarantine(), "fault", "line") == [
        ("width", make_report_line())
    ]


@pytest.mark.parametrize("unfinished", ["lines", "finished_files"])
def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, unfinished
):
    bodies = {
        1: [make_report_line()] * 2,
        2: [make_report_line(impressions=5), "bad"],
        3: [make_report_line()],
    }
    lines = LineSet.of(
        make_line_table(
            spark, {file_id: make_download(body) for file_id, body in bodies.items()}
        )
    )

    def run_load(*file_ids):
        ResumableLoad(spark, str(tmp_path)).run(
            make_file_listing(spark, *file_ids), lines
        )

    run_load(1)
    with stopped("before", unfinished):
        run_load(1, 2)
    run_load(1, 2, 3, 4)
    paths_before_rerun = set(tmp_path.rglob("*"))
    run_load(1, 2, 3, 4)

    assert set(tmp_path.rglob("*")) == paths_before_rerun
    summary_df = ResumableLoad(spark, str(tmp_path)).summary()
    assert collect_sorted_rows(summary_df) == [
        (1, 1, 2, 0, 2),
        (2, 2, 1, 1, 5),
        (3, 2, 1, 0, 1),
        (4, 2, 0, 0, 0),
    ]


@pytest.mark.parametrize("merges", [[(1,), (2,)], [(2,), (1, 2)]])
def test_latest_download_replaces_entire_day(spark, tmp_path, merges):
    older_lines = [
        make_report_line("2015-01-30"),
        make_report_line("2015-01-31"),
        make_report_line("2015-01-31", "Gone"),
    ]
    newer_lines = [
        make_report_line("2015-01-31", impressions=7),
        make_report_line("2015-02-01", impressions=8),
    ]
    lines = LineSet.of(
        make_line_table(
            spark, {1: make_download(older_lines), 2: make_download(newer_lines)}
        )
    )
    for file_ids in merges:
        LatestDownloadStore(spark, str(tmp_path)).merge(
            make_file_listing(spark, *file_ids), lines
        )
    assert collect_sorted_rows(LatestDownloadStore(spark, str(tmp_path)).summary()) == [
        ("A", date(2015, 1, 30), 1, 1, 1, 0, 0),
        ("A", date(2015, 1, 31), 2, 1, 7, 0, 2),
        ("A", date(2015, 2, 1), 2, 1, 8, 0, 0),
    ]


def test_new_download_does_not_rewrite_other_day_partitions(spark, tmp_path):
    files = {
        day: make_download([make_report_line(f"2015-01-0{day}")]) for day in (1, 2)
    }
    lines = LineSet.of(make_line_table(spark, files))
    store = LatestDownloadStore(spark, str(tmp_path))
    store.merge(make_file_listing(spark, 1), lines)
    files_before = set(store.rows().inputFiles())
    store.merge(make_file_listing(spark, 2), lines)
    assert files_before < set(store.rows().inputFiles())


def test_interrupted_merge_preserves_existing_facts_and_can_be_retried(spark, tmp_path):
    def open_store():
        return CurrentFactStore(spark, str(tmp_path))

    open_store().merge(ad_rows(spark, {"clicks": 1}, {"report_date": "2014-12-31"}))
    updates_df = ad_rows(
        spark, {"row_id": 3, "clicks": None}, {"row_id": 4, "placement_id": None}
    )
    with stopped("before", "facts"):
        open_store().merge(updates_df)
    assert collect_sorted_values(open_store().facts(), "row_id") == [1, 2]

    files_before = set(open_store().facts().inputFiles())
    open_store().merge(updates_df)
    (unchanged_file,) = files_before & set(open_store().facts().inputFiles())
    assert "day=2014-12-31" in unchanged_file
    assert collect_sorted_rows(open_store().facts(), "row_id", "clicks") == [
        (2, 0),
        (3, None),
    ]
    assert collect_sorted_values(open_store().quarantine(), "row_id") == [4]


def test_refresh_is_idempotent_and_rewrites_only_affected_months(spark, tmp_path):
    def open_store():
        return SnapshotStore(spark, str(tmp_path))

    def make_rows_for_dates(*dates):
        return ad_rows(
            spark, *({"report_date": day, "impressions": 5} for day in dates)
        )

    footprint = make_footprint(spark, "Beta")
    initial_df = make_rows_for_dates("2014-12-01", "2015-01-01", None)
    late_df = make_rows_for_dates("2015-01-31", None)
    open_store().add_rows(initial_df, footprint, batch=1)
    files_before = set(open_store().cells().inputFiles())
    for _ in range(2):
        open_store().add_rows(late_df, footprint, batch=2)

    assert collect_sorted_rows(open_store().cells()) == collect_sorted_rows(
        build_monthly_snapshot(initial_df.union(late_df), footprint)
    )
    assert open_store().months_written_by(2) == {"2015-01", None}
    (unchanged_file,) = files_before & set(open_store().cells().inputFiles())
    assert "month=2014-12" in unchanged_file


def test_out_of_order_and_replayed_batches_match_full_rebuild(spark, tmp_path):
    for batch_id in (1, 3, 2, 2, 3, 1):
        batch_df = ad_rows(spark, {"impressions": 10 ** (batch_id - 1)})
        SnapshotStore(spark, str(tmp_path)).add_rows(
            batch_df, make_footprint(spark), batch_id
        )
    assert collect_sorted_values(
        SnapshotStore(spark, str(tmp_path)).cells(), "total_imps"
    ) == [111]


def test_late_row_rewrites_only_its_day_partition(spark, tmp_path):
    store = CurrentFactStore(spark, str(tmp_path))
    store.merge(
        ad_rows(spark, *({"report_date": f"2015-01-0{day}"} for day in (1, 2, 3)))
    )
    files_before = set(store.facts().inputFiles())
    store.merge(ad_rows(spark, {"row_id": 9, "report_date": "2015-01-02"}))
    (replaced_file,) = files_before - set(store.facts().inputFiles())
    assert "day=2015-01-02" in replaced_file


def test_merge_shuffles_each_row_once(spark, tmp_path, as_if_huge):
    def get_shuffle_write_bytes():
        jvm_context = spark.sparkContext._jsc.sc()
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    df = spark.range(20_000).selectExpr(
        "id AS row_id",
        "timestamp_ntz'2015-02-01' AS loaded_at",
        "date'2015-01-01' + int(id % 3) AS report_date",
        "id AS placement_id",
        "'Alpha' AS market",
        "sha2(string(id), 512) AS placement",
    )
    bytes_before = get_shuffle_write_bytes()
    df.repartition(4).write.format("noop").mode("append").save()
    single_shuffle_bytes = get_shuffle_write_bytes() - bytes_before
    store = CurrentFactStore(spark, str(tmp_path))
    store.merge(df)
    assert (
        get_shuffle_write_bytes() - bytes_before - single_shuffle_bytes
        < 1.5 * single_shuffle_bytes
    )
    assert store.facts().count() == 20_000
    assert len(store.facts().inputFiles()) < 3 + spark.sparkContext.defaultParallelism


def test_tasks_are_sized_by_selected_files_only(spark):
    lines = LineSet.of(
        make_line_table(spark, {file_id: ["line"] * 10 for file_id in range(1, 21)})
    )
    subset = lines.only(make_file_listing(spark, 1, 20))
    assert (
        subset.lines.count() == sum(collect_sorted_values(subset.tasks, "rows")) == 20
    )
