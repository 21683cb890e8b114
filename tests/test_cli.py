"""Tests for the command-line interface."""

from adtally.jobs.current_facts import CurrentFactStore
from adtally.jobs.redownloads import LatestDownloadStore
from adtally.jobs.resumable_load import ResumableLoad
from adtally.jobs.stored_snapshot import SnapshotStore
from adtally.streaming.ingest import read_ingested_lines
from adtally.streaming.snapshot import read_snapshot
from tests.support.builders import (
    COLUMN_HEADERS,
    ad_rows,
    make_download,
    read_part_files,
    make_report_line,
    write_files,
)
from tests.support.compare import collect_sorted_rows, collect_sorted_values

MARKET_FILES = {
    "markets_fields.csv": ["Code,Region,State,District,DMA,Hub,Tier,Digital"],
    "markets.csv": ["1,East,AA,,Alpha,Hub,A,Yes"],
}


def test_builds_snapshot_from_download_with_custom_order_activity(run, tmp_path):
    headers = [name.replace("Fiber TV Order", "Sofa Sale") for name in COLUMN_HEADERS]
    body = [
        make_report_line(impressions=5),
        make_report_line(market="Far", impressions='"1,000"'),
    ]
    downloads = write_files(
        tmp_path / "downloads", {"my report.csv": make_download(body, headers)}
    )
    metadata = write_files(tmp_path / "metadata", MARKET_FILES)
    activity_args = ["--order-activity", "consumer_order_confirmation_sofa_sale"]

    assert run("prepare", downloads, "--output", tmp_path / "data") == 0
    assert run("headers", downloads, "--output", tmp_path / "headers") == 0
    (header_file,) = (tmp_path / "headers").glob("file=my-report-csv_*/part-*")
    (tmp_path / "metadata" / "fields.csv").write_bytes(header_file.read_bytes())
    assert (
        run(
            "snapshot",
            tmp_path / "data",
            metadata,
            tmp_path / "in_steps",
            *activity_args,
        )
        == 0
    )
    assert (
        run("monthly", downloads, metadata, tmp_path / "at_once", *activity_args) == 0
    )

    (report,) = read_part_files(tmp_path / "in_steps" / "report")
    assert report.splitlines()[1].startswith("2015-01\tC\tP\tCPM\t1005\t1000\t0")
    assert read_part_files(tmp_path / "at_once" / "report") == [report]


def test_loads_downloads_in_batch_and_streaming_modes(spark, run, tmp_path, capsys):
    downloads = write_files(
        tmp_path / "downloads", {"a.csv": make_download([make_report_line(), "", ""])}
    )
    assert run("load", downloads, tmp_path / "table") == 0
    assert run("compact", tmp_path / "table") == 0
    assert (
        capsys.readouterr().out
        == "lines loaded: 1\nlines quarantined for their width: 2\n"
    )
    assert run("stream-downloads", downloads, tmp_path / "job") == 0
    assert read_ingested_lines(spark, f"{tmp_path}/job").facts().count() == 1


def test_updates_fact_and_snapshot_tables_from_ad_rows(spark, run, tmp_path):
    rows_path = f"{tmp_path}/rows"
    markets_path = write_files(tmp_path / "metadata", MARKET_FILES)
    ad_rows(spark, {"impressions": 3}, {"impressions": 4}).write.parquet(rows_path)
    assert run("upsert", rows_path, tmp_path / "facts") == 0
    assert run("refresh", rows_path, markets_path, tmp_path / "cells", 1) == 0
    assert (
        run(
            "stream-rows",
            rows_path,
            tmp_path / "job",
            "--job=snapshot",
            "--markets",
            markets_path,
        )
        == 0
    )

    assert collect_sorted_values(
        CurrentFactStore(spark, f"{tmp_path}/facts").facts(), "impressions"
    ) == [4]
    snapshot_df = SnapshotStore(spark, f"{tmp_path}/cells").cells()
    assert collect_sorted_rows(snapshot_df, "total_imps", "out_imps") == [(7, 0)]
    assert collect_sorted_rows(
        read_snapshot(spark, f"{tmp_path}/job")
    ) == collect_sorted_rows(snapshot_df)


def test_loads_and_merges_warehouse_downloads(spark, run, awkward_warehouse, tmp_path):
    assert run("load-new", awkward_warehouse, tmp_path / "all") == 0
    assert run("merge-days", awkward_warehouse, tmp_path / "newest") == 0
    loaded_keys = collect_sorted_rows(
        ResumableLoad(spark, f"{tmp_path}/all").store.facts(), "file_id", "line_no"
    )
    latest_keys = collect_sorted_rows(
        LatestDownloadStore(spark, f"{tmp_path}/newest").rows(), "file_id", "line_no"
    )
    assert latest_keys and set(latest_keys) < set(loaded_keys)


def test_standard_report_accepts_parameters(spark, run, warehouse, tmp_path):
    output_args = ["--output", tmp_path / "out"]
    assert (
        run(
            "report",
            warehouse,
            "publisher_leak_ranking",
            "--set",
            "top=2",
            *output_args,
        )
        == 0
    )
    assert set(
        collect_sorted_values(spark.read.parquet(f"{tmp_path}/out"), "leak_rank")
    ) == {1, 2}


def test_usage_errors_print_message_without_traceback(run, warehouse, tmp_path, capsys):
    assert run("snapshot", tmp_path / "absent", tmp_path, tmp_path / "out") == 1
    assert run("report", warehouse, "filter_by_month", "--set", "year=2015") == 1
    assert run("report", warehouse, "filter_by_month", "--output", tmp_path) == 1
    assert run("stream-rows", tmp_path, tmp_path / "job", "--job=leak-alerts") == 1
    assert capsys.readouterr().err.splitlines() == [
        f"adtally: input not found: {tmp_path}/absent",
        "adtally: filter_by_month takes these parameters: month",
        f"adtally: output exists already: {tmp_path}",
        "adtally: the job leak-alerts needs --markets",
    ]
