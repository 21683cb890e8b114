"""Tests for commands that run directly on folders of text files. All reports are synthetic."""

import json
import os
import subprocess
import sys
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import pytest

import adtally
from adtally.jobs.load import load_downloads
from adtally.jobs.prepare import prepare_downloads
from adtally.jobs.resumable_load import ResumableLoad
from adtally.plans import inputs
from adtally.reports.footprint import placement_spend
from adtally.session import MIN_SPLITS_SETTING
from tests.support.builders import (
    FIELD_NAMES,
    COLUMN_HEADERS,
    make_download,
    read_part_files,
    make_report_line,
    write_files,
)
from tests.support.compare import collect_sorted_rows, collect_sorted_values

METADATA = {
    "fields.csv": [",".join(FIELD_NAMES)],
    "markets_fields.csv": ["Code,Region,State,District,DMA,Hub,Tier,Digital"],
    "markets.csv": [
        "1,East,AA,,Alpha,Hub,A,Yes",
        "2,East,BB,,Alpha,Hub,A,Yes",
        "3,East,BB,,Beta,Hub,A,Yes",
        "4,West,CC,,Gamma (Upper),Hub,A,Yes",
    ],
}
LINES = [
    make_report_line(campaign="A", market="Alpha", impressions=1),
    make_report_line(campaign="A", market="Beta", impressions=10),
    make_report_line(campaign="B", market="Gamma (Upper)", impressions=100),
    make_report_line("2015-02-01", campaign="B", impressions="12.5"),
]


@pytest.fixture
def metadata(tmp_path):
    return write_files(tmp_path / "metadata", METADATA)


@pytest.fixture
def data(tmp_path):
    return write_files(tmp_path / "data", {"a.csv": LINES[:2], "b.csv.gz": LINES[2:]})


@pytest.fixture
def result(spark, run, tmp_path_factory):
    """Return a helper that runs a command and reads its Parquet output as a DataFrame."""

    def run_and_read_output(*args):
        output_dir = tmp_path_factory.mktemp("result") / "rows"
        assert run(*args, "--output", output_dir) == 0
        return spark.read.parquet(str(output_dir))

    return run_and_read_output


def test_query_filters_groups_and_aggregates(run, result, data, metadata):
    query_args = ["query", data, metadata, "--total=impressions"]
    by_campaign_df = result(
        *query_args, "--group-by=campaign", "--count=designated_market_area_dma"
    )
    assert collect_sorted_rows(by_campaign_df) == [
        ("A", 2, 2, 11, 0),
        ("B", 2, 2, 100, 1),
    ]
    assert collect_sorted_rows(
        result(*query_args, "--month=2015-01", "--where=impressions=10")
    ) == [(1, 10, 0)]
    assert run(*query_args, "--group-by=Campaign") == 1


def test_report_on_text_files_compares_numbers_as_strings(result, data, metadata):
    filter_args = ["--set=field=impressions", "--set=value=1"]
    filtered_df = result(
        "report", data, "filter_by_field", "--metadata", metadata, *filter_args
    )
    assert collect_sorted_values(filtered_df, "line") == LINES[:1]


def test_typed_report_runs_on_loaded_table(spark, run, result, metadata, tmp_path):
    downloads = write_files(tmp_path / "downloads", {"a.csv": make_download(LINES)})
    assert run("load-new", downloads, tmp_path / "job") == 0
    write_files(
        tmp_path / "downloads",
        {"b.csv": make_download([make_report_line(market="Far")])},
    )
    for _ in range(2):
        assert run("load-new", downloads, tmp_path / "job") == 0
    assert collect_sorted_values(
        ResumableLoad(spark, f"{tmp_path}/job").summary(), "load_run"
    ) == [1, 2]
    totals_df = result(
        "report", tmp_path / "job/lines", "footprint_metrics", "--metadata", metadata
    )
    assert collect_sorted_rows(totals_df, "total_imps", "out_imps") == [(112, 1)]


@pytest.mark.parametrize("values, listed", [(["B", "B", "b"], LINES[2:]), ([], [])])
def test_split_partitions_input_into_listed_and_unlisted_lines(
    spark, run, data, metadata, tmp_path, values, listed
):
    write_files(tmp_path, {"list.txt": values})
    output_dir = tmp_path / "out"
    assert (
        run(
            "split",
            data,
            metadata,
            output_dir,
            "campaign",
            "--list",
            tmp_path / "list.txt",
        )
        == 0
    )
    partitions = [
        spark.read.parquet(f"{output_dir}/listed={flag}") for flag in ("true", "false")
    ]
    assert collect_sorted_values(partitions[0], "line") == listed
    assert collect_sorted_values(partitions[0].union(partitions[1]), "line") == LINES


def test_market_is_out_of_footprint_when_all_its_areas_are_excluded(
    run, data, metadata, tmp_path
):
    exclude_args = [
        "--exclude-state=BB",
        "--exclude-market=(Upper)",
        "--exclude-market=alpha",
    ]
    assert run("snapshot", data, metadata, tmp_path / "out", *exclude_args) == 0
    rows = [
        line.split("\t")
        for line in "".join(read_part_files(tmp_path / "out/report")).splitlines()
    ]
    assert [(row[1], *row[4:6]) for row in rows[1:]] == [
        ("A", "11", "10"),
        ("B", "100", "100"),
    ]


def test_headers_command_handles_header_only_file(run, tmp_path, capsys):
    headers_dir = write_files(
        tmp_path / "titles", {"a.csv": ["Site (DCM),Click Rate (%)"]}
    )
    assert run("headers", headers_dir) == 0
    assert "files without a line 10: 1" in capsys.readouterr().out
    assert run("headers", headers_dir, "--title-line=1") == 0
    assert "site_dcm,click_rate_percent" in capsys.readouterr().out


def test_conformed_downloads_feed_snapshot_without_column_shifts(
    run, metadata, tmp_path
):
    reordered_headers = [
        header.replace("DCM", "DFA") for header in reversed(COLUMN_HEADERS)
    ]
    files = {
        "a.csv": make_download(
            [make_report_line(campaign="", impressions='"1,200"'), "bad"]
        ),
        "b.csv": make_download(
            [",".join(reversed(make_report_line(impressions="").split(",")))],
            reordered_headers,
        ),
    }
    downloads = write_files(tmp_path / "downloads", files)
    output_dir = tmp_path / "out"
    write_files(
        tmp_path,
        {
            "model.csv": [",".join([*COLUMN_HEADERS, "", "Extra"])],
            "broken.csv": ['"open'],
        },
    )
    assert run("conform", downloads, tmp_path / "broken.csv", output_dir) == 1
    assert run("conform", downloads, tmp_path / "model.csv", output_dir) == 0
    assert (output_dir / "fields.csv").read_bytes().decode() == ",".join(
        [*FIELD_NAMES, "extra"]
    ) + "\r"
    assert [
        read_part_files(folder) for folder in sorted(output_dir.glob("data/file=*"))
    ] == [
        [make_report_line(campaign="(not set)", impressions=1200) + ",(not set)\n"],
        [make_report_line(impressions=0) + ",(not set)\n"],
    ]
    assert run("snapshot", output_dir / "data", metadata, tmp_path / "snapshot") == 0


def test_builds_warehouse_from_downloads(spark, run, metadata, tmp_path):
    body = [
        f'{make_report_line()},7,"1,000.5"',
        f"{make_report_line(market='Far')},7,2",
        f"{LINES[1]},x,1e3",
    ]
    files = {
        "a b.csv": make_download(
            [*body, "bad"], [*COLUMN_HEADERS, "Placement ID", "Media Cost"]
        )
    }
    downloads = write_files(tmp_path / "downloads", files)
    warehouse_dir = f"{tmp_path}/built"
    modified_at = datetime(2015, 2, 1, 12)
    os.utime(
        f"{downloads}/a b.csv",
        (0, modified_at.replace(tzinfo=timezone.utc).timestamp()),
    )
    assert run("warehouse", downloads, metadata, warehouse_dir) == 0
    ads_df = inputs.ad_rows(spark, warehouse_dir)
    assert len(set(collect_sorted_values(ads_df, "row_id"))) == 3
    assert collect_sorted_rows(
        placement_spend(ads_df, inputs.read_footprint(spark, warehouse_dir))
    ) == [
        ("2015-01", None, 1, 10, 0, 0, 1, modified_at),
        ("2015-01", 7, 2, 2, Decimal("1002.50"), 2, 0, modified_at),
    ]
    assert collect_sorted_values(
        spark.read.parquet(f"{warehouse_dir}/quarantine.parquet"), "line"
    ) == ["bad"]


def test_downloads_with_special_file_names_are_not_silently_skipped(spark, tmp_path):
    files = {"c [1].csv": make_download(LINES), "_SUCCESS": [], ".notes.swp": ["x"]}
    downloads = write_files(tmp_path / "downloads", files)
    assert (
        prepare_downloads(spark, f"{downloads}/c [1].csv", f"{tmp_path}/out").count()
        == 4
    )
    assert load_downloads(spark, downloads, f"{tmp_path}/table").facts().count() == 3
    write_files(tmp_path / "downloads", {"deep/_b.csv": make_download(LINES)})
    with pytest.raises(ValueError, match="deep/_b.csv"):
        load_downloads(spark, downloads, f"{tmp_path}/table")


def test_job_preserves_caller_session_config(spark, tmp_path):
    session = spark.newSession()
    downloads = write_files(tmp_path / "downloads", {"a.csv": make_download(LINES)})
    assert load_downloads(session, downloads, f"{tmp_path}/table").facts().count() == 3
    assert session.conf.get(MIN_SPLITS_SETTING, None) is None


@pytest.fixture(scope="module")
def ended_process(tmp_path_factory, awkward_warehouse):
    """Run five commands in a subprocess with Spark event logging enabled.

    Return its working directory once it has exited.
    """
    work_dir = tmp_path_factory.mktemp("process")
    write_files(work_dir / "metadata", METADATA)
    for command in ("prepare", "load", "monthly"):
        write_files(work_dir / f"for_{command}", {"a.csv": make_download(LINES)})
    (work_dir / "events").mkdir()
    commands = [
        ["prepare", "for_prepare", "--output=prepared"],
        ["load", "for_load", "table"],
        ["monthly", "for_monthly", "metadata", "snapshot"],
        ["report", awkward_warehouse, "split_by_campaign", "--set=folder=split"],
        [
            "report",
            awkward_warehouse,
            "approx_active_placements",
            "--set=folder=sketches",
        ],
    ]
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(work_dir / "events"),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    script = f"""
from adtally.cli import main
from adtally.session import build_session
spark = build_session(master="local[2]", settings={settings})
assert not any(map(main, {commands}))
spark.stop()"""
    env = {**os.environ, "PYTHONPATH": str(Path(adtally.__file__).parents[1])}
    subprocess.run([sys.executable, "-c", script], cwd=work_dir, env=env, check=True)
    return work_dir


def test_split_datasets_and_sketches_persist_after_process_exit(
    spark, result, ended_process
):
    (subset_dir,) = ended_process.glob("split/subset=fiber-tv-always-on_*")
    assert set(
        collect_sorted_values(spark.read.parquet(str(subset_dir)), "campaign")
    ) == {"fiber tv always on"}
    active_df = result(
        "active-placements", ended_process / "sketches", "2014-01-01", "2015-12-31"
    )
    assert dict(collect_sorted_rows(active_df))["CPM"] > 0


@pytest.mark.parametrize("command", ["prepare", "load", "monthly"])
def test_downloads_are_scanned_twice(ended_process, command):
    def count_input_scans(node):
        is_input_scan = f"/for_{command}" in node["metadata"].get("Location", "")
        return is_input_scan + sum(map(count_input_scans, node["children"]))

    (event_log,) = ended_process.glob("events/local-*")
    events = map(json.loads, event_log.read_text().splitlines())
    plans = [
        event["sparkPlanInfo"]
        for event in events
        if event["Event"].endswith("ExecutionStart")
    ]
    assert sum(map(count_input_scans, plans)) == 2
