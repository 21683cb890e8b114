"""Test the jobs that prepare data files, samples and header files from downloads."""

import pytest

from adtally.jobs.prepare import prepare_downloads, prepare_headers
from adtally.sources.lines import number_in_name, read_lines
from tests.support.builders import make_download, read_part_files, write_files
from tests.support.compare import collect_sorted_rows

BODIES = {1: [f"line {n}" for n in range(2000)], 2: ["twice", "", "twice"], 3: []}


@pytest.fixture
def downloads(tmp_path):
    files = {f"{file_id}.csv": make_download(body) for file_id, body in BODIES.items()}
    return write_files(tmp_path / "downloads", files)


def read_sample(folder):
    return sorted("".join(read_part_files(folder)).splitlines())


def test_bodies_are_compressed_and_sampled(spark, downloads, tmp_path):
    prepared_df = prepare_downloads(
        spark, downloads, f"{tmp_path}/out", file_id=number_in_name
    )
    rows = collect_sorted_rows(prepared_df)
    for file_id, body in BODIES.items():
        file_rows = [row for row in rows if row[0] == file_id]
        assert [row[1:3] for row in file_rows] == list(enumerate(body, start=1))
        assert sum(row[3] for row in file_rows) == min(len(body), 750)
        assert (
            "".join(read_part_files(tmp_path / "out" / f"file={file_id}")).splitlines()
            == body
        )
    assert {part.suffix for part in (tmp_path / "out").glob("*/part-*")} == {".gz"}
    assert read_sample(tmp_path / "out_sample") == sorted(
        row[2] for row in rows if row[3]
    )


def test_samples_are_appended_across_runs(spark, downloads, tmp_path):
    for run in ("first", "second"):
        prepare_downloads(
            spark, f"{downloads}/2.csv", f"{tmp_path}/{run}", f"{tmp_path}/sample"
        )
    assert read_sample(tmp_path / "sample") == sorted(BODIES[2] * 2)


def test_missing_input_is_logged_and_skipped(spark, downloads, tmp_path, caplog):
    input_paths = [f"{downloads}/absent.csv", f"{downloads}/2.csv"]
    assert prepare_downloads(spark, input_paths, f"{tmp_path}/out").count() == 3
    assert "absent.csv" in caplog.text


def test_raises_without_writing_when_all_inputs_are_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        prepare_downloads(spark, f"{tmp_path}/absent.csv", f"{tmp_path}/out")
    assert list(tmp_path.iterdir()) == []


def test_header_file_is_single_line_ending_in_carriage_return(spark, tmp_path):
    # Synthetic header rows: one needs normalizing and the other is malformed.
    files = {
        "1.csv": make_download(
            [], ['"Cost, Net (%)"', "", "Site (DCM)", "SITE (DCM) \t"]
        ),
        "2.csv": make_download([], ['"never closed', "Date"]),
    }
    line_set = read_lines(
        spark, write_files(tmp_path / "in", files), file_id=number_in_name
    )
    expected = [(1, 3, "cost__net_percent,site_dcm,site_dcm"), (2, None, None)]
    assert collect_sorted_rows(prepare_headers(line_set)) == expected
    assert [path.name for path in tmp_path.iterdir()] == ["in"]

    assert collect_sorted_rows(prepare_headers(line_set, f"{tmp_path}/out")) == expected
    assert read_part_files(tmp_path / "out" / "file=1") == [expected[0][2] + "\r"]
    assert not (tmp_path / "out" / "file=2").exists()


def test_small_downloads_are_packed_into_few_tasks(spark, tmp_path):
    files = {f"{n}.csv": make_download([f"line {n}"]) for n in range(100)}
    folder = write_files(tmp_path / "in", files)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "many-downloads")
    try:
        rows = collect_sorted_rows(
            prepare_downloads(spark, folder, f"{tmp_path}/out", file_id=number_in_name)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert rows == [(n, 1, f"line {n}", True) for n in range(100)]

    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("many-downloads"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < len(files) / 4
