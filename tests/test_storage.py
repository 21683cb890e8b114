"""Test stored tables and shared scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.storage import folders
from adtally.storage.scratch import (
    checkpoint,
    make_scratch_folder,
    ensure_shared_scratch_folder,
)
from adtally.storage.stored_table import StoredTable
from tests.support.compare import collect_sorted_rows, collect_sorted_values


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that reopens the same table, simulating a new job run."""
    return lambda: StoredTable(spark, str(tmp_path), partition_by=["month"])


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "month string, n int")


def test_partition_overwrite_leaves_other_partitions_untouched(open_table, rows):
    open_table().append(rows(("2015-01", 1), ("01/5=%", 2), (None, 3)))
    january_files = open_table().read(["2015-01"]).inputFiles()
    open_table().replace(rows((None, 4)), [None, "01/5=%"])
    assert collect_sorted_rows(open_table().read()) == [(None, 4), ("2015-01", 1)]
    assert open_table().read(["2015-01"]).inputFiles() == january_files


def test_failed_write_leaves_table_unchanged(open_table, rows):
    open_table().append(rows(("2015-01", 1)))
    failing_df = rows(("2015-01", 2)).withColumn("n", F.raise_error("lost").cast("int"))
    with pytest.raises(PySparkException, match="lost"):
        open_table().replace(failing_df)
    assert collect_sorted_rows(open_table().read()) == [("2015-01", 1)]


def test_reads_have_snapshot_isolation(open_table, rows):
    open_table().append(rows(("2015-01", 1)))
    snapshot_df = open_table().read()
    open_table().replace(rows(("2015-01", 2)))
    assert collect_sorted_values(snapshot_df, "n") == [1]


def test_replayed_batch_is_not_duplicated(open_table, rows):
    for attempt in (1, 2):
        open_table().append(rows(("2015-01", attempt)), batch=0)
    for attempt in (3, 4):
        open_table().merge(rows(("2015-01", attempt)), DataFrame.unionByName, batch=1)
    assert collect_sorted_values(open_table().read(), "n") == [2, 3]


def test_rejects_concurrent_writer(open_table, rows):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(rows(("2015-01", 1)))
    with pytest.raises(FileExistsError):
        second_writer.append(rows(("2015-01", 2)))
    assert collect_sorted_values(open_table().read(), "n") == [1]


def test_compaction_preserves_rows_and_allows_last_batch_replay(open_table, rows):
    for batch_id in range(4):
        open_table().append(rows(("2015-01", batch_id)), batch_id)
    open_table().compact()
    open_table().append(rows(("2015-01", 33)), batch=3)

    table = open_table()
    assert collect_sorted_values(table.read(), "n") == [0, 1, 2, 33]
    active_files = table.read().inputFiles()
    unused_paths = table.unused_paths()
    assert len(active_files) == 2
    assert [Path(path).stem for path in unused_paths] == [
        *["month=2015-01"] * 4,
        *(f"{commit_number:010d}" for commit_number in range(1, 6)),
    ]
    assert not any(path in file for path in unused_paths for file in active_files)
    assert all(Path(path).exists() for path in unused_paths)


def test_auto_compaction_rewrites_each_batch_at_most_once(
    open_table, rows, monkeypatch
):
    monkeypatch.setattr("adtally.storage.stored_table.MAX_LOOSE_BATCHES", 2)
    for batch_id in range(7):
        open_table().append(rows(("2015-01", batch_id)), batch_id)
    grouped_by_file = open_table().read().groupBy(F.input_file_name())
    file_batches_df = grouped_by_file.agg(
        F.sort_array(F.collect_list("n")).alias("batches")
    )
    assert collect_sorted_values(file_batches_df, "batches") == [
        [0, 1, 2],
        [3, 4, 5],
        [6],
    ]


def test_opening_table_avoids_listing_full_commit_log(
    open_table, rows, tmp_path, monkeypatch
):
    open_table().append(rows(("2015-01", 1)))
    (first_commit_path,) = tmp_path.glob("commits/**/0*.json")
    for commit_number in range(2, 1001):
        commit_path = (
            first_commit_path.parents[1]
            / f"{commit_number // 100:02d}"
            / f"{commit_number:010d}.json"
        )
        commit_path.parent.mkdir(exist_ok=True)
        commit_path.write_text(
            first_commit_path.read_text().replace(
                '"number": 1,', f'"number": {commit_number},'
            )
        )
    listed_names = []
    original_list_names = folders.list_names

    def spy_list_names(spark, folder):
        listed_names.extend(names := original_list_names(spark, folder))
        return names

    monkeypatch.setattr(folders, "list_names", spy_list_names)
    open_table().append(rows(("2015-01", 2)))
    assert len(listed_names) < 20 and commit_path.with_stem("0000001001").exists()


def test_reading_nonexistent_table_raises(open_table):
    with pytest.raises(FileNotFoundError):
        open_table().read()


def test_scratch_space_and_checkpoints_use_shared_folder(spark):
    shared_folder = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(make_scratch_folder(spark, "label")).parent == shared_folder
    existing_checkpoints = set(shared_folder.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert set(shared_folder.glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3


def test_cluster_session_requires_checkpoint_dir():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_scratch_folder(SimpleNamespace(sparkContext=fake_sc, conf={}))
