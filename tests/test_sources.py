"""Test reading numbered lines and metadata, and writing text and partitioned output."""

import gzip

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from adtally.ingest.line_numbers import get_lines_by_number, with_line_index
from adtally.ingest.market_list import (
    audit_market_file,
    get_distinct_markets,
    read_market_table,
)
from adtally.schema import UnknownFieldError
from adtally.session import OPEN_COST_SETTING, steady_splits
from adtally.sources import sinks
from adtally.sources.lines import LineSet, number_in_name, read_lines, read_text
from adtally.sources.metadata import Header, read_market_lines
from tests.support.builders import make_line_rows, read_part_files, write_files
from tests.support.compare import collect_sorted_rows, collect_sorted_values

FILES = {
    2: [f"línea {n}" if n % 5 else "" for n in range(300)],
    10: ["same"] * 40,
    11: [],
    30: ["", ""],
}


@pytest.fixture
def folder(tmp_path):
    names = ["2.csv", "a b+c%20/10.csv.gz", "11.csv", "30.csv"]
    return write_files(tmp_path, dict(zip(names, FILES.values())))


@pytest.mark.parametrize("split_bytes", [64, 2**27])
def test_line_numbers_do_not_depend_on_splits(
    spark, folder, configure, either_size, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    line_set = read_lines(spark, folder, file_id=number_in_name)
    assert collect_sorted_rows(line_set.lines) == make_line_rows(FILES)
    assert collect_sorted_rows(line_set.files) == [(2, 300), (10, 40), (30, 2)]


@pytest.mark.parametrize("line_end", ["\r", "\r\n"])
def test_reads_cr_and_crlf_line_endings(spark, tmp_path, configure, line_end):
    configure({"spark.sql.files.maxPartitionBytes": 101})
    folder = write_files(tmp_path, {"2.csv": FILES[2]}, line_end)
    line_set = read_lines(spark, folder, file_id=number_in_name)
    assert collect_sorted_rows(line_set.lines) == make_line_rows({2: FILES[2]})


def test_file_id_defaults_to_path(spark, folder):
    paths = collect_sorted_values(read_lines(spark, folder).files, "file_id")
    assert [path.split(folder)[1] for path in paths] == [
        "/2.csv",
        "/30.csv",
        "/a b+c%20/10.csv.gz",
    ]


def test_overlapping_input_paths_are_deduplicated(spark, folder):
    line_set = read_lines(
        spark, folder, f"{folder}/2.csv", f"{folder}/*.csv", file_id=number_in_name
    )
    assert collect_sorted_rows(line_set.lines) == make_line_rows(FILES)


def test_rejects_duplicate_file_ids(spark, tmp_path):
    folder = write_files(tmp_path, {"7.csv": ["line"], "7.csv.gz": ["line"]})
    with pytest.raises(PySparkException, match="same id"):
        read_lines(spark, folder, file_id=number_in_name)


def test_line_numbers_are_stable_across_task_retries(spark, folder):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost by the test")

    lines_df = read_lines(spark, folder, file_id=number_in_name).lines
    assert collect_sorted_rows(
        lines_df.mapInArrow(fail_first_attempt, lines_df.schema)
    ) == make_line_rows(FILES)


def test_lines_are_indexed_and_fetched_across_files(spark, folder):
    line_set = read_lines(spark, folder, file_id=number_in_name)
    expected = [(index, *row) for index, row in enumerate(make_line_rows(FILES))]
    assert (
        collect_sorted_rows(
            with_line_index(line_set), "line_index", "file_id", "line_no", "line"
        )
        == expected
    )
    fetched_df = get_lines_by_number(line_set, [-1, 0, 2, 301, 301, 342, 343])
    assert collect_sorted_rows(fetched_df) == [
        (2, 2, 2, "línea 1"),
        (301, 10, 1, "same"),
        (342, 30, 2, ""),
    ]


def test_fetches_lines_by_number_in_bulk(spark, either_size):
    lines_df = spark.range(300_000).selectExpr(
        "id div 70000", "id % 70000 + 1", "string(id + 1)"
    )
    line_numbers = range(1, 300_000, 15)
    fetched_df = get_lines_by_number(
        LineSet.of(lines_df.toDF("file_id", "line_no", "line")), line_numbers
    )
    assert collect_sorted_rows(fetched_df, "n", "line") == [
        (n, str(n)) for n in line_numbers
    ]


def test_large_gzip_file_is_repartitioned_for_parsing(spark, tmp_path):
    folder = write_files(
        tmp_path, {"large.csv.gz": ["line"] * 100_000, "small.csv": ["line"]}
    )
    partition_sizes_df = (
        read_lines(spark, folder)
        .balanced()
        .lines.groupBy(F.spark_partition_id())
        .count()
    )
    counts = collect_sorted_values(partition_sizes_df, "count")
    assert sum(counts) == 100_001 and max(counts) < 40_000


def test_line_numbering_raises_when_input_splits_change(spark, folder, configure):
    line_set = read_lines(spark, folder)
    configure({"spark.sql.files.maxPartitionBytes": 512})
    with pytest.raises(PySparkException, match="changed while being read"):
        line_set.lines.collect()


def test_header_position_returns_first_index_of_first_matching_name():
    header = Header.parse("site_dfa,date,site_dcm,date\r")
    assert header.position("date") == 1
    assert header.position("site", "site_dcm", "site_dfa") == 2
    with pytest.raises(UnknownFieldError, match="Date"):
        header.position("Date")


def test_market_file_is_parsed_using_its_header(spark, tmp_path):
    metadata = {
        "markets_fields.csv": ["Region,Code,State,District,DMA,Hub,Tier,Digital"],
        "markets.csv": ['East,1,AA,,"Alpha, AA",H,A,Yes', "West,2,BB,Beta,No"],
    }
    folder = write_files(tmp_path, metadata)
    expected_row = ("1", "East", "AA", None, "Alpha, AA", "H", "A", "Yes")
    assert collect_sorted_rows(read_market_table(spark, folder)) == [expected_row]
    assert collect_sorted_rows(audit_market_file(spark, folder)) == [
        (1, *expected_row, True),
        (2, *[None] * 8, False),
    ]
    all_markets_df = get_distinct_markets(
        read_market_lines(spark, folder), digital_only=False
    )
    assert collect_sorted_rows(all_markets_df) == [("Alpha AA", 1), ("Beta", 2)]


# Synthetic edge cases for quoting and partition folder names.
EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "null",
    "007",
    "7",
    "../x=%2F",
    "é" * 400,
    "#a\\",
]
EDGE_CASE_VALUES += [
    "tab\there",
    'say "hi"',
    '""',
    "two\nlines",
    "cr\r\nlf",
    "__HIVE_DEFAULT_PARTITION__",
]


def test_tsv_round_trip_preserves_values(spark, tmp_path):
    df = spark.createDataFrame(
        [(value, n, value) for n, value in enumerate(EDGE_CASE_VALUES)],
        "a string, n bigint, z string",
    )
    sinks.write_tsv(df, f"{tmp_path}/out")
    assert collect_sorted_rows(
        sinks.read_tsv(spark, f"{tmp_path}/out", df.schema)
    ) == collect_sorted_rows(df)


def test_write_tsv_serializes_arrays_as_json(spark, tmp_path):
    sinks.write_tsv(spark.sql("SELECT array('a', 'b') AS tokens"), f"{tmp_path}/out")
    assert collect_sorted_rows(
        sinks.read_tsv(spark, f"{tmp_path}/out", "tokens string")
    ) == [('["a","b"]',)]


@pytest.mark.parametrize("split", [sinks.write_split, sinks.write_split_in_one_pass])
def test_split_writes_one_partition_folder_per_value(
    spark, tmp_path, either_size, split
):
    df = spark.createDataFrame(
        [(value, 1) for value in EDGE_CASE_VALUES * 2], "name string, n int"
    )
    split(df, "name", f"{tmp_path}/out")
    folders = list((tmp_path / "out").glob("subset=*"))
    assert len({folder.name.lower() for folder in folders}) == len(EDGE_CASE_VALUES)
    assert all(len(list(folder.glob("*.parquet"))) == 1 for folder in folders)
    assert collect_sorted_rows(
        sinks.read_split(spark, f"{tmp_path}/out"), "name", "n"
    ) == collect_sorted_rows(df)
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/subset=null"))
        == [(None, 1)] * 2
    )


def test_write_split_spreads_hot_key_across_tasks(spark, tmp_path):
    skewed_df = spark.range(0, 1000, 1, 16).selectExpr("id div 1000 AS value")
    sinks.write_split(skewed_df, "value", f"{tmp_path}/out", rows_per_part=10)
    assert len(list((tmp_path / "out" / "subset=0").glob("*.parquet"))) > 1


def test_one_pass_split_evaluates_input_once_and_spreads_hot_key(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    df = spark.range(0, 4000, 1, 4).selectExpr("id", "0 AS value")
    counted_df = df.mapInArrow(count_rows, df.schema)
    sinks.write_split_in_one_pass(counted_df, "value", f"{tmp_path}/out")
    assert row_counter.value == 4000
    assert len(list((tmp_path / "out" / "subset=0").glob("*.parquet"))) > 1


def test_write_split_rejects_unknown_column_without_writing(spark, tmp_path):
    with pytest.raises(UnknownFieldError):
        sinks.write_split(spark.range(1), "name", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_line_order_is_preserved_across_part_files(spark, tmp_path):
    lines_df = spark.range(103, 0, -1).selectExpr(
        "5 AS file_id", "id AS line_no", "103 AS line_count", "string(id) AS line"
    )
    sinks.write_text_per_file(
        lines_df, f"{tmp_path}/out", rows_per_part=40, compression="gzip"
    )
    parts = read_part_files(tmp_path / "out" / "file=5")
    assert len(parts) == 3
    assert "".join(parts).split() == [str(n) for n in range(1, 104)]


def make_three_file_table(spark, line_expr="string(id)"):
    return spark.range(30).selectExpr(
        "id div 10 AS file_id",
        "id % 10 + 1 AS line_no",
        "10 AS line_count",
        f"{line_expr} AS line",
    )


def test_small_text_file_is_written_as_single_file(spark, tmp_path, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    output_path = tmp_path / "a b+c%20" / "out"
    sinks.write_text_per_file(
        make_three_file_table(spark), f"file://{output_path}", compression="gzip"
    )
    assert (
        list(output_path.parent.iterdir()) == [output_path]
        and (output_path / "_SUCCESS").exists()
    )
    for file_id in range(3):
        (part,) = (output_path / f"file={file_id}").iterdir()
        expected = "".join(f"{10 * file_id + n}\n" for n in range(10))
        assert gzip.decompress(part.read_bytes()).decode() == expected


def test_text_output_is_identical_on_local_and_hadoop_file_systems(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.texts.link./out", tmp_path.as_uri())
    # Synthetic edge cases: an invalid UTF-8 byte and a null line.
    lines_df = make_three_file_table(spark, "if(id = 1, NULL, string(X'E9'))")
    for name, parent in {"mounted": tmp_path, "remote": "viewfs://texts/out"}.items():
        sinks.write_text_per_file(lines_df, f"{parent}/{name}", lineSep="\r")
        (part,) = tmp_path.glob(f"{name}/file=0/part-*.txt")
        assert part.read_bytes() == b"\xe9\r\r" + b"\xe9\r" * 8


def test_text_write_allows_retry_but_rejects_overwrite(spark, tmp_path):
    failing_df = make_three_file_table(
        spark, "if(id = 29, raise_error('stopped by the test'), 'line')"
    )
    with pytest.raises(Exception, match="stopped by the test"):
        sinks.write_text_per_file(failing_df, f"{tmp_path}/out")
    sinks.write_text_per_file(
        make_three_file_table(spark, "'first'"), f"{tmp_path}/out"
    )
    with pytest.raises(FileExistsError):
        sinks.write_text_per_file(
            make_three_file_table(spark, "'second'"), f"{tmp_path}/out"
        )
    assert read_part_files(tmp_path / "out" / "file=2") == ["first\n" * 10]


def test_job_packs_small_files_into_few_partitions(spark, tmp_path):
    @steady_splits
    def count_partitions(session, folder):
        return read_text(session, folder).rdd.getNumPartitions()

    folder = write_files(tmp_path, {f"{n}.csv": ["line"] for n in range(400)})
    assert count_partitions(spark, folder) <= spark.sparkContext.defaultParallelism
    assert spark.conf.get(OPEN_COST_SETTING, None) is None
