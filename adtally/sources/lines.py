"""Read text files as DataFrames of numbered lines.

Parsing a report line depends on its position in the file, but DataFrames are unordered. Line
numbers are assigned without a sort: one pass counts the lines in each file split, and each line's
number is its offset within the split plus the line count of all preceding splits. Large
uncompressed files can therefore be read in parallel; gzip files are not splittable.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.operators.balancing import (
    suggest_partition_count,
    count_rows_per_partition,
)
from adtally.operators.filters import build_pushdown_filter
from adtally.operators.joins import range_join
from adtally.session import MIN_SPLITS_SETTING, overridden
from adtally.storage.folders import to_glob_pattern, find_hidden_inputs, require_inputs
from adtally.storage.scratch import checkpoint

FileIdRule = Callable[[Column], Column]

_SPLIT_KEY = ("uri", "split_start")
# monotonically_increasing_id() stores the partition ID above the lower 33 bits.
_POSITIONS_PER_TASK = 2**33
# Adjacent lines are similar, so shuffling them together improves aggregation and compression.
_SHUFFLE_BATCH_LINES = 1000
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 4


@dataclass(frozen=True)
class LineSet:
    """Numbered lines from a set of files, with per-file and per-task counts.

    ``lines`` has ``file_id``, ``line_no`` (1-based, contiguous) and ``line``. ``files`` has
    ``file_id`` and ``line_count`` for each non-empty file. ``tasks`` has the row count of each
    scan task in ``rows``. ``noted`` contains at least the lines matching the reader's ``note``
    predicate, and can be read without rescanning the text files.
    """

    lines: DataFrame
    files: DataFrame
    tasks: DataFrame
    noted: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> LineSet:
        """Build a ``LineSet`` from a stored table that already has line numbers."""
        files = lines.groupBy("file_id").agg(F.max("line_no").alias("line_count"))
        return cls(lines, files, count_rows_per_partition(lines), lines)

    def matching(self, files: DataFrame) -> LineSet:
        """Join ``self.files`` to a table with one row per ID.

        Lines from unmatched files are dropped later, by ``join_files``.
        """
        return replace(self, files=self.files.join(files, "file_id"))

    def only(self, files: DataFrame) -> LineSet:
        """Like ``matching``, but use filter pushdown to read a few files from a stored table."""
        return LineSet.of(
            self.lines.where(build_pushdown_filter(files, "file_id"))
        ).matching(files)

    def balanced(self) -> LineSet:
        """Repartition skewed lines, such as those of one large gzip file, before expensive work."""
        num_partitions = suggest_partition_count(self.tasks)
        if num_partitions is None:
            return self
        chunk_id = F.expr(f"line_no div {_SHUFFLE_BATCH_LINES}")
        return replace(
            self, lines=self.lines.repartition(num_partitions, "file_id", chunk_id)
        )

    def join_files(self, files: DataFrame) -> DataFrame:
        """Join each line to ``files``, which must be ``self.files`` plus any extra columns."""
        bounds = (F.lit(1), F.col("line_count"))
        return range_join(self.lines, checkpoint(files), ["file_id"], "line_no", bounds)


def whole_path(path: Column) -> Column:
    """Use the full path as the file ID, which is unique even when file names repeat."""
    return path


def number_in_name(path: Column) -> Column:
    """Use the file name's numeric prefix as the file ID, e.g. 1042 for ``1042.csv.gz``."""
    number = F.regexp_extract(path, r"/(-?[0-9]+)[^/]*\z", 1).try_cast("bigint")
    return F.coalesce(
        number, F.raise_error(F.concat(F.lit("no number starts the name of "), path))
    )


def read_text(spark: SparkSession, *sources: str) -> DataFrame:
    """Read plain or gzip text from files, glob patterns or directories (recursively).

    A source is treated as a literal path if it exists. Raises ``ValueError`` for hidden files that
    Spark would silently skip.
    """
    require_inputs(spark, *sources)
    patterns = [to_glob_pattern(spark, source) for source in sources]
    if hidden := [
        path for pattern in patterns for path in find_hidden_inputs(spark, pattern)
    ]:
        raise ValueError(
            f"names that start with _ or . cannot be read: {', '.join(hidden)}"
        )
    return scan_text(spark, *patterns)


def scan_text(spark: SparkSession, *patterns: str) -> DataFrame:
    """Like ``read_text`` without validation, for trusted globs such as a job's own output."""
    # By default, Spark launches one listing task per directory.
    num_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    listing_conf = {
        _LISTING_TASKS_SETTING: spark.conf.get(_LISTING_TASKS_SETTING, str(num_tasks))
    }
    with overridden(spark, listing_conf):
        return spark.read.text(list(patterns), recursiveFileLookup=True)


def read_lines(
    spark: SparkSession,
    *sources: str,
    file_id: FileIdRule = whole_path,
    note: Column | None = None,
) -> LineSet:
    """Read and number text lines, capturing the few that match ``note`` in ``LineSet.noted``."""
    return number_lines(with_file_split(read_text(spark, *sources)), file_id, note)


def read_file_modification_times(
    spark: SparkSession, source: str, file_id: FileIdRule = whole_path
) -> DataFrame:
    """Return each ``file_id`` with its UTC mtime as ``downloaded_at``, without opening files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(to_glob_pattern(spark, source)).select(
        file_id(_decode_uri("_metadata.file_path")).alias("file_id"),
        file_modification_time().alias("downloaded_at"),
    )


def file_modification_time() -> Column:
    """Return the source file's UTC mtime. Filtering on it prunes files without opening them."""
    modified_at = F.to_utc_timestamp(
        "_metadata.file_modification_time", F.current_timezone()
    )
    return modified_at.cast("timestamp_ntz")


def with_file_split(text_df: DataFrame) -> DataFrame:
    """Tag each line of a batch or streaming text scan with its file URI and split offset."""
    return text_df.selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split_start",
        "value AS line",
    )


def number_lines(
    scan_df: DataFrame, file_id: FileIdRule = whole_path, note: Column | None = None
) -> LineSet:
    """Assign line numbers to the output of ``with_file_split``.

    The input must not have been shuffled, and any filter must keep or drop whole files.
    """
    scan_df = scan_df.withColumn("position", F.monotonically_increasing_id())
    # Each line matching the note predicate forms its own group, so it survives the aggregation.
    noted_line = F.when(
        F.lit(False) if note is None else note, F.struct("position", "line")
    )
    groups = scan_df.groupBy(*_SPLIT_KEY, noted_line.alias("noted")).agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    groups = groups if note is None else checkpoint(groups)
    splits = checkpoint(_summarize_splits(groups, file_id))
    lines = _assign_line_numbers(scan_df, splits)
    noted_df = groups.where("noted IS NOT NULL").select(*_SPLIT_KEY, "noted.*")
    partition_id = F.expr(f"last div {_POSITIONS_PER_TASK}")
    return LineSet(
        lines,
        splits.where("last_line_no = line_count").select("file_id", "line_count"),
        splits.groupBy(partition_id).agg(F.sum(_split_size()).alias("rows")),
        lines if note is None else _assign_line_numbers(noted_df, splits),
    )


def _assign_line_numbers(scan_df: DataFrame, splits: DataFrame) -> DataFrame:
    bounds = (F.col("first"), F.col("last"))
    keyed_df = scan_df.select(
        F.xxhash64(*_SPLIT_KEY).alias("split"), "position", "line"
    )
    lines = range_join(
        keyed_df, splits.drop("line_count"), ["split"], "position", bounds, "left"
    )
    computed_line_no = F.col("last_line_no") - (F.col("last") - F.col("position"))
    split_error = F.raise_error(
        f"the files or their splits changed while being read; {MIN_SPLITS_SETTING} fixes the splits"
    )
    line_no = F.when(F.col("position").between(*bounds), computed_line_no).otherwise(
        split_error
    )
    return lines.select("file_id", line_no.alias("line_no"), "line")


def _summarize_splits(groups: DataFrame, file_id: FileIdRule) -> DataFrame:
    """Return one row per file split, with its position range and last line number."""
    path = _decode_uri("uri")
    file_window = Window.partitionBy("file_id")
    has_unique_id = F.min("uri").over(file_window) == F.max("uri").over(file_window)
    id_error = F.raise_error(F.concat(F.lit("another file has the same id as "), path))
    line_count = F.when(
        has_unique_id, F.sum(_split_size()).over(file_window)
    ).otherwise(id_error)
    return (
        groups.groupBy(*_SPLIT_KEY)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("file_id", file_id(path))
        .select(
            F.xxhash64(*_SPLIT_KEY).alias("split"),
            "file_id",
            "first",
            "last",
            F.sum(_split_size())
            .over(file_window.orderBy("split_start"))
            .alias("last_line_no"),
            line_count.alias("line_count"),
        )
    )


def _decode_uri(uri: str) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _split_size() -> Column:
    return F.col("last") - F.col("first") + 1
