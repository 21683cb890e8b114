"""Output writers and their matching readers. Writers never overwrite existing data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adtally.operators.balancing import get_write_partition_count
from adtally.operators.filters import resolve_column
from adtally.operators.joins import broadcast_if_small, join_null_safe
from adtally.sources.lines import number_lines, scan_text, with_file_split
from adtally.sources.mounted import write_partitioned_text
from adtally.storage.folders import to_glob_pattern, exists, get_mounted_path

SUBSET_COLUMN = "subset"
# An output directory with up to this many rows is written by one task as a single file.
ROWS_PER_PART = 250_000

_TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_MAX_LABEL_LENGTH = 60


def write_tsv(rows: DataFrame, folder: str) -> None:
    """Write TSV with a header, quoting values that contain tabs or quotes.

    Sort order is preserved when the part files are read in name order. Array columns are
    serialized as JSON.
    """
    json_cols = {
        name: F.to_json(name)
        for name, dtype in rows.dtypes
        if dtype.startswith("array")
    }
    rows.withColumns(json_cols).write.options(**_TSV_OPTIONS).csv(folder)


def read_tsv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_tsv`` losslessly."""
    # Use a null sentinel that matches no real value, so only unquoted empty fields read as null.
    options = {
        **_TSV_OPTIONS,
        "multiLine": "true",
        "lineSep": "\n",
        "nullValue": "\0null\0",
    }
    return spark.read.schema(schema).options(**options).csv(folder)


def safe_folder_name(value: Column, label: Column | None = None) -> Column:
    """Return a directory name that uniquely identifies a value on any file system.

    Spark's default partition directories conflate null and empty strings, fail on long values, and
    collide on case-insensitive file systems. Non-negative integers are used as is; other values
    become a slug of the value, or of ``label``, followed by a hash of the full value.
    """
    text = value.cast("string")
    slug = F.regexp_replace(text if label is None else label, "[^A-Za-z0-9]+", "-")
    digest = F.substring(F.sha2(text, 256), 1, 32)
    return (
        F.when(text.isNull(), "null")
        .when(text.rlike(r"\A[0-9]{1,19}\z"), text)
        .otherwise(F.concat_ws("_", F.substring(slug, 1, _MAX_LABEL_LENGTH), digest))
    )


def write_text_per_file(
    lines: DataFrame, folder: str, rows_per_part: int = ROWS_PER_PART, **options: str
) -> None:
    """Write each file's lines as text, in order, to a separate subdirectory.

    ``lines`` must have ``file_id``, ``line``, and a ``line_no`` from 1 to the file's
    ``line_count``. Large files are spread across consecutive partitions, so part file name order
    matches line order. Unlike a global sort, this needs no extra sampling pass.
    """
    num_partitions = get_write_partition_count(lines.sparkSession)
    num_parts = _part_count(F.col("line_count"), rows_per_part, num_partitions)
    part_index = F.call_function(
        "div", (F.col("line_no") - 1) * num_parts, F.col("line_count")
    )
    first_partition = F.pmod(F.hash("file_id"), num_partitions - num_parts + 1)
    sorted_df = (
        lines.repartitionById(
            num_partitions, (first_partition + part_index).cast("int")
        )
        .withColumn("file", _file_folder_name())
        .sortWithinPartitions("file", "line_no")
        .select("file", "line")
    )
    mounted_path = get_mounted_path(lines.sparkSession, folder)
    line_sep = options.pop("lineSep", "\n")
    use_gzip = options == {"compression": "gzip"}
    if mounted_path and (use_gzip or not options):
        write_partitioned_text(sorted_df, mounted_path, use_gzip, line_sep)
    else:
        sorted_df.write.partitionBy("file").options(lineSep=line_sep, **options).text(
            folder
        )


def read_text_per_file(files: DataFrame, folder: str) -> DataFrame:
    """Read ``write_text_per_file`` output for ``files``, recomputing line numbers and counts."""
    sources = files.select(
        _file_folder_name().alias("file"), F.col("file_id").alias("source_id")
    )
    spark = files.sparkSession
    parts = number_lines(
        with_file_split(scan_text(spark, to_glob_pattern(spark, folder)))
    )
    file_window = Window.partitionBy("source_id")
    cumulative_lines = F.sum("line_count").over(file_window.orderBy("file_id"))
    part_offsets = (
        parts.files.withColumn(
            "file", F.regexp_extract("file_id", r"/file=([^/]*)/[^/]*\z", 1)
        )
        .join(sources, "file")
        .withColumn("lines_before", cumulative_lines - F.col("line_count"))
        .withColumn("file_lines", F.sum("line_count").over(file_window))
    )
    return parts.join_files(part_offsets).selectExpr(
        "source_id AS file_id",
        "lines_before + line_no AS line_no",
        "line",
        "file_lines AS line_count",
    )


def write_partitioned_by_flag(
    rows: DataFrame, flag_column: str, folder: str
) -> DataFrame:
    """Write Parquet partitions ``<flag_column>=true`` and ``<flag_column>=false`` in one pass.

    Both partitions are created even if empty. Returns all rows, read back from the output.
    """
    spark = rows.sparkSession
    rows.write.partitionBy(flag_column).parquet(folder)
    for partition_path in (
        f"{folder}/{flag_column}=true",
        f"{folder}/{flag_column}=false",
    ):
        if not exists(spark, partition_path):
            rows.drop(flag_column).limit(0).write.parquet(partition_path)
    return spark.read.schema(rows.schema).parquet(folder)


def write_split(
    rows: DataFrame, column: str, folder: str, rows_per_part: int = ROWS_PER_PART
) -> None:
    """Write a self-contained Parquet dataset for each distinct value of ``column``.

    Values are counted first, so rare values get one file and frequent values use multiple tasks.
    """
    _require_no_subset_column(rows)
    num_partitions = get_write_partition_count(rows.sparkSession)
    keyed_df = rows.withColumn("_value", resolve_column(rows, column))
    subsets = keyed_df.groupBy("_value").agg(
        safe_folder_name(F.col("_value")).alias(SUBSET_COLUMN),
        _part_count(F.count("*"), rows_per_part, num_partitions).alias("_parts"),
    )
    labeled_df = join_null_safe(keyed_df, broadcast_if_small(subsets), ["_value"])
    # Salt by input partition ID: a row hash would not spread duplicate rows, and a random salt
    # would not be stable across retries.
    salt = F.spark_partition_id() % F.col("_parts")
    partition_id = F.pmod(F.hash(SUBSET_COLUMN) + salt, num_partitions).cast("int")
    balanced_df = labeled_df.repartitionById(num_partitions, partition_id).drop(
        "_value", "_parts"
    )
    balanced_df.write.partitionBy(SUBSET_COLUMN).parquet(folder)


def write_split_in_one_pass(rows: DataFrame, column: str, folder: str) -> None:
    """Like ``write_split``, for values too expensive to compute twice, such as parsed fields.

    Skips the counting pass and relies on AQE to split skewed partitions by shuffle size.
    """
    _require_no_subset_column(rows)
    labeled_df = rows.withColumn(
        SUBSET_COLUMN, safe_folder_name(resolve_column(rows, column))
    )
    labeled_df.hint("rebalance", SUBSET_COLUMN).write.partitionBy(
        SUBSET_COLUMN
    ).parquet(folder)


def read_split(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> DataFrame:
    """Read all datasets written by ``write_split``, with each directory name in ``subset``."""
    if schema is None:
        return spark.read.parquet(folder)
    return spark.read.schema(
        StructType(list(schema)).add(SUBSET_COLUMN, "string")
    ).parquet(folder)


def _require_no_subset_column(rows: DataFrame) -> None:
    if SUBSET_COLUMN in rows.columns:
        raise ValueError(f"the column name {SUBSET_COLUMN} is needed for the folders")


def _file_folder_name() -> Column:
    base_name = F.substring_index(F.col("file_id").cast("string"), "/", -1)
    return safe_folder_name(F.col("file_id"), base_name)


def _part_count(rows: Column, rows_per_part: int, max_parts: int) -> Column:
    return F.least(F.ceil(rows / rows_per_part), F.lit(max_parts))
