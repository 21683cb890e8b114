"""Conform downloads to a common layout so that the snapshot job reads no shifted columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.names import strip_commas_and_quotes
from adtally.ingest.downloads import validate_downloads, read_downloads
from adtally.ingest.headers import parse_header_rows
from adtally.ingest.validation import QUARANTINE_COLUMNS, is_valid_line
from adtally.jobs.snapshot_report import QUARANTINE_FOLDER
from adtally.schema import COUNTERS, REPORT_FIELDS, FieldNames
from adtally.session import steady_splits
from adtally.sources.lines import FileIdRule, whole_path
from adtally.sources.metadata import REPORT_HEADER_FILE, Header, first_line
from adtally.sources.sinks import write_text_per_file
from adtally.storage.folders import (
    publish_small_text,
    read_small_text,
    require_inputs,
    require_outputs_absent,
)
from adtally.storage.scratch import materialize_to_scratch

DATA_FOLDER = "data"
# Placeholders for empty values, which tokenization would otherwise drop.
DEFAULT_COUNT = "0"
DEFAULT_TEXT = "(not set)"


@steady_splits
def conform_downloads(
    spark: SparkSession,
    download_folder: str,
    title_file: str,
    destination: str,
    fields: FieldNames = REPORT_FIELDS,
    file_id: FileIdRule = whole_path,
) -> DataFrame:
    """Write ``data``, ``fields.csv`` and ``quarantine``, using the header layout of ``title_file``.

    Each valid body line is projected onto the target columns, with commas and quotes stripped from
    the values. Returns the conformed lines with their source ``file_id`` and ``line_no``.
    """
    data_path = f"{destination}/{DATA_FOLDER}"
    quarantine_path = f"{destination}/{QUARANTINE_FOLDER}"
    require_outputs_absent(
        spark, data_path, quarantine_path, f"{destination}/{REPORT_HEADER_FILE}"
    )
    layout = read_layout(spark, title_file).names
    aliases = {name: names for names in fields.values() for name in names}
    counter_names = {name for counter in COUNTERS for name in fields[counter]}
    cell_fields = {
        f"cell_{index}": aliases.get(name, (name,)) for index, name in enumerate(layout)
    }

    def clean_cell(column: str, name: str) -> Column:
        default = DEFAULT_COUNT if name in counter_names else DEFAULT_TEXT
        return F.coalesce(
            F.nullif(strip_commas_and_quotes(column), F.lit("")), F.lit(default)
        )

    downloads = read_downloads(spark, download_folder, file_id=file_id)
    line_counts = downloads.files.withColumnRenamed("line_count", "file_lines")
    line = F.when(
        is_valid_line(), F.concat_ws(",", *map(clean_cell, cell_fields, layout))
    ).otherwise(F.col("line"))
    validated = validate_downloads(
        downloads.matching(line_counts), fields, cell_fields
    ).withColumn("line", line)
    lines = materialize_to_scratch(
        validated.select(*QUARANTINE_COLUMNS, "file_lines"), "conformed"
    )

    valid_lines = lines.where(is_valid_line()).withColumnRenamed(
        "file_lines", "line_count"
    )
    write_text_per_file(valid_lines, data_path, compression="gzip")
    lines.where(~is_valid_line()).select(*QUARANTINE_COLUMNS).write.parquet(
        quarantine_path
    )
    publish_small_text(spark, destination, REPORT_HEADER_FILE, ",".join(layout) + "\r")
    return valid_lines.select("file_id", "line_no", "line")


def read_layout(spark: SparkSession, title_file: str) -> Header:
    """Read the distinct column names from a file's first line. Raise ``ValueError`` if none."""
    require_inputs(spark, title_file)
    header_row = F.lit(first_line(read_small_text(spark, title_file))).alias("line")
    lines = spark.range(1).select(
        F.col("id").alias("file_id"), F.lit(1).alias("line_no"), header_row
    )
    distinct_names = F.array_distinct(F.array_compact("names"))
    (names,) = parse_header_rows(lines, title_line=1).select(distinct_names).first()
    if not names:
        raise ValueError(f"no usable title row in {title_file}")
    return Header(tuple(names))
