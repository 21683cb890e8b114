"""Build the snapshot report from folders of report files and write it as TSV.

Both jobs write two datasets to their output folder: ``report``, and ``quarantine``, a Parquet table
of rejected lines and their failure reasons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.measures import footprint_sums, sum_columns
from adtally.functions.values import format_month, month_start
from adtally.ingest.downloads import validate_downloads, read_downloads
from adtally.ingest.market_list import Exclusions, read_footprint
from adtally.ingest.token_lines import validate_tokens
from adtally.ingest.validation import QUARANTINE_COLUMNS, is_valid_line
from adtally.reports.footprint import digital_footprint, flag_footprint
from adtally.reports.snapshot import PRINT_ORDER, build_printable_snapshot
from adtally.schema import (
    BUY_KEY,
    MEASURE_COLUMNS,
    REPORT_FIELDS,
    SNAPSHOT_KEY,
    FieldNames,
)
from adtally.session import steady_splits
from adtally.sources.lines import FileIdRule, read_lines, whole_path
from adtally.sources.metadata import read_header
from adtally.sources.sinks import read_tsv, write_tsv
from adtally.storage.folders import require_inputs, require_outputs_absent
from adtally.storage.scratch import materialize_to_scratch

REPORT_FOLDER = "report"
QUARANTINE_FOLDER = "quarantine"


@steady_splits
def run_snapshot_report(
    spark: SparkSession,
    data_folder: str,
    metadata_folder: str,
    output_folder: str,
    fields: FieldNames = REPORT_FIELDS,
    file_id: FileIdRule = whole_path,
    per_month: bool = False,
    exclusions: Exclusions = Exclusions(),
) -> DataFrame:
    """Write the snapshot report for prepared files and return the written output.

    Lines are tokenized using the metadata folder's ``fields.csv``, and the footprint comes from
    its ``markets.csv``. Rows have lifetime totals and are in print order, with first appearance
    ordered by file ID. With ``per_month``, rows have monthly totals and are sorted by key.
    Markets removed by ``exclusions`` are treated as outside the footprint.
    """
    require_inputs(spark, data_folder, metadata_folder)
    _require_unused_outputs(spark, output_folder)
    positions = read_header(spark, metadata_folder).positions(fields)
    footprint = read_footprint(spark, metadata_folder, exclusions)

    lines = read_lines(spark, data_folder, file_id=file_id).balanced().lines
    totals_per_file = _aggregate_and_quarantine(
        flag_footprint(validate_tokens(lines, positions), footprint),
        [*SNAPSHOT_KEY, "file_id"],
        [F.min("line_no").alias("line_no"), *footprint_sums()],
        output_folder,
    )
    first_seen = F.min(F.struct("file_id", "line_no")).alias("first_seen")
    totals = totals_per_file.groupBy(*SNAPSHOT_KEY).agg(
        first_seen, *sum_columns(*MEASURE_COLUMNS)
    )
    if per_month:
        return _write_report(totals.orderBy(*SNAPSHOT_KEY), output_folder)
    return _write_report(
        build_printable_snapshot(totals).orderBy(*PRINT_ORDER), output_folder
    )


@steady_splits
def run_monthly_report(
    spark: SparkSession,
    download_folder: str,
    markets: DataFrame,
    output_folder: str,
    fields: FieldNames = REPORT_FIELDS,
    file_id: FileIdRule = whole_path,
) -> DataFrame:
    """Write a snapshot report with monthly totals for raw downloads and return the written output.

    Lines are parsed as CSV using each file's own header row. ``markets`` is the market table.
    """
    _require_unused_outputs(spark, output_folder)
    validated = validate_downloads(
        read_downloads(spark, download_folder, file_id=file_id), fields
    )
    totals = _aggregate_and_quarantine(
        flag_footprint(validated, digital_footprint(markets)),
        [month_start("report_date").alias("month"), *BUY_KEY],
        footprint_sums(),
        output_folder,
    )
    return _write_report(
        totals.withColumn("month", format_month("month")).orderBy(*SNAPSHOT_KEY),
        output_folder,
    )


def read_quarantine(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the raw lines rejected by either job, with their source location and ``fault``."""
    return spark.read.parquet(f"{output_folder}/{QUARANTINE_FOLDER}")


def _require_unused_outputs(spark: SparkSession, output_folder: str) -> None:
    require_outputs_absent(
        spark,
        f"{output_folder}/{REPORT_FOLDER}",
        f"{output_folder}/{QUARANTINE_FOLDER}",
    )


def _aggregate_and_quarantine(
    validated: DataFrame,
    keys: Sequence[Column | str],
    aggregations: Sequence[Column],
    output_folder: str,
) -> DataFrame:
    """Aggregate valid lines and quarantine invalid ones, parsing the text only once.

    Each invalid line forms its own group in the aggregation. The result is materialized in a
    columnar format, so downstream steps never read the raw text of invalid lines.
    """
    rejected = F.when(~is_valid_line(), F.struct(*QUARANTINE_COLUMNS)).alias("rejected")
    aggregated = (
        validated.groupBy(rejected, *keys)
        .agg(*aggregations)
        .withColumn("is_cell", F.isnull("rejected"))
    )
    aggregated = materialize_to_scratch(aggregated, "groups")
    invalid_lines = aggregated.where("NOT is_cell").select("rejected.*")
    invalid_lines.write.parquet(f"{output_folder}/{QUARANTINE_FOLDER}")
    return aggregated.where("is_cell").drop("rejected", "is_cell")


def _write_report(snapshot: DataFrame, output_folder: str) -> DataFrame:
    report = snapshot.select(*SNAPSHOT_KEY, *MEASURE_COLUMNS)
    folder = f"{output_folder}/{REPORT_FOLDER}"
    write_tsv(report, folder)
    return read_tsv(report.sparkSession, folder, report.schema)
