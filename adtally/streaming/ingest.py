"""Ingest raw downloads from a landing folder with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.measures import sum_columns
from adtally.ingest.downloads import validate_downloads, is_header_candidate
from adtally.jobs.load import LineStore
from adtally.schema import REPORT_FIELDS, FieldNames
from adtally.session import steady_splits
from adtally.sources.lines import FileIdRule, number_lines, whole_path, with_file_split
from adtally.streaming.runner import start_job


def read_download_stream(
    spark: SparkSession, landing_folder: str, **options: str | int
) -> DataFrame:
    """Stream lines from text files under a folder, recursively. Files must arrive atomically."""
    return with_file_split(
        spark.readStream.options(recursiveFileLookup=True, **options).text(
            landing_folder
        )
    )


def start_ingest(
    downloads: DataFrame,
    folder: str,
    interval: str | None = None,
    fields: FieldNames = REPORT_FIELDS,
    file_id: FileIdRule = whole_path,
) -> StreamingQuery:
    """Append data lines from ``read_download_stream`` to the fact and quarantine tables."""

    @steady_splits
    def load_batch(spark: SparkSession, batch_df: DataFrame, batch_id: int) -> None:
        validated = validate_downloads(
            number_lines(batch_df, file_id, is_header_candidate()), fields
        )
        read_ingested_lines(spark, folder).append(validated, batch_id)

    return start_job(
        downloads,
        folder,
        lambda df, batch_id: load_batch(df.sparkSession, df, batch_id),
        interval,
    )


def read_ingested_lines(spark: SparkSession, folder: str) -> LineStore:
    """Return the store of ingested facts and quarantined lines."""
    return LineStore(spark, f"{folder}/lines")


def read_ingested_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ingested line count, impressions and clicks per file and report date."""
    grouped = (
        read_ingested_lines(spark, folder).facts().groupBy("file_id", "report_date")
    )
    return grouped.agg(
        F.count("*").alias("loaded_lines"), *sum_columns("impressions", "clicks")
    )
