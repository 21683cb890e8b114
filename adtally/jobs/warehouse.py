"""Build the warehouse tables for the typed reports from raw downloads and a metadata folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.values import month_start
from adtally.ingest.downloads import validate_downloads, read_downloads
from adtally.ingest.line_numbers import with_line_offsets
from adtally.ingest.market_list import read_market_table
from adtally.ingest.validation import QUARANTINE_COLUMNS, is_valid_line
from adtally.schema import REPORT_FIELDS, FieldNames
from adtally.session import steady_splits
from adtally.sources.lines import FileIdRule, read_file_modification_times, whole_path
from adtally.sources.tables import conform_to_schema
from adtally.storage.folders import require_outputs_absent
from adtally.storage.scratch import materialize_to_scratch

# Columns of ``ad_rows`` that are optional in a download, mapped to their accepted header names.
OPTIONAL_FIELDS = {
    "site_id": ("site_id_dcm", "site_id_dfa"),
    "placement_id": ("placement_id",),
    "placement": ("placement",),
    "media_cost": ("media_cost",),
}

_ID_PATTERN = r"\A[0-9]{1,18}\z"
_AMOUNT_PATTERN = r"\A-?[0-9]{1,10}(\.[0-9]{1,2})?\z"


@steady_splits
def build_warehouse(
    spark: SparkSession,
    download_folder: str,
    metadata_folder: str,
    destination: str,
    download_times: DataFrame | None = None,
    fields: FieldNames = REPORT_FIELDS,
    file_id: FileIdRule = whole_path,
) -> DataFrame:
    """Write ``ad_rows``, ``markets`` and ``quarantine`` to Parquet and return ``quarantine``.

    ``download_times`` has one ``downloaded_at`` per ``file_id`` and defaults to file modification
    times. Every data line either becomes a row with a unique ID or is quarantined.
    Lines from files with no download time are quarantined with the fault ``unlisted``.
    """
    paths = {
        name: f"{destination}/{name}.parquet"
        for name in ("ad_rows", "markets", "quarantine")
    }
    require_outputs_absent(spark, *paths.values())
    markets_df = read_market_table(spark, metadata_folder)
    downloads = read_downloads(spark, download_folder, file_id=file_id)
    if download_times is None:
        download_times = read_file_modification_times(spark, download_folder, file_id)
    times_df = download_times.select(
        "file_id", F.col("downloaded_at").alias("loaded_at")
    )
    files_df = (
        with_line_offsets(downloads.files)
        .drop("line_count")
        .join(times_df, "file_id", "left")
    )

    validated_df = validate_downloads(
        downloads.matching(files_df), fields, OPTIONAL_FIELDS
    )
    fault = F.when(F.isnull("loaded_at"), "unlisted").otherwise(F.col("fault"))
    derived_cols = {
        "row_id": F.col("lines_before") + F.col("line_no"),
        "site_id": _null_unless_matches(F.col("site_id"), _ID_PATTERN),
        "placement_id": _null_unless_matches(F.col("placement_id"), _ID_PATTERN),
        "media_cost": _null_unless_matches(
            F.replace("media_cost", F.lit(",")), _AMOUNT_PATTERN
        ),
        "line": F.when(~is_valid_line(), F.col("line")),
    }
    parsed_df = materialize_to_scratch(
        validated_df.withColumn("fault", fault).withColumns(derived_cols), "parsed"
    )

    # Cluster files by month so that date-filtered reports can skip irrelevant files.
    facts_df = parsed_df.where(is_valid_line()).withColumn(
        "month", month_start("report_date")
    )
    conform_to_schema(facts_df.hint("rebalance", "month"), "ad_rows").write.parquet(
        paths["ad_rows"]
    )
    conform_to_schema(markets_df, "markets").write.parquet(paths["markets"])
    quarantine_df = parsed_df.where(~is_valid_line()).select(*QUARANTINE_COLUMNS)
    quarantine_df.write.parquet(paths["quarantine"])
    return spark.read.schema(quarantine_df.schema).parquet(paths["quarantine"])


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), text)
