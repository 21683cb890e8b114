"""Load report text into typed Parquet so that downstream jobs can prune and avoid reparsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.measures import count_where, sum_columns
from adtally.functions.values import format_month
from adtally.ingest.downloads import validate_downloads, read_downloads
from adtally.ingest.validation import (
    QUARANTINE_COLUMNS,
    validate_with_header,
    is_valid_line,
)
from adtally.schema import COUNTERS, REPORT_FIELDS, FieldNames
from adtally.session import steady_splits
from adtally.sources.lines import FileIdRule, LineSet, read_lines, whole_path
from adtally.sources.metadata import read_header
from adtally.storage.stored_table import StoredTable

_LOADED, _QUARANTINED = "loaded", "quarantined"
_FACT_COLUMNS = (
    *("file_id", "line_no", "report_date", "month"),
    *("campaign", "publisher", "placement", "buy_model", "market"),
    *COUNTERS,
)


class LineStore:
    """A fact table partitioned by month, with a quarantine for rejected lines.

    Both are partitions of a single stored table, so each line is parsed once and the loaded and
    quarantined lines always add up to the input.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = StoredTable(
            spark, folder, partition_by=["outcome", "month"], rebalance=False
        )

    def replace(self, validated: DataFrame) -> None:
        """Overwrite the table with the validated lines."""
        self._table.replace(_to_storage_rows(validated))

    def append(self, validated: DataFrame, batch: int) -> None:
        """Append validated lines, replacing any previous attempt at the same batch."""
        self._table.append(_to_storage_rows(validated), batch)

    def facts(self) -> DataFrame:
        """Return the typed rows. Filtering on ``month`` prunes partitions."""
        loaded = self._table.read([_LOADED])
        return loaded.select(
            *(column for column in _FACT_COLUMNS if column in loaded.columns)
        )

    def quarantine(self) -> DataFrame:
        """Return the raw invalid lines with their source location and ``fault``."""
        return self._table.read([_QUARANTINED]).select(*QUARANTINE_COLUMNS)

    def per_file(self) -> DataFrame:
        """Return ``loaded_lines``, ``rejected_lines`` and total loaded impressions per file."""
        by_file = self._table.read().groupBy("file_id")
        return by_file.agg(
            count_where(is_valid_line()).alias("loaded_lines"),
            count_where(~is_valid_line()).alias("rejected_lines"),
            *sum_columns("impressions"),
        )


@steady_splits
def load_downloads(
    spark: SparkSession,
    download_folder: str,
    table_folder: str,
    fields: FieldNames = REPORT_FIELDS,
    file_id: FileIdRule = whole_path,
) -> LineStore:
    """Load raw downloads, parsing each file with its own header row. Reruns are idempotent."""
    store = LineStore(spark, table_folder)
    store.replace(
        validate_downloads(
            read_downloads(spark, download_folder, file_id=file_id), fields
        )
    )
    return store


@steady_splits
def load_prepared(
    spark: SparkSession,
    data_folder: str,
    metadata_folder: str,
    table_folder: str,
    fields: FieldNames = REPORT_FIELDS,
    file_id: FileIdRule = whole_path,
) -> LineStore:
    """Load headerless prepared files, including placements, using the metadata folder's header."""
    header = read_header(spark, metadata_folder)
    lines = read_lines(spark, data_folder, file_id=file_id).balanced().lines
    store = LineStore(spark, table_folder)
    store.replace(
        validate_with_header(lines, header, {**fields, "placement": ("placement",)})
    )
    return store


def quarantine_downloads(
    downloads: LineSet, folder: str, fields: FieldNames = REPORT_FIELDS
) -> DataFrame:
    """Validate downloads without loading them, then write and return the invalid lines."""
    invalid_lines = (
        validate_downloads(downloads, fields)
        .where(~is_valid_line())
        .select(*QUARANTINE_COLUMNS)
    )
    invalid_lines.write.parquet(folder)
    return invalid_lines.sparkSession.read.schema(invalid_lines.schema).parquet(folder)


def _to_storage_rows(validated: DataFrame) -> DataFrame:
    """Keep typed fields for valid lines and raw text for invalid ones. Nulls take no space."""
    is_valid = is_valid_line()
    typed_columns = {
        name: F.when(is_valid, F.col(name))
        for name in validated.columns
        if name not in QUARANTINE_COLUMNS
    }
    return validated.withColumns(
        {
            **typed_columns,
            "line": F.when(~is_valid, F.col("line")),
            "outcome": F.when(is_valid, _LOADED).otherwise(_QUARANTINED),
            "month": F.when(is_valid, format_month("report_date")),
        }
    )
