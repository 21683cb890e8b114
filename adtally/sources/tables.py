"""Warehouse schemas and readers. Each table is a Parquet file or directory, ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The warehouse directory, or a callable that loads tables by name from another source.
Warehouse = str | Callable[[SparkSession, str], DataFrame]

_LINES_SCHEMA = "file_id bigint, line_no bigint, line string"

SCHEMAS = {
    # Report rows as ingested: typed, but with duplicates, restatements and nulls.
    "ad_rows": (
        "row_id bigint, loaded_at timestamp_ntz, report_date date, campaign string, "
        "site_id bigint, publisher string, placement_id bigint, placement string, "
        "buy_model string, market string, impressions int, clicks int, loopq_ct int, "
        "loopq_vt int, am_ct int, am_vt int, nc_ct int, nc_vt int, media_cost decimal(12,2)"
    ),
    # Downloaded report files and their raw lines.
    "report_files": "file_id bigint, file_name string, downloaded_at timestamp_ntz",
    "report_lines": _LINES_SCHEMA,
    # Reports with preamble, header row and footer removed, and the files that name their fields.
    "prepared_lines": _LINES_SCHEMA,
    "header_files": "file_name string, content string",
    # Manually maintained service areas: an older version as raw text, the current one as columns.
    "market_lines": "line_no bigint, line string",
    "markets": (
        "area_code string, region_name string, state_code string, district string, dma string, "
        "hub string, tier string, digital string"
    ),
    # The advertiser's first-party sales. Redelivered bookings are exact duplicates.
    "booked_orders": "booking_id bigint, order_date date, market string, order_count int",
}


def read_table(spark: SparkSession, warehouse: Warehouse, table: str) -> DataFrame:
    """Read a warehouse table."""
    if callable(warehouse):
        return warehouse(spark, table)
    return read_parquet(spark, f"{warehouse}/{table}.parquet", table)


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet with the table's declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast columns to match the table's schema, filling missing columns with null."""
    columns = {name: F.col(name) for name in df.columns}
    fields = StructType.fromDDL(SCHEMAS[table])
    return df.select(
        *(F.lit(columns.get(f.name)).cast(f.dataType).alias(f.name) for f in fields)
    )
