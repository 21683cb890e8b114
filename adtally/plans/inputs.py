"""Read warehouse tables into the types that the library functions expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.reports.footprint import digital_footprint
from adtally.sources.lines import LineSet
from adtally.sources.metadata import REPORT_HEADER_FILE, Header, header_from_table
from adtally.sources.tables import Warehouse, read_table
from adtally.storage.folders import require_outputs_absent
from adtally.storage.scratch import make_scratch_folder


def ad_rows(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Read the typed report rows."""
    return read_table(spark, warehouse, "ad_rows")


def read_footprint(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Derive the digital footprint from the current markets table."""
    return digital_footprint(read_table(spark, warehouse, "markets"))


def downloads(spark: SparkSession, warehouse: Warehouse) -> LineSet:
    """Read the raw downloads as a ``LineSet``."""
    return LineSet.of(read_table(spark, warehouse, "report_lines"))


def prepared_lines(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Read the lines of the prepared files."""
    return read_table(spark, warehouse, "prepared_lines")


def load_header(
    spark: SparkSession, warehouse: Warehouse, name: str = REPORT_HEADER_FILE
) -> Header:
    """Load a header file by name, defaulting to the header of the prepared files."""
    return header_from_table(read_table(spark, warehouse, "header_files"), name)


def resolve_output_folder(spark: SparkSession, folder: str | None) -> str:
    """Return ``folder``, which must be new, or a scratch folder deleted on application exit."""
    if folder is None:
        return f"{make_scratch_folder(spark, 'plan')}/output"
    require_outputs_absent(spark, folder)
    return folder
