"""File-backed tables for running the standard reports without a warehouse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.ingest.market_list import read_market_table
from adtally.jobs.load import LineStore
from adtally.sources.lines import read_file_modification_times, read_lines
from adtally.sources.metadata import (
    MARKET_HEADER_FILE,
    REPORT_HEADER_FILE,
    read_market_lines,
)
from adtally.sources.tables import SCHEMAS, conform_to_schema
from adtally.storage.folders import exists, read_small_text


@dataclass(frozen=True)
class FolderTables:
    """A drop-in warehouse replacement that reads tables from the ``data`` and ``metadata`` folders.

    For reports on downloads or prepared files, ``data`` is the folder containing those files. For
    reports on typed rows, it is a table written by a load job; missing columns are read as null.
    """

    data: str
    metadata: str

    def __call__(self, spark: SparkSession, name: str) -> DataFrame:
        match name:
            case "report_lines" | "prepared_lines":
                return read_lines(spark, self.data).lines
            case "report_files":
                return read_file_modification_times(spark, self.data).withColumn(
                    "file_name", F.col("file_id")
                )
            case "ad_rows":
                facts = LineStore(spark, self.data).facts()
                return conform_to_schema(
                    facts.withColumn("row_id", F.xxhash64("file_id", "line_no")), name
                )
            case "markets":
                return read_market_table(spark, self.metadata)
            case "market_lines":
                return read_market_lines(spark, self.metadata)
            case "header_files":
                paths = {
                    n: f"{self.metadata}/{n}"
                    for n in (REPORT_HEADER_FILE, MARKET_HEADER_FILE)
                }
                rows = [
                    (n, read_small_text(spark, p))
                    for n, p in paths.items()
                    if exists(spark, p)
                ]
                return spark.createDataFrame(rows, SCHEMAS[name])
        raise FileNotFoundError(f"only a warehouse has the table {name}")
