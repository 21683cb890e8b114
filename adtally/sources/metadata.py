"""Readers for the metadata directory: the market list and headers for headerless data files."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.schema import REPORT_FIELDS, FieldNames, UnknownFieldError
from adtally.sources.lines import read_lines, read_text
from adtally.storage.folders import read_small_text, require_inputs

REPORT_HEADER_FILE = "fields.csv"
MARKET_HEADER_FILE = "markets_fields.csv"
MARKET_FILE = "markets.csv"


@dataclass(frozen=True)
class Header:
    """The ordered field names of a CSV file."""

    names: tuple[str, ...]

    @classmethod
    def parse(cls, content: str) -> Header:
        """Parse the first line as comma-separated names. Accepts CR, LF and CRLF line endings."""
        return cls(tuple(first_line(content).split(",")))

    def position(self, *aliases: str) -> int:
        """Return the first zero-based index of a field, trying its aliases in order."""
        for name in aliases:
            if name in self.names:
                return self.names.index(name)
        raise UnknownFieldError(" or ".join(aliases), self.names)

    def positions(self, fields: FieldNames = REPORT_FIELDS) -> dict[str, int]:
        """Map each field to its index. Raises ``UnknownFieldError`` if a field is missing."""
        return {field: self.position(*aliases) for field, aliases in fields.items()}


def first_line(content: str) -> str:
    """Return the text before the first CR or LF."""
    return re.split("[\r\n]", content, maxsplit=1)[0]


def read_header(
    spark: SparkSession, folder: str, file_name: str = REPORT_HEADER_FILE
) -> Header:
    """Read a header file from a metadata directory."""
    path = f"{folder}/{file_name}"
    require_inputs(spark, path)
    return Header.parse(read_small_text(spark, path))


def header_from_table(
    header_files: DataFrame, file_name: str = REPORT_HEADER_FILE
) -> Header:
    """Look up and parse a header in a table with ``file_name`` and ``content`` columns."""
    row = header_files.where(F.col("file_name") == file_name).first()
    if row is None:
        raise FileNotFoundError(f"no header file named {file_name}")
    return Header.parse(row["content"])


def read_market_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the market file from a metadata directory as ``line_no`` and ``line`` columns."""
    return read_lines(spark, f"{folder}/{MARKET_FILE}").lines.drop("file_id")


def read_market_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read the market file as unnumbered ``line`` rows, preserving size stats for join planning."""
    return read_text(spark, f"{folder}/{MARKET_FILE}").toDF("line")
