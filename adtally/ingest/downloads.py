"""Parse raw downloads: nine lines of preamble, a header row, the body lines and a totals footer."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.cells import split_cells, get_cell_text
from adtally.functions.evaluation import evaluate_once
from adtally.ingest.headers import HEADER_LINE, first_position, parse_header_rows
from adtally.ingest.validation import validate_lines
from adtally.schema import REPORT_FIELDS, FieldNames
from adtally.sources.lines import FileIdRule, LineSet, read_lines, whole_path

ACCOUNT_LINE = 4
PERIOD_LINE = 6

_REQUIRED_HEADER_KEYWORDS = ("clicks", "impressions", "campaign", "date")


def is_header_candidate() -> Column:
    """Match every line that could be a complete header row, with few false positives."""
    # Ignore case and parentheses, as field name normalization does.
    patterns = (
        "(?iu)" + "[()]*".join(keyword) for keyword in _REQUIRED_HEADER_KEYWORDS
    )
    return reduce(operator.and_, map(F.col("line").rlike, patterns))


def read_downloads(
    spark: SparkSession, *sources: str, file_id: FileIdRule = whole_path
) -> LineSet:
    """Read downloads for ``validate_downloads``, capturing header rows while counting lines."""
    return read_lines(spark, *sources, file_id=file_id, note=is_header_candidate())


def is_body_line() -> Column:
    """Check whether a line is between the header and footer. Requires its file's ``line_count``."""
    return (F.col("line_no") > HEADER_LINE) & (F.col("line_no") < F.col("line_count"))


def get_body_lines(downloads: LineSet) -> DataFrame:
    """Return the lines between the header and footer, each with its file's ``line_count``."""
    return downloads.join_files(downloads.files).where(is_body_line())


def resolve_layouts(
    lines: DataFrame,
    fields: FieldNames = REPORT_FIELDS,
    optional: FieldNames | None = None,
) -> DataFrame:
    """Resolve the field ``positions`` and column count, ``width``, of each header row.

    ``positions`` follows the order of ``fields``, then ``optional``, with null for a missing
    field. ``width`` is null unless the header row is well-formed and contains all of ``fields``.
    """

    def find_position(aliases: Sequence[str]) -> Column:
        return F.coalesce(
            *(F.nullif(first_position("names", name), F.lit(-1)) for name in aliases)
        )

    required_positions = F.slice("positions", 1, len(fields))
    is_complete = F.forall(required_positions, lambda position: position.isNotNull())
    return (
        parse_header_rows(lines)
        .withColumn(
            "positions",
            F.array(*map(find_position, {**fields, **(optional or {})}.values())),
        )
        .select(
            "file_id", "positions", F.when(is_complete, F.size("names")).alias("width")
        )
    )


def field_positions(fields: FieldNames = REPORT_FIELDS) -> dict[str, Column]:
    """Map each field to its entry in the ``positions`` array from ``resolve_layouts``."""
    return {field: F.get("positions", index) for index, field in enumerate(fields)}


def validate_downloads(
    downloads: LineSet,
    fields: FieldNames = REPORT_FIELDS,
    optional: FieldNames | None = None,
) -> DataFrame:
    """Parse body lines into typed columns using each file's header, setting ``fault`` if invalid.

    ``optional`` fields are read as strings, and are null in a file that lacks them.
    """
    files = downloads.files.join(
        resolve_layouts(downloads.noted, fields, optional), "file_id", "left"
    )
    body_lines = downloads.balanced().join_files(files).where(is_body_line())
    validated_df = validate_lines(
        body_lines, field_positions({**fields, **(optional or {})}), F.col("width")
    )
    return validated_df.drop("positions", "width", "line_count")


def get_preamble_cells(lines: DataFrame, line_no: int) -> DataFrame:
    """Return the given preamble line of each file, as ``file_id`` and ``cells``."""
    preamble = lines.where(F.col("line_no") == line_no)
    return preamble.select(
        "file_id", evaluate_once(split_cells(F.col("line"))).alias("cells")
    )


def extract_accounts(lines: DataFrame) -> DataFrame:
    """Extract the ``account`` from each file's preamble, dropping files without one."""
    account = get_cell_text(F.col("cells"), 1).alias("account")
    return get_preamble_cells(lines, ACCOUNT_LINE).select("file_id", account).dropna()


def filter_downloads(
    downloads: LineSet, aliases: Sequence[str], value: str
) -> DataFrame:
    """Return body lines where a column equals ``value``, using the first alias each file has."""
    # However a cell is quoted, its line contains every quote-free substring of the value. This
    # prefilter is far cheaper than splitting, and is pushed down to the scan.
    substring = max(value.split('"'), key=len)
    cell = get_cell_text(F.col("cells"), F.get("positions", 0))
    files = downloads.files.join(
        resolve_layouts(downloads.lines, {"wanted": aliases}), "file_id"
    )
    return (
        downloads.join_files(files)
        .where(is_body_line() & F.col("line").contains(substring))
        .withColumn("cells", evaluate_once(split_cells(F.col("line"))))
        .where(cell == value)
        .select(*downloads.lines.columns)
    )
