"""Audit downloads for truncated files, duplicate files and gaps in date coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.cells import cell_integer, split_cells, get_cell_text
from adtally.functions.evaluation import evaluate_once
from adtally.functions.measures import count_where, total
from adtally.functions.values import strict_date
from adtally.ingest.downloads import (
    PERIOD_LINE,
    extract_accounts,
    field_positions,
    is_body_line,
    resolve_layouts,
    get_preamble_cells,
)
from adtally.ingest.headers import HEADER_LINE
from adtally.ingest.validation import validate_lines, is_valid_line
from adtally.operators.joins import with_group_aggregates
from adtally.schema import REPORT_FIELDS, FieldNames
from adtally.sources.lines import LineSet

FOOTER_LABEL = "All rows:"

_FINGERPRINT_WORDS = 2


def reconcile_footers(
    downloads: LineSet, fields: FieldNames = REPORT_FIELDS
) -> DataFrame:
    """Reconcile the totals of each file's valid lines with its footer, in one pass over the lines.

    ``status`` is ``no_footer`` for a truncated file, otherwise ``match`` or ``mismatch``.
    """
    positions = field_positions(fields)
    files = downloads.files.join(resolve_layouts(downloads.lines, fields), "file_id")
    lines_with_layout = downloads.balanced().join_files(files)
    lines_after_header = lines_with_layout.where(F.col("line_no") > HEADER_LINE)
    is_valid_body = is_body_line() & is_valid_line()
    is_footer = get_cell_text(F.col("last_cells"), 0) == FOOTER_LABEL

    def get_footer_total(counter: str) -> Column:
        value = cell_integer(F.get("last_cells", positions[counter]), "bigint")
        return F.max(F.when(is_footer, value))

    status = (
        F.when(F.col("footers") == 0, "no_footer")
        .when(F.expr("footer_imps = body_imps AND footer_clks = body_clks"), "match")
        .otherwise("mismatch")
    )
    return (
        validate_lines(lines_after_header, positions, F.col("width"))
        .withColumn(
            "last_cells",
            evaluate_once(F.when(~is_body_line(), split_cells(F.col("line")))),
        )
        .groupBy("file_id")
        .agg(
            count_where(is_body_line()).alias("body_lines"),
            count_where(is_valid_body).alias("sound_lines"),
            total("impressions", where=is_valid_body).alias("body_imps"),
            total("clicks", where=is_valid_body).alias("body_clks"),
            get_footer_total("impressions").alias("footer_imps"),
            get_footer_total("clicks").alias("footer_clks"),
            count_where(is_footer).alias("footers"),
        )
        .withColumn("status", status)
        .drop("footers")
    )


def find_duplicate_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Group the given files by identical body lines, ignoring order but counting duplicates.

    Return each file with its group size, ``copies``, and the ID of the group's earliest download.
    """
    fingerprints = _compute_body_fingerprints(lines).join(
        files.select("file_id", "downloaded_at"), "file_id"
    )
    grouped_df = with_group_aggregates(
        fingerprints,
        ["body_lines", "fingerprint"],
        F.count("*").alias("copies"),
        F.min_by("file_id", F.struct("downloaded_at", "file_id")).alias(
            "original_file_id"
        ),
    )
    return grouped_df.select("file_id", "body_lines", "copies", "original_file_id")


def _compute_body_fingerprints(lines: DataFrame) -> DataFrame:
    """Compute a 128-bit fingerprint of each file's body from exact sums of independent line hashes.

    Sums ignore order, count duplicates and combine map-side, so no text is sorted or shuffled. The
    footer's hashes are subtracted afterwards, avoiding an extra pass to find each file's last line.
    """
    hash_cols = [f"word_{seed}" for seed in range(_FINGERPRINT_WORDS)]
    sums = (
        F.sum(F.col(name).cast("decimal(28,0)")) - F.max_by(name, "line_no")
        for name in hash_cols
    )
    return (
        lines.where(F.col("line_no") > HEADER_LINE)
        .withColumns({name: F.xxhash64(F.lit(name), "line") for name in hash_cols})
        .groupBy("file_id")
        .agg(
            (F.count("*") - 1).alias("body_lines"), F.array(*sums).alias("fingerprint")
        )
        .where("body_lines > 0")
    )


def find_coverage_gaps(lines: DataFrame) -> DataFrame:
    """Find the date ranges that no download covers between each account's first and last day."""
    first_day, last_day = (
        strict_date(get_cell_text(F.col("cells"), position)) for position in (1, 2)
    )
    periods = (
        get_preamble_cells(lines, PERIOD_LINE)
        .select("file_id", first_day.alias("first_day"), last_day.alias("last_day"))
        .where("first_day <= last_day")
        .join(extract_accounts(lines), "file_id")
        .join(lines.where(F.col("line_no") == HEADER_LINE + 1), "file_id", "left_semi")
    )
    # Keep one row per start date so that window size is bounded by the number of days, not files.
    longest_periods = periods.groupBy("account", "first_day").agg(
        F.max("last_day").alias("last_day")
    )
    account_window = Window.partitionBy("account").orderBy("first_day")
    preceding_window = account_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        longest_periods.withColumn(
            "covered_to", F.max("last_day").over(preceding_window)
        )
        .select(
            "account",
            F.date_add("covered_to", 1).alias("gap_start"),
            F.date_sub("first_day", 1).alias("gap_end"),
            (F.datediff("first_day", "covered_to") - 1).alias("gap_days"),
        )
        .where("gap_days > 0")
    )
