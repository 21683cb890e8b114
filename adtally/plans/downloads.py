"""Data quality checks for raw downloads: headers, lines, footers and date coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.ingest.download_audit import (
    find_coverage_gaps,
    find_duplicate_files,
    reconcile_footers,
)
from adtally.ingest.downloads import filter_downloads
from adtally.ingest.headers import build_header_catalog, compare_headers
from adtally.jobs.load import quarantine_downloads
from adtally.jobs.prepare import prepare_headers
from adtally.plans import sql_parts as sql
from adtally.plans.inputs import resolve_output_folder, downloads, load_header
from adtally.schema import REPORT_FIELDS
from adtally.sources.tables import Warehouse, read_table

_FILLED_TITLES = f"""(
    SELECT file_id, [t FOR t IN titles IF t IS NOT NULL] AS titles,
        [n FOR n IN names IF n IS NOT NULL] AS names
    FROM {sql.HEADER_ROWS})"""


def clean_report_headers(
    spark: SparkSession, warehouse: Warehouse, folder: str | None = None
) -> DataFrame:
    """Write a header file of sanitized column names for each download, and return the names."""
    return prepare_headers(
        downloads(spark, warehouse), resolve_output_folder(spark, folder)
    )


CLEAN_REPORT_HEADERS_SQL = f"""
SELECT file_id, len(names)::INT AS field_count,
    if(len(names) = 0, '', array_to_string(names, ',')) AS fields
FROM {_FILLED_TITLES}
"""


def header_catalog(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """List each download's columns with their raw title, sanitized name and position."""
    return build_header_catalog(downloads(spark, warehouse).lines)


HEADER_CATALOG_SQL = f"""
SELECT *, min(field_index) OVER (PARTITION BY file_id, field_name) AS first_index
FROM (SELECT file_id, unnest(range(len(titles)))::INT AS field_index, unnest(titles) AS title,
          unnest(names) AS field_name
      FROM {_FILLED_TITLES})
"""


def header_drift(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Detect schema drift in each download: missing, moved and extra fields."""
    return compare_headers(
        downloads(spark, warehouse).lines, load_header(spark, warehouse)
    )


HEADER_DRIFT_SQL = f"""
SELECT DISTINCT file_id, field_name,
    coalesce(list_position(expected, field_name) - 1, -1) AS expected_index,
    coalesce(list_position(names, field_name) - 1, -1) AS file_index,
    CASE WHEN file_index = -1 THEN 'missing' WHEN expected_index = -1 THEN 'extra'
        WHEN file_index = expected_index THEN 'same' ELSE 'moved' END AS status
FROM (SELECT *, unnest(names || expected) AS field_name
      FROM (SELECT *, {sql.header_names()} AS expected FROM {_FILLED_TITLES})
      WHERE names IS NOT NULL)
"""


def filter_by_publisher(
    spark: SparkSession, warehouse: Warehouse, publisher: str = "Quorvale Network, Inc."
) -> DataFrame:
    """Filter all downloads to one publisher, regardless of that column's title or position."""
    return filter_downloads(
        downloads(spark, warehouse), REPORT_FIELDS["publisher"], publisher
    )


FILTER_BY_PUBLISHER_SQL = f"""
SELECT file_id, line_no, line FROM {sql.BODY_CELLS}
WHERE {sql.PUBLISHER_CELL} = 'Quorvale Network, Inc.'
"""


def quarantine_report_lines(
    spark: SparkSession, warehouse: Warehouse, folder: str | None = None
) -> DataFrame:
    """Write every line that cannot be loaded to a quarantine table, with the reason."""
    return quarantine_downloads(
        downloads(spark, warehouse), resolve_output_folder(spark, folder)
    )


QUARANTINE_REPORT_LINES_SQL = f"""
SELECT file_id, line_no, fault, line FROM {sql.LINES_WITH_VALIDATION} WHERE fault IS NOT NULL
"""


def footer_reconciliation(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Reconcile valid lines against footer totals to detect truncated or incorrect downloads."""
    return reconcile_footers(downloads(spark, warehouse))


_FOOTER_IMPS, _FOOTER_CLKS = (
    sql.try_parse_integer(f"replace({sql.field('cells', name)}, ',', '')", "BIGINT")
    for name in (
        "impressions",
        "clicks",
    )
)
FOOTER_RECONCILIATION_SQL = f"""
WITH last_lines AS (
    SELECT file_id, arg_max(line, line_no) AS line FROM report_lines
    GROUP BY file_id HAVING count(*) >= 11),
footers AS (
    SELECT file_id, true AS has_footer, {_FOOTER_IMPS} AS footer_imps, {_FOOTER_CLKS} AS footer_clks
    FROM (SELECT file_id, {sql.cells("line")} AS cells FROM last_lines)
    JOIN {sql.HEADER_ROWS} USING (file_id) WHERE cells[1] = 'All rows:'),
bodies AS (
    SELECT file_id, count(line_no) AS body_lines,
        count(line_no) FILTER (fault IS NULL) AS sound_lines,
        {sql.sum_or_zero("impressions", "fault IS NULL")} AS body_imps,
        {sql.sum_or_zero("clicks", "fault IS NULL")} AS body_clks
    FROM last_lines LEFT JOIN {sql.LINES_WITH_VALIDATION} USING (file_id) GROUP BY file_id)
SELECT bodies.*, footer_imps, footer_clks,
    CASE WHEN has_footer IS NULL THEN 'no_footer'
        WHEN footer_imps = body_imps AND footer_clks = body_clks THEN 'match'
        ELSE 'mismatch' END AS status
FROM bodies LEFT JOIN footers USING (file_id)
"""


def duplicate_downloads(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Identify duplicate downloads by content, ignoring file name and row order."""
    return find_duplicate_files(
        read_table(spark, warehouse, "report_files"), downloads(spark, warehouse).lines
    )


DUPLICATE_DOWNLOADS_SQL = f"""
SELECT file_id, len(body) AS body_lines, count(*) OVER (PARTITION BY body) AS copies,
    first(file_id) OVER (PARTITION BY body ORDER BY downloaded_at, file_id) AS original_file_id
FROM (SELECT file_id, list(line ORDER BY line) AS body FROM {sql.BODY_LINES} GROUP BY file_id)
JOIN report_files USING (file_id)
"""


def download_coverage_gaps(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Find gaps in each account's date coverage, based on the periods in the file preambles."""
    return find_coverage_gaps(downloads(spark, warehouse).lines)


DOWNLOAD_COVERAGE_GAPS_SQL = f"""
WITH periods AS (
    SELECT account, {sql.try_parse_date("cells[2]")} AS first_day,
        {sql.try_parse_date("cells[3]")} AS last_day
    FROM (SELECT file_id, {sql.cells("line")} AS cells FROM report_lines WHERE line_no = 6)
    JOIN {sql.ACCOUNTS} USING (file_id)
    WHERE file_id IN (SELECT file_id FROM report_lines GROUP BY file_id HAVING count(*) >= 11)),
covered AS (
    SELECT DISTINCT account, first_day + unnest(range(last_day - first_day + 1))::INT AS day
    FROM periods)
SELECT account, day + 1 AS gap_start,
    lead(day) OVER (PARTITION BY account ORDER BY day) - 1 AS gap_end,
    (gap_end - gap_start + 1)::INT AS gap_days
FROM covered QUALIFY gap_days > 0
"""
