"""Deduplicate overlapping downloads, keeping only the latest download per account and day."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.measures import sum_columns
from adtally.functions.values import format_date, format_month
from adtally.ingest.downloads import extract_accounts, validate_downloads
from adtally.ingest.validation import is_valid_line
from adtally.operators.joins import broadcast_if_small
from adtally.operators.merging import latest_per_key, overwrite_keys
from adtally.schema import REPORT_FIELDS, FieldNames
from adtally.sources.lines import LineSet
from adtally.storage.scratch import cached
from adtally.storage.stored_table import StoredTable

_ACCOUNT_DAY_KEY = ("account", "report_date")
_DOWNLOAD_VERSION_KEY = ("downloaded_at", "file_id")


class LatestDownloadStore:
    """Typed rows partitioned by day, with a log of line counts per download and day.

    Merges are idempotent and order-independent. A merge does not rewrite day partitions for which
    it has no incoming lines.
    """

    def __init__(
        self, spark: SparkSession, folder: str, fields: FieldNames = REPORT_FIELDS
    ):
        self._rows = StoredTable(spark, f"{folder}/rows", partition_by=["day"])
        self._offers = StoredTable(spark, f"{folder}/offers", partition_by=["month"])
        self._fields = fields

    def merge(self, files: DataFrame, downloads: LineSet) -> None:
        """Merge the downloads listed in ``files`` by ``file_id`` and ``downloaded_at``."""
        selected = downloads.only(files.select(*_DOWNLOAD_VERSION_KEY))
        validated = validate_downloads(
            selected.matching(extract_accounts(selected.lines)), self._fields
        )
        valid_rows = validated.where(is_valid_line()).drop("line", "fault")
        with cached(valid_rows.withColumn("day", format_date("report_date"))) as rows:
            self._rows.merge(rows, _keep_latest_download_per_day)
            month = format_month("report_date").alias("month")
            line_counts = rows.groupBy(month, *_ACCOUNT_DAY_KEY, "file_id").agg(
                F.count("*").alias("lines")
            )
            self._offers.merge(
                line_counts,
                partial(overwrite_keys, keys=[*_ACCOUNT_DAY_KEY, "file_id"]),
            )

    def rows(self) -> DataFrame:
        """Return the rows from the latest download for each account and day."""
        return self._rows.read().drop("day")

    def summary(self) -> DataFrame:
        """Return the latest file, its totals, and kept/replaced line counts per account and day."""
        latest_totals = (
            self.rows()
            .groupBy(*_ACCOUNT_DAY_KEY, "file_id")
            .agg(
                F.count("*").alias("kept_lines"), *sum_columns("impressions", "clicks")
            )
        )
        received_counts = (
            self._offers.read().groupBy(*_ACCOUNT_DAY_KEY).agg(*sum_columns("lines"))
        )
        replaced_count = F.col("lines") - F.col("kept_lines")
        return (
            latest_totals.join(received_counts, list(_ACCOUNT_DAY_KEY))
            .withColumn("replaced_lines", replaced_count)
            .drop("lines")
        )


def _keep_latest_download_per_day(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keep all rows of the latest download per account and day. Replays replace their own rows."""
    flagged_incoming = incoming.withColumn("incoming", F.lit(True))
    combined = stored.withColumn("incoming", F.lit(False)).unionByName(flagged_incoming)
    version_key = [*_DOWNLOAD_VERSION_KEY, "incoming"]
    latest = latest_per_key(
        combined.select(*_ACCOUNT_DAY_KEY, *version_key).distinct(),
        _ACCOUNT_DAY_KEY,
        version_key,
    )
    latest_rows = combined.join(broadcast_if_small(latest), latest.columns, "left_semi")
    return latest_rows.select(*stored.columns)
