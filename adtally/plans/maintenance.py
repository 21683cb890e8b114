"""Replay warehouse history through the incremental jobs that maintain stored tables.

Each plan builds its table in scratch space from the data that arrived before a cutoff, applies the
remaining data as an incremental update, and returns the final state of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.values import timestamp_ntz_literal
from adtally.jobs.current_facts import CurrentFactStore
from adtally.jobs.redownloads import LatestDownloadStore
from adtally.jobs.resumable_load import ResumableLoad
from adtally.jobs.stored_snapshot import SnapshotStore
from adtally.plans import sql_parts as sql
from adtally.plans.inputs import ad_rows, downloads, read_footprint
from adtally.sources.tables import Warehouse, read_table
from adtally.storage.scratch import make_scratch_folder


def resume_report_load(
    spark: SparkSession, warehouse: Warehouse, cutoff: str = "2015-01-01"
) -> DataFrame:
    """Load downloads in three runs: the second is interrupted and resumed, the third is a no-op."""
    files_df = read_table(spark, warehouse, "report_files")
    lines = downloads(spark, warehouse)
    initial_df, _ = _split_at_cutoff(files_df, "downloaded_at", cutoff)
    folder = make_scratch_folder(spark, "resumable-load")
    ResumableLoad(spark, folder).run(initial_df, lines)

    interrupted_load = ResumableLoad(spark, folder)
    interrupted_load.write_rows(interrupted_load.pending(files_df), lines)
    ResumableLoad(spark, folder).run(files_df, lines)

    load = ResumableLoad(spark, folder)
    load.run(files_df, lines)
    return load.summary()


RESUME_REPORT_LOAD_SQL = f"""
SELECT file_id, if(downloaded_at < '2015-01-01', 1, 2) AS load_run,
    count(line_no) - count(fault) AS loaded_lines, count(fault) AS rejected_lines,
    {sql.sum_or_zero("impressions", "fault IS NULL")} AS impressions
FROM report_files LEFT JOIN {sql.LINES_WITH_VALIDATION} USING (file_id) GROUP BY ALL
"""


def replace_redownloaded_days(
    spark: SparkSession, warehouse: Warehouse, cutoff: str = "2015-01-01"
) -> DataFrame:
    """Merge overlapping downloads, keeping only the latest download for each account and day."""
    store = LatestDownloadStore(spark, make_scratch_folder(spark, "newest-days"))
    for files_df in _split_at_cutoff(
        read_table(spark, warehouse, "report_files"), "downloaded_at", cutoff
    ):
        store.merge(files_df, downloads(spark, warehouse))
    return store.summary()


REPLACE_REDOWNLOADED_DAYS_SQL = f"""
SELECT account, report_date, file_id, count(*) AS kept_lines,
    {sql.sum_or_zero("impressions")} AS impressions, {sql.sum_or_zero("clicks")} AS clicks,
    (sum(count(*)) OVER (PARTITION BY account, report_date) - count(*))::BIGINT AS replaced_lines
FROM {sql.VALID_LINES} JOIN {sql.ACCOUNTS} USING (file_id) JOIN report_files USING (file_id)
GROUP BY account, report_date, file_id, downloaded_at
QUALIFY row_number() OVER (
    PARTITION BY account, report_date ORDER BY downloaded_at DESC, file_id DESC) = 1
"""


def upsert_restated_rows(
    spark: SparkSession, warehouse: Warehouse, cutoff: str = "2015-01-01"
) -> DataFrame:
    """Upsert late-arriving, duplicate and restated rows into a table of current facts."""
    store = CurrentFactStore(spark, make_scratch_folder(spark, "current-facts"))
    for rows in _split_at_cutoff(ad_rows(spark, warehouse), "loaded_at", cutoff):
        store.merge(rows)
    return store.facts()


UPSERT_RESTATED_ROWS_SQL = f"""
SELECT * FROM ad_rows WHERE {sql.HAS_FACT_KEY} QUALIFY {sql.IS_CURRENT}
"""


def refresh_stored_snapshot(
    spark: SparkSession, warehouse: Warehouse, cutoff: str = "2015-02-01"
) -> DataFrame:
    """Incrementally refresh a stored snapshot; ``refreshed`` flags the rewritten months."""
    store = SnapshotStore(spark, make_scratch_folder(spark, "stored-snapshot"))
    initial_df, incremental_df = _split_at_cutoff(
        ad_rows(spark, warehouse), "loaded_at", cutoff
    )
    store.add_rows(initial_df, read_footprint(spark, warehouse), batch=1)
    store.add_rows(incremental_df, read_footprint(spark, warehouse), batch=2)
    rewritten_months = store.months_written_by(2)
    is_rewritten = F.col("month").isin(sorted(rewritten_months - {None}))
    return store.cells().withColumn(
        "refreshed",
        F.when(F.isnull("month"), None in rewritten_months).otherwise(is_rewritten),
    )


REFRESH_STORED_SNAPSHOT_SQL = f"""
SELECT month, campaign, publisher, buy_model, {sql.MEASURES},
    max(max(loaded_at)) OVER (PARTITION BY month) >= '2015-02-01' AS refreshed
FROM {sql.with_month_and_footprint_flag()} GROUP BY month, campaign, publisher, buy_model
"""


def _split_at_cutoff(
    rows: DataFrame, column: str, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col(column) < timestamp_ntz_literal(cutoff)
    return rows.where(is_before_cutoff), rows.where(~is_before_cutoff)
