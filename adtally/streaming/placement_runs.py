"""Sessionize each placement's delivery into runs, merging runs when late data fills a gap.

Spark's session windows either finalize a run once the watermark passes or re-emit all runs in
every batch. Instead, runs are stored in a table partitioned by placement hash bucket and end month.
Each batch reads only its own buckets, prunes months too early to merge with its dates, and sorts
only its own placements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.values import format_month
from adtally.operators.joins import broadcast_if_small
from adtally.reports.restatements import has_fact_key
from adtally.storage.scratch import cached
from adtally.storage.stored_table import StoredTable
from adtally.streaming.runner import start_job

MAX_STEP_DAYS = 2

_NUM_BUCKETS = 16


def start_placement_runs(
    rows: DataFrame,
    folder: str,
    interval: str | None = None,
    max_step: int = MAX_STEP_DAYS,
) -> StreamingQuery:
    """Maintain runs in which consecutive delivery dates are at most ``max_step`` days apart."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = _open_runs_table(batch_df.sparkSession, folder)
        if table.has_applied(batch_id):
            return
        with cached(_build_single_day_runs(batch_df)) as new_runs:
            partitions = _find_candidate_partitions(table, new_runs, max_step)
            stored_runs = (
                table.read(partitions).drop("part") if partitions else new_runs.limit(0)
            )
            placements = broadcast_if_small(new_runs.select("placement_id").distinct())
            affected, unaffected = (
                stored_runs.join(placements, "placement_id", how)
                for how in ("semi", "anti")
            )
            merged = _merge_runs(new_runs.unionByName(affected), max_step).unionByName(
                unaffected
            )
            partition_key = F.concat_ws(
                "_", _placement_bucket(), format_month("end_date")
            )
            table.replace(
                merged.withColumn("part", partition_key), partitions, batch_id
            )

    active_rows = rows.where(has_fact_key()).where("impressions > 0")
    projected = active_rows.select("placement_id", "report_date", "impressions")
    return start_job(projected, folder, write_batch, interval)


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run with its active day count and total impressions."""
    runs = _open_runs_table(spark, folder).read()
    return runs.select(
        "placement_id",
        "start_date",
        "end_date",
        F.size("days").alias("active_days"),
        "impressions",
    )


def _build_single_day_runs(rows: DataFrame) -> DataFrame:
    grouped = rows.groupBy("placement_id", F.col("report_date").alias("start_date"))
    totals = grouped.agg(F.sum("impressions").alias("impressions"))
    return totals.withColumns(
        {"end_date": F.col("start_date"), "days": F.array("start_date")}
    )


def _open_runs_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/runs", partition_by=["part"])


def _placement_bucket() -> Column:
    return F.pmod(F.xxhash64("placement_id"), _NUM_BUCKETS).cast("string")


def _find_candidate_partitions(
    table: StoredTable, new_runs: DataFrame, max_step: int
) -> list[str]:
    """Return the partitions whose stored runs could merge with ``new_runs``."""
    if not table.exists:
        return []
    min_month = format_month(F.date_sub(F.min("start_date"), max_step))
    min_month_by_bucket = dict(
        new_runs.groupBy(_placement_bucket()).agg(min_month).collect()
    )

    def is_candidate(partition: str) -> bool:
        bucket, month = partition.split("_")
        return bucket in min_month_by_bucket and month >= min_month_by_bucket[bucket]

    return list(filter(is_candidate, table.partitions()))


def _merge_runs(runs: DataFrame, max_step: int) -> DataFrame:
    """Merge runs within ``max_step`` days of each other. A placement has at most two per day."""
    window = Window.partitionBy("placement_id").orderBy("start_date")
    max_prior_end = F.max("end_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("is_apart", F.datediff("start_date", max_prior_end) > max_step)
        .withColumn("run", F.count_if("is_apart").over(window))
        .groupBy("placement_id", "run")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.array_distinct(F.flatten(F.collect_list("days"))).alias("days"),
            F.sum("impressions").alias("impressions"),
        )
        .drop("run")
    )
