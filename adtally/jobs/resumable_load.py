"""Incrementally load new downloads, resuming safely after an interruption at any point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.values import timestamp_ntz_literal
from adtally.ingest.downloads import validate_downloads, is_header_candidate
from adtally.jobs.load import LineStore
from adtally.schema import REPORT_FIELDS, FieldNames
from adtally.session import steady_splits
from adtally.sources.lines import (
    LineSet,
    file_modification_time,
    read_file_modification_times,
    number_lines,
    read_text,
    with_file_split,
)
from adtally.storage.scratch import checkpoint
from adtally.storage.stored_table import StoredTable


class ResumableLoad:
    """An incremental load backed by a ``LineStore`` and a log of processed files.

    A run first writes its rows and then commits its files to the log, both under the batch ID that
    follows the last committed one. If it is interrupted between these steps, the next run reuses
    that batch ID and overwrites the uncommitted rows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, fields: FieldNames = REPORT_FIELDS
    ):
        self.store = LineStore(spark, f"{folder}/lines")
        self._finished = StoredTable(spark, f"{folder}/finished_files")
        self._fields = fields

    def run(self, files: DataFrame, downloads: LineSet) -> None:
        """Load the unprocessed files listed in ``files``. Existing data is unchanged if none."""
        pending_files = self.pending(files)
        if not (self._finished.exists and pending_files.isEmpty()):
            self.write_rows(pending_files, downloads)
            self.record(pending_files)

    def pending(self, files: DataFrame) -> DataFrame:
        """Return the IDs of unprocessed ``files``, checkpointed so that the result stays fixed."""
        file_ids = files.select("file_id")
        if self._finished.exists:
            file_ids = file_ids.join(self._finished.read(), "file_id", "left_anti")
        return checkpoint(file_ids)

    def write_rows(self, pending_files: DataFrame, downloads: LineSet) -> None:
        """Validate and write the lines of the pending files (step 1 of a run)."""
        validated = validate_downloads(downloads.only(pending_files), self._fields)
        self.store.append(validated, self._next_run())

    def record(self, pending_files: DataFrame) -> None:
        """Mark the pending files as processed under the current batch ID (step 2 of a run)."""
        load_run = self._next_run()
        self._finished.append(
            pending_files.withColumn("load_run", F.lit(load_run)), load_run
        )

    def summary(self) -> DataFrame:
        """Return each processed file's run, with loaded and rejected line counts from the store."""
        return (
            self._finished.read()
            .join(self.store.per_file(), "file_id", "left")
            .fillna(0)
        )

    def _next_run(self) -> int:
        return (self._finished.last_batch or 0) + 1


@steady_splits
def load_new_files(
    spark: SparkSession, download_folder: str, job: ResumableLoad
) -> None:
    """Run the job on a folder of text files, skipping files older than the oldest pending one."""
    files = checkpoint(read_file_modification_times(spark, download_folder))
    (cutoff,) = (
        files.join(job.pending(files), "file_id").agg(F.min("downloaded_at")).first()
    )
    is_recent = (
        file_modification_time() >= timestamp_ntz_literal(cutoff.isoformat())
        if cutoff
        else F.lit(False)
    )
    recent_lines = with_file_split(read_text(spark, download_folder).where(is_recent))
    job.run(files, number_lines(recent_lines, note=is_header_candidate()))
