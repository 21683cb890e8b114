"""Test that streaming jobs prune state partitions when processing a small micro-batch."""

import pytest

from adtally.storage.stored_table import StoredTable
from adtally.streaming.closed_days import start_closed_days
from adtally.streaming.placement_runs import start_placement_runs
from adtally.streaming.restated_totals import start_restated_totals
from adtally.streaming.runner import read_ad_row_stream
from tests.support.builders import ad_rows

JOBS = {
    "seen_rows": start_closed_days,
    "versions": start_restated_totals,
    "runs": start_placement_runs,
}


@pytest.mark.parametrize("state", JOBS)
def test_late_row_reads_only_one_state_file(spark, tmp_path, monkeypatch, state):
    def run_batch(*row_overrides):
        batch_df = ad_rows(
            spark, *({"impressions": 1, **overrides} for overrides in row_overrides)
        )
        batch_df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        stream_df = read_ad_row_stream(spark, f"{tmp_path}/landing")
        JOBS[state](stream_df, f"{tmp_path}/job").awaitTermination()

    def spy_read(table, partitions=None):
        df = original_read(table, partitions)
        state_files_read.extend(
            file for file in df.inputFiles() if f"/{state}/" in file
        )
        return df

    run_batch(
        *({"report_date": f"2015-01-{n:02d}", "placement_id": n} for n in range(1, 21))
    )
    assert len(StoredTable(spark, f"{tmp_path}/job/{state}").partitions()) > 8
    state_files_read = []
    original_read = StoredTable.read
    monkeypatch.setattr(StoredTable, "read", spy_read)
    run_batch({"row_id": 99, "report_date": "2015-01-02", "loaded_at": "2015-02-10"})
    assert len(state_files_read) == 1
