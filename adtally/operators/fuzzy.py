"""Fuzzy join two sets of strings on edit distance without a cross join.

If a string is split into d + 1 segments, d edits leave at least one segment unchanged and shift it
by at most d positions. An equi-join on segments therefore finds every pair within the distance (Li,
Deng, Wang and Feng, "Pass-Join: A Partition-based Method for Similarity Joins", 2011).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def edit_distance_join(
    probes_df: DataFrame, targets_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return each ``probe`` and ``target`` pair within ``max_distance``, with its ``distance``.

    Both inputs must have a single column. The distance is the Levenshtein distance in code points.
    """
    num_segments = max_distance + 1

    def explode_range(first: Column | int, last: Column | int) -> Column:
        return F.explode(F.sequence(F.lit(first), F.lit(last)))

    def get_segment_offset(segment_no: Column) -> Column:
        return F.floor(segment_no * F.col("target_length") / num_segments).cast("int")

    start = get_segment_offset(F.col("segment_no"))
    length = get_segment_offset(F.col("segment_no") + 1) - start
    target_segments_df = (
        targets_df.toDF("target")
        .distinct()
        .select(
            "target",
            F.length("target").alias("target_length"),
            explode_range(0, max_distance).alias("segment_no"),
        )
        .withColumn("segment", F.col("target").substr(start + 1, length))
    )
    # Edits before the unchanged segment account for its shift, and edits after it account for the
    # remaining length difference.
    is_feasible = (
        F.abs("shift") + F.abs(F.col("growth") - F.col("shift")) <= max_distance
    )
    probe_segments_df = (
        probes_df.toDF("probe")
        .distinct()
        .withColumn("growth", explode_range(-max_distance, max_distance))
        .withColumn("shift", explode_range(-max_distance, max_distance))
        .where(is_feasible)
        .withColumn("target_length", F.length("probe") - F.col("growth"))
        .withColumn("segment_no", explode_range(0, max_distance))
        .where(start + F.col("shift") >= 0)
        .withColumn(
            "segment", F.col("probe").substr(start + F.col("shift") + 1, length)
        )
    )
    return (
        probe_segments_df.join(
            target_segments_df, ["target_length", "segment_no", "segment"]
        )
        .select(
            "probe",
            "target",
            F.levenshtein("probe", "target", max_distance).alias("distance"),
        )
        .where("distance >= 0")
        .distinct()
    )
