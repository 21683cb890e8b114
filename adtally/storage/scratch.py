"""Shared scratch storage for intermediate results that must survive executor loss.

On a cluster, ``spark.checkpoint.dir`` must point to a shared directory. Local sessions may leave it
unset and fall back to a temporary directory that is deleted when the application exits.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from adtally.session import overridden
from adtally.storage.folders import make_temporary_folder

_WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
}


def ensure_shared_scratch_folder(spark: SparkSession) -> str:
    """Return the shared scratch directory, making it the checkpoint directory if none is set."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not scratch_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_dir = make_temporary_folder(spark, tempfile.gettempdir(), "adtally")
    if not checkpoint_dir:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def make_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory in shared scratch space, deleted when the application exits."""
    return make_temporary_folder(spark, ensure_shared_scratch_folder(spark), label)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared scratch space, truncating its lineage."""
    ensure_shared_scratch_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_scratch(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared scratch space as Parquet and read it back.

    Use this in loops instead of ``checkpoint``, which propagates Spark's size estimate. Joins
    multiply estimates, and after a dozen iterations they reach millions of digits and stall the
    planner. Upstream shuffle files are not needed after the write, so they are cleaned up
    immediately. Skew join optimization is forced on, regardless of the session configuration.
    """
    spark = rows.sparkSession
    path = f"{make_scratch_folder(spark, label)}/rows"
    with overridden(spark, _WRITE_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block, keeping lineage to recompute lost partitions."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
