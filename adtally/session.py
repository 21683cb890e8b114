"""SparkSession setup and configuration tuned for these jobs.

Results are the same with any session, but these settings are needed to split all skewed join keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import SparkSession

MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"
OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
# Spark's default open cost of 4 MB per file packs only a few small files into each task.
OPEN_COST_BYTES = 128 << 10

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even when that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state has no watermark to expire it, so it is kept on disk and off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "adtally",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create the SparkSession. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    for key, value in _get_file_split_settings(spark).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def steady_splits(job: Callable) -> Callable:
    """Decorate a job so that every scan uses the same file splits.

    The job must take a SparkSession as its first argument and materialize any line-numbered
    DataFrames before it returns. Many small files are packed into each task.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs):
        open_cost = spark.conf.get(OPEN_COST_SETTING, str(OPEN_COST_BYTES))
        with overridden(
            spark, {**_get_file_split_settings(spark), OPEN_COST_SETTING: open_cost}
        ):
            return job(spark, *args, **kwargs)

    return wrapper


def _get_file_split_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that pin file splits, which otherwise vary with the active executor count."""
    default_parallelism = str(spark.sparkContext.defaultParallelism)
    return {MIN_SPLITS_SETTING: spark.conf.get(MIN_SPLITS_SETTING, default_parallelism)}
