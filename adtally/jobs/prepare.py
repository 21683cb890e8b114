"""Prepare data files, a sample and header files from downloads for the snapshot report job."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.ingest.downloads import get_body_lines
from adtally.ingest.headers import HEADER_LINE, clean_headers
from adtally.operators.sampling import SAMPLE_SIZE, is_sampled
from adtally.session import steady_splits
from adtally.sources.lines import FileIdRule, LineSet, read_lines, whole_path
from adtally.sources.sinks import read_text_per_file, write_text_per_file
from adtally.storage.folders import (
    find_missing_inputs,
    require_inputs,
    require_outputs_absent,
)
from adtally.storage.scratch import checkpoint, materialize_to_scratch

DEFAULT_OUTPUT = "prepared_reports"
SAMPLE_SUFFIX = "_sample"

logger = logging.getLogger(__name__)


@steady_splits
def prepare_downloads(
    spark: SparkSession,
    downloads: str | Sequence[str],
    output: str = DEFAULT_OUTPUT,
    sample_output: str | None = None,
    sample_size: int = SAMPLE_SIZE,
    seed: int = 0,
    file_id: FileIdRule = whole_path,
) -> DataFrame:
    """Write each download's body lines as gzip text, and append a sample to a text folder.

    ``output`` must not exist, while ``sample_output`` retains samples from previous runs. Missing
    inputs are logged and skipped; if all are missing, nothing is written and ``FileNotFoundError``
    is raised. Returns ``file_id``, ``body_no``, ``line`` and ``sampled``, read from the output.
    """
    sources = [downloads] if isinstance(downloads, str) else list(downloads)
    missing = find_missing_inputs(spark, *sources)
    if missing == sources:
        require_inputs(spark, *sources)
    for source in missing:
        logger.error("download not found, nothing is written for it: %s", source)
    require_outputs_absent(spark, output)

    line_set = read_lines(
        spark, *(source for source in sources if source not in missing), file_id=file_id
    )
    write_text_per_file(get_body_lines(line_set), output, compression="gzip")

    output_lines = read_text_per_file(line_set.files, output).withColumnRenamed(
        "line_no", "body_no"
    )
    prepared = materialize_to_scratch(output_lines, "prepared")
    in_sample = is_sampled(
        F.col("file_id"), F.col("body_no"), F.col("line_count"), sample_size, seed
    )
    sample = prepared.where(in_sample).select("line").hint("rebalance")
    sample.write.mode("append").text(
        sample_output or output.rstrip("/") + SAMPLE_SUFFIX
    )
    return prepared.select("file_id", "body_no", "line", in_sample.alias("sampled"))


def prepare_headers(
    downloads: LineSet, output: str | None = None, header_line: int = HEADER_LINE
) -> DataFrame:
    """Return each download's cleaned field names, and write its header file if ``output`` is set.

    A header file is one comma-separated line ending in a carriage return. None is written for a
    download with a malformed header row. For header-only files, set ``header_line`` to 1.
    """
    headers = clean_headers(downloads.lines, header_line)
    if output is None:
        return headers
    require_outputs_absent(headers.sparkSession, output)
    headers = checkpoint(headers)
    lines = headers.dropna().selectExpr(
        "file_id", "fields AS line", "1 AS line_no", "1 AS line_count"
    )
    write_text_per_file(lines, output, lineSep="\r")
    return headers
