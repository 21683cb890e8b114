"""Write heavily partitioned text output to a file system mounted on every node.

Without its native library, Hadoop spawns a ``chmod`` process for each directory, file and checksum,
and the driver then commits the directories sequentially. For small files, this overhead dominates
the write. Instead, tasks write their files directly and a single rename commits the output.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.storage.folders import make_temporary_folder, require_outputs_absent
from adtally.storage.shipping import ship_package

_GZIP_FORMAT = 16 + zlib.MAX_WBITS


def write_partitioned_text(
    df: DataFrame, folder: Path, gzip: bool, line_sep: str
) -> None:
    """Write each ``line`` under ``file=<file>``, matching Spark's ``partitionBy`` layout.

    Rows with the same ``file`` must be contiguous within each Spark partition. The output directory
    must not exist and is committed atomically.
    """
    spark = df.sparkSession
    require_outputs_absent(spark, f"file:{folder}")
    ship_package(spark)
    temp_dir = make_temporary_folder(
        spark, f"file:{folder.parent}", ".draft"
    ).removeprefix("file:")
    # Cast to binary so that invalid UTF-8 passes through unchanged.
    line_bytes = F.concat(F.coalesce("line", F.lit("")), F.lit(line_sep)).cast("binary")
    write_parts = partial(_write_part_files, folder=Path(temp_dir), gzip=gzip)
    df.select("file", line_bytes.alias("text")).mapInArrow(
        write_parts, "nothing boolean"
    ).collect()
    Path(temp_dir, "_SUCCESS").touch()
    Path(temp_dir).rename(folder)


def _write_part_files(
    batches: Iterator[pa.RecordBatch], folder: Path, gzip: bool
) -> Iterator:
    """Write part files named by partition ID, so a task retry overwrites the previous attempt."""
    part_name = f"part-{TaskContext.get().partitionId():05d}.txt{'.gz' if gzip else ''}"
    for file, file_chunks in groupby(_iter_file_chunks(batches), key=itemgetter(0)):
        temp_path = folder / f"file={file}" / f".draft-{uuid4().hex}"
        temp_path.parent.mkdir(exist_ok=True)
        chunks = map(itemgetter(1), file_chunks)
        with temp_path.open("wb") as stream:
            stream.writelines(_gzip_chunks(chunks) if gzip else chunks)
        temp_path.replace(temp_path.with_name(part_name))
    yield from ()


def _iter_file_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield ``(file, content)`` for each run of rows with the same ``file`` in a batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file"])
        run_ends = runs.run_ends.to_pylist()
        lines = batch["text"].to_numpy(zero_copy_only=False)
        for file, start, end in zip(runs.values.to_pylist(), [0, *run_ends], run_ends):
            yield file, b"".join(lines[start:end])


def _gzip_chunks(chunks: Iterator[bytes]) -> Iterator[bytes]:
    compressor = zlib.compressobj(wbits=_GZIP_FORMAT)
    yield from map(compressor.compress, chunks)
    yield compressor.flush()
