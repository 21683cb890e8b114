"""Run vectorized functions in Spark tasks, slicing text batches to bound memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from adtally.llm.arrays import find_runs
from adtally.storage.shipping import ship_package

# Target bytes of text per slice. Texts are never split, so the last one may run over.
SLICE_BYTES = 2 << 20

_ROWS_PER_CHUNK = 64


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], result_type: DataType | str
) -> Callable[..., Column]:
    """Create an Arrow UDF whose first argument is a text column. ``func`` receives Arrow arrays."""
    ship_package(spark)

    def process_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            # Spark passes a single argument as a bare array rather than a tuple.
            columns = batch if isinstance(batch, tuple) else (batch,)
            for start, length in _iter_batch_slices(columns[0]):
                yield func(*(column.slice(start, length) for column in columns))

    return F.arrow_udf(process_slices, result_type)


def flat_map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to batches sliced by ``text`` size. Each call may return any number of rows."""
    ship_package(df.sparkSession)

    def process_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in _iter_batch_slices(batch["text"]):
                yield func(batch.slice(start, length))

    return df.mapInArrow(process_slices, schema)


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through a generator in order, passing lists as NumPy arrays."""
    ship_package(df.sparkSession)
    column_names = df.columns
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_CHUNK):
                columns = map(_values, batch.slice(start, _ROWS_PER_CHUNK).columns)
                yield from (dict(zip(column_names, values)) for values in zip(*columns))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = func(iter_records(batches))
        while chunk := list(islice(results, _ROWS_PER_CHUNK)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [text.decode(errors="replace") for text in raw]


def _values(column: pa.Array) -> list | np.ndarray:
    is_list = pa.types.is_list(column.type)
    return column.to_numpy(zero_copy_only=False) if is_list else column.to_pylist()


def _iter_batch_slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts, lengths = find_runs((np.cumsum(sizes) - sizes) // SLICE_BYTES)
    return zip(starts.tolist(), lengths.tolist())
