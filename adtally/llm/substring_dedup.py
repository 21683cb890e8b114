"""Deduplicate passages across a corpus using super-k-mer partitioning.

A window's *minimiser* is the smallest hash among its word n-grams and determines its bucket, so
identical windows land in the same bucket. Adjacent windows usually share a minimiser and are
shuffled as a single string, a *super-k-mer*, which costs about 3 words per window instead of 20
(Li et al., "Memory efficient minimum substring partitioning", 2013).

Two measures limit skew from frequent text. Each task deduplicates its own slice before the
shuffle. In addition, a first pass counts the windows per bucket, so that windows in skewed buckets
can be partitioned by their full hash instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from adtally.llm.arrays import lengths_to_offsets, combine_hashes, find_runs
from adtally.llm.rows import DOC_KEY, doc_key, join_doc_results, unwrap_rows
from adtally.llm.spans import cut_spans
from adtally.llm.tasks import flat_map_text_batches
from adtally.llm.words import (
    CASE_SENSITIVE_TOKENIZER,
    TokenizedTexts,
    concat_text_bytes,
    rolling_hashes,
    rolling_min,
)
from adtally.operators.balancing import get_write_partition_count
from adtally.storage.scratch import materialize_to_scratch

# Target number of corpus bytes per bucket.
BUCKET_BYTES = 2 << 20

_MINIMISER_WORDS = 4
_BUCKETS_PER_TASK = 4
# A bucket is skewed when its load exceeds this multiple of the mean.
_SKEW_FACTOR = 2
# Maximum number of skewed bucket IDs sent to tasks, largest first. The rest are not rebalanced.
_MAX_SKEWED_BUCKETS = 1 << 20
# Deduplicate a bucket's buffered strings each time it receives this multiple of its target size.
_COMPACTION_FACTOR = 5

# A segment is a run of consecutive windows in one document. Its text is dropped once it is known
# to be a repeat.
_HEADER_COLUMNS = [*DOC_KEY, "start", "windows"]
_REPEATS_SCHEMA = ", ".join(f"{name} bigint" for name in _HEADER_COLUMNS)
_PAYLOAD_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "heads": pa.binary(), "strings": pa.binary()}
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove from ``text`` every word covered by a window that also occurs at an earlier position.

    Words are runs of non-whitespace characters and are compared exactly. Positions are ordered by
    document, then by offset. Windows are matched against the input, not the text left after
    removal. Adds ``n_words``, ``n_removed`` and ``removed_spans`` (zero-based word offsets).

    All rows are returned. Null texts and texts shorter than a window are unchanged. Duplicate rows
    count as the same document, not as repeats of each other. A null ``doc_id`` sorts last.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select(*doc_key(), "text")
    router = _plan_buckets(texts, window, bucket_bytes)

    def find_bucket_repeats(
        payloads: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _find_repeats(payloads, window, _COMPACTION_FACTOR * bucket_bytes)

    repeats = (
        flat_map_text_batches(
            texts,
            partial(_build_bucket_payloads, router),
            "bucket int, heads binary, strings binary",
        )
        .repartitionById(get_write_partition_count(docs.sparkSession), "bucket")
        .groupBy("bucket")
        .applyInArrow(find_bucket_repeats, _REPEATS_SCHEMA)
    )
    span = F.struct(
        "start", (F.col("start") + F.col("windows") + (window - 1)).alias("end")
    )
    spans = repeats.groupBy(*DOC_KEY).agg(F.collect_set(span).alias("spans"))
    cut_result = cut_spans(
        docs.sparkSession, F.col("row.text"), F.col("spans"), CASE_SENSITIVE_TOKENIZER
    )
    return unwrap_rows(
        join_doc_results(docs, materialize_to_scratch(spans, "repeats")).withColumn(
            "cut", cut_result
        ),
        "cut.text",
        "cut.n_words",
        n_removed=F.col("cut.n_cut"),
        removed_spans=F.col("cut.spans"),
    )


@dataclass(frozen=True)
class _WindowPartitioner:
    """Assigns each window to a bucket based only on its words."""

    window: int
    buckets: int
    crowded: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def by_minimiser(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        ngram_size = min(_MINIMISER_WORDS, self.window)
        minimisers = rolling_min(
            rolling_hashes(words.hashes, ngram_size), self.window - ngram_size + 1
        )
        return self.by_hash(minimisers[starts])

    def by_hash(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.buckets)).astype(np.int64)

    def route(self, windows: _ClassifiedWindows) -> np.ndarray:
        buckets = self.by_minimiser(windows.words, windows.starts)
        is_skewed = np.isin(buckets, self.crowded)
        buckets[is_skewed] = self.by_hash(windows.hashes[is_skewed])
        return buckets


class _ClassifiedWindows:
    """The windows in a batch of segments, classified as first occurrences, repeats or neither.

    A window is neither if it comes from a duplicate row and has its first occurrence's position.
    """

    def __init__(self, segments: pa.RecordBatch, length: int):
        segments = segments.sort_by(
            [(name, "ascending") for name in (*DOC_KEY, "start")]
        )
        self._length = length
        self._keys = [segments[name].to_numpy() for name in DOC_KEY]
        self.words = TokenizedTexts(segments["text"])
        self._stretch, self.starts = self.words.windows(length)
        self._shift = segments["start"].to_numpy() - self.words.bounds[:-1]
        self.hashes = rolling_hashes(self.words.hashes, length)[self.starts]
        first_indices = self.words.first_copies(self.starts, self.hashes, length)
        is_first = first_indices == np.arange(len(first_indices))
        self.firsts = np.flatnonzero(is_first)
        duplicates = np.flatnonzero(~is_first)
        self.repeats = duplicates[
            np.any(
                self._places(duplicates) != self._places(first_indices[duplicates]),
                axis=0,
            )
        ]

    def repeated_stretches(self) -> pa.RecordBatch:
        run_starts, run_lengths = self._stretches_of(self.repeats)
        return pa.record_batch(
            [*self._places(run_starts), run_lengths], _HEADER_COLUMNS
        )

    def first_stretches(self, *labels: np.ndarray) -> tuple[np.ndarray, pa.RecordBatch]:
        """Return the start indices and rows of first-occurrence segments, split by label."""
        run_starts, run_lengths = self._stretches_of(self.firsts, *labels)
        first_words = self.starts[run_starts]
        data = self.words.data
        byte_starts = self.words.starts[first_words].tolist()
        byte_ends = self.words.ends[
            first_words + run_lengths + self._length - 2
        ].tolist()
        strings = pa.array(
            [data[start:end] for start, end in zip(byte_starts, byte_ends)],
            pa.large_binary(),
        )
        return run_starts, pa.record_batch(
            [*self._places(run_starts), run_lengths, strings],
            [*_HEADER_COLUMNS, "text"],
        )

    def _stretches_of(self, indices: np.ndarray, *labels: np.ndarray):
        keys = (key[indices] for key in (self._stretch, *labels))
        run_starts, run_lengths = find_runs(indices - np.arange(len(indices)), *keys)
        return indices[run_starts], run_lengths

    def _places(self, indices: np.ndarray) -> np.ndarray:
        segment_indices = self._stretch[indices]
        positions = self.starts[indices] + self._shift[segment_indices]
        return np.stack([*(key[segment_indices] for key in self._keys), positions])


def _plan_buckets(
    texts: DataFrame, window: int, bucket_bytes: int
) -> _WindowPartitioner:
    """Choose the number of buckets and detect the skewed ones."""
    corpus_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    min_buckets = _BUCKETS_PER_TASK * get_write_partition_count(texts.sparkSession)
    router = _WindowPartitioner(
        window, max(min_buckets, math.ceil(corpus_bytes / bucket_bytes))
    )

    def count_windows_per_bucket(docs: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts(docs["text"])
        buckets = router.by_minimiser(words, words.windows(window)[1])
        return pa.record_batch(
            list(np.unique(buckets, return_counts=True)), ["bucket", "load"]
        )

    partial_loads = flat_map_text_batches(
        texts.select("text"), count_windows_per_bucket, "bucket bigint, load bigint"
    )
    loads = materialize_to_scratch(
        partial_loads.groupBy("bucket").agg(F.sum("load").alias("load")), "loads"
    )
    mean_load = (loads.agg(F.sum("load")).first()[0] or 0) / router.buckets
    skewed_buckets = loads.where(F.col("load") > _SKEW_FACTOR * mean_load).orderBy(
        F.desc("load"), "bucket"
    )
    return replace(
        router,
        crowded=skewed_buckets.limit(_MAX_SKEWED_BUCKETS)
        .toArrow()["bucket"]
        .to_numpy(),
    )


def _build_bucket_payloads(
    router: _WindowPartitioner, docs: pa.RecordBatch
) -> pa.RecordBatch:
    """Pack a slice's super-k-mers and locally detected repeats into one payload per bucket."""
    windows = _ClassifiedWindows(
        docs.append_column("start", np.zeros(len(docs), np.int64)), router.window
    )
    buckets = router.route(windows)
    run_starts, super_kmers = windows.first_stretches(buckets)
    local_repeats = windows.repeated_stretches()
    repeat_buckets = router.by_hash(
        combine_hashes(*(local_repeats[name].to_numpy() for name in DOC_KEY))
    )
    local_repeats = local_repeats.append_column(
        "text", pa.array([b""] * len(local_repeats), pa.large_binary())
    )
    segments = pa.concat_batches([super_kmers, local_repeats])
    return _pack_payloads(
        segments, np.concatenate([buckets[run_starts], repeat_buckets])
    )


def _find_repeats(
    payloads: Iterator[pa.RecordBatch], window: int, compaction_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's repeats, keeping only distinct windows in memory between batches."""
    distinct_batches = []
    for is_last, segments in _unpack_payloads(payloads, compaction_bytes):
        yield segments.filter(pc.equal(segments["text"], b"")).select(_HEADER_COLUMNS)
        windows = _ClassifiedWindows(
            pa.concat_batches([*distinct_batches, segments]), window
        )
        yield windows.repeated_stretches()
        if not is_last:
            distinct_batches = [windows.first_stretches()[1]]


def _pack_payloads(segments: pa.RecordBatch, buckets: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(buckets, kind="stable")
    segments, buckets = segments.take(order), buckets[order]
    strings, offsets = concat_text_bytes(segments["text"])
    headers = np.stack(
        [*(segments[name].to_numpy() for name in _HEADER_COLUMNS), np.diff(offsets)]
    )
    run_starts, run_lengths = find_runs(buckets)
    compress = ZstdCompressor(level=1).compress
    bucket_ranges = list(zip(run_starts, run_starts + run_lengths))
    columns = {
        "bucket": buckets[run_starts].astype(np.int32),
        "heads": [
            compress(headers[:, start:end].tobytes()) for start, end in bucket_ranges
        ],
        "strings": [
            compress(strings[offsets[start] : offsets[end]])
            for start, end in bucket_ranges
        ],
    }
    return pa.record_batch(columns, schema=_PAYLOAD_SCHEMA)


def _unpack_payloads(
    payloads: Iterator[pa.RecordBatch], batch_bytes: int
) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Decompress payloads and yield ``(is_last, segments)`` in batches of about ``batch_bytes``."""
    decompress = ZstdDecompressor().decompress
    headers, strings, buffered_bytes = [], [], 0
    for batch in payloads:
        for compressed_headers, compressed_strings in zip(
            batch["heads"].to_pylist(), batch["strings"].to_pylist()
        ):
            if buffered_bytes >= batch_bytes:
                yield False, _decode_segments(headers, strings)
                headers, strings, buffered_bytes = [], [], 0
            headers.append(
                np.frombuffer(decompress(compressed_headers), np.int64).reshape(
                    len(_HEADER_COLUMNS) + 1, -1
                )
            )
            strings.append(decompress(compressed_strings))
            buffered_bytes += headers[-1].nbytes + len(strings[-1])
    yield True, _decode_segments(headers, strings)


def _decode_segments(headers: list[np.ndarray], strings: list[bytes]) -> pa.RecordBatch:
    *columns, sizes = np.concatenate(headers, axis=1)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(sizes)),
        pa.py_buffer(b"".join(strings)),
    ]
    text = pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)
    return pa.record_batch([*columns, text], [*_HEADER_COLUMNS, "text"])
