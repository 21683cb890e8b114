"""Remove word spans from texts."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from adtally.llm.arrays import list_array, find_runs, struct_array
from adtally.llm.tasks import make_text_udf
from adtally.llm.words import TokenizerConfig, TokenizedTexts

# Spans are half-open ranges [start, end) of zero-based word indices within a text.
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_CUT_RESULT_TYPE = (
    f"struct<text: string, n_words: bigint, n_cut: bigint, spans: {SPANS_TYPE}>"
)


def cut_spans(
    spark: SparkSession, text: Column, spans: Column, rule: TokenizerConfig
) -> Column:
    """Return a struct of remaining ``text``, original ``n_words``, ``n_cut`` and merged ``spans``.

    Input spans may overlap and be in any order. Each is removed along with its trailing separators,
    and also its leading separators if it ends the text. All other bytes are preserved, and a null
    text stays null.
    """
    return make_text_udf(spark, partial(_cut_spans_batch, rule), _CUT_RESULT_TYPE)(
        text, spans
    )


def merge_spans(
    texts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort spans of batch-wide word indices and merge overlapping or adjacent ones within a text."""
    order = np.argsort(starts)
    texts = texts[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    group_ids = np.cumsum(starts > np.roll(max_ends, 1))
    run_starts, run_lengths = find_runs(texts, group_ids)
    return texts[run_starts], starts[run_starts], max_ends[run_starts + run_lengths - 1]


def spans_array(
    words: TokenizedTexts, texts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Convert merged spans to one ``SPANS_TYPE`` value per text."""
    word_offsets = words.bounds[texts]
    spans = struct_array(start=starts - word_offsets, end=ends - word_offsets)
    return list_array(texts, spans, len(words.counts))


def _cut_spans_batch(
    rule: TokenizerConfig, texts: pa.Array, spans: pa.ListArray
) -> pa.StructArray:
    words = TokenizedTexts(texts, rule)
    rows = pc.list_parent_indices(spans).to_numpy()
    span_bounds = (
        field.to_numpy() + words.bounds[rows] for field in spans.flatten().flatten()
    )
    rows, starts, ends = merge_spans(rows, *span_bounds)
    return struct_array(
        text=_remove_spans(texts, words, rows, starts, ends),
        n_words=words.counts,
        n_cut=np.bincount(rows, ends - starts, len(texts)).astype(np.int64),
        spans=spans_array(words, rows, starts, ends),
    )


def _remove_spans(
    texts: pa.Array,
    words: TokenizedTexts,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    is_prefix = starts == words.bounds[rows]
    is_suffix = ends == words.bounds[rows + 1]
    cut_starts = np.where(is_suffix, words.ends[starts - 1], words.starts[starts])
    cut_starts = np.where(is_prefix, words.text_bounds[rows], cut_starts)
    next_word_starts = words.starts.take(ends, mode="clip")
    cut_ends = np.where(is_suffix, words.text_bounds[rows + 1], next_word_starts)
    output_texts = texts.cast(pa.binary()).to_pylist()
    for run_start, run_length in zip(*find_runs(rows)):
        row = rows[run_start]
        span_slice = slice(run_start, run_start + run_length)
        keep_starts = [words.text_bounds[row], *cut_ends[span_slice]]
        keep_ends = [*cut_starts[span_slice], words.text_bounds[row + 1]]
        output_texts[row] = b"".join(
            words.data[start:end] for start, end in zip(keep_starts, keep_ends)
        )
    return pa.array(output_texts, pa.binary()).view(pa.string())
