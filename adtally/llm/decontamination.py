"""Find and remove benchmark text in training documents.

The benchmark's n-grams of normalized words are broadcast as a hash index. Each task looks up its
documents' n-grams and verifies every hash match word by word, so the corpus is not shuffled.
The benchmark's size is measured first: if it is too large for one index, it is split into shards
and the corpus is scanned once per shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.evaluation import evaluate_once
from adtally.llm.arrays import (
    lengths_to_offsets,
    list_array,
    row_indices,
    concat_ranges,
    struct_array,
)
from adtally.llm.rows import DOC_KEY, doc_key, wrap_rows, join_doc_results, unwrap_rows
from adtally.llm.spans import SPANS_TYPE, cut_spans, merge_spans, spans_array
from adtally.llm.tasks import make_text_udf
from adtally.llm.words import NORMALISING_TOKENIZER, TokenizedTexts, rolling_hashes
from adtally.operators.ordering import with_running_total
from adtally.storage.scratch import materialize_to_scratch

# Bytes of benchmark text per shard. A shard's hash index takes about ten times as much memory.
SET_BYTES = 16 << 20

_SLOTS_PER_WINDOW = 8
_MIN_SLOTS = 1 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, set_bytes: int = SET_BYTES
) -> DataFrame:
    """Flag the words in each document that are part of a matching benchmark n-gram.

    ``benchmark`` has ``item_id`` and ``text``. A word is a run of letters, digits and non-ASCII
    characters, with A to Z lowercased. Each item contributes its n-grams of ``window`` words; a
    shorter item is a single n-gram, and an item with no words contributes none.

    Adds ``n_words``, ``n_hit``, ``hit_spans`` (zero-based word offsets), the sorted, distinct
    matching ``item_ids``, ``contaminated``, and ``clean_text`` (the text without matched words).
    Rows are checked independently, and null text has no words. Items that share an ID count once,
    and an item with a null ID flags words but is omitted from ``item_ids``.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    scan_type = (
        f"struct<n_words: bigint, spans: {SPANS_TYPE}, item_ids: array<{id_type}>>"
    )

    def scan(shard_df: DataFrame, text_col: str) -> Column:
        index_bc = spark.sparkContext.broadcast(
            _BenchmarkIndex(shard_df.toArrow(), window)
        )
        return make_text_udf(
            spark, lambda texts: index_bc.value.scan(texts), scan_type
        )(text_col)

    *earlier_shards, last_shard = _split_benchmark(
        benchmark.select("item_id", "text"), set_bytes
    )
    wrapped_df = wrap_rows(docs)
    spans = F.col("found.spans")
    item_ids = F.col("found.item_ids")
    if earlier_shards:
        wrapped_df = join_doc_results(
            docs, _materialize_matches(docs, (scan(s, "text") for s in earlier_shards))
        )
        spans = F.coalesce(F.concat("earlier_spans", spans), spans)
        item_ids = F.coalesce(F.concat("earlier_ids", item_ids), item_ids)
    has_match = F.size(spans) > 0
    cleaned = cut_spans(
        spark, F.when(has_match, F.col("row.text")), spans, NORMALISING_TOKENIZER
    )
    return unwrap_rows(
        wrapped_df.withColumn(
            "found", evaluate_once(scan(last_shard, "row.text"))
        ).withColumn("cut", cleaned),
        "found.n_words",
        n_hit=F.col("cut.n_cut"),
        hit_spans=F.col("cut.spans"),
        item_ids=F.sort_array(F.array_distinct(F.array_compact(item_ids))),
        contaminated=has_match,
        clean_text=F.coalesce("cut.text", "row.text"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    annotated_df = find_contamination(wrap_rows(docs, "text"), benchmark, window)
    return unwrap_rows(annotated_df.where("NOT contaminated"))


def cut_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Remove the words flagged by ``find_contamination`` from ``text``, keeping all rows."""
    annotated_df = find_contamination(wrap_rows(docs, "text"), benchmark, window)
    return unwrap_rows(annotated_df, text=F.col("clean_text"))


def _split_benchmark(items_df: DataFrame, set_bytes: int) -> list[DataFrame]:
    """Split items into shards of ``set_bytes`` of text. A shard's last item may exceed the limit."""
    sized_df = items_df.withColumn("size", F.octet_length("text")).where("size > 0")
    total_bytes = sized_df.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= set_bytes:
        return [sized_df]
    cumulative_df = with_running_total(sized_df, "size", ["item_id", "text"])
    start = F.col("running_total") - F.col("size")
    return [
        cumulative_df.where(start.between(offset, offset + set_bytes - 1))
        for offset in range(0, total_bytes, set_bytes)
    ]


def _materialize_matches(docs: DataFrame, scans: Iterator[Column]) -> DataFrame:
    """Materialize the scans sequentially so that each executor holds one hash index at a time."""
    scanned_dfs = (
        docs.select(*doc_key(), evaluate_once(scan).alias("found")) for scan in scans
    )
    match_dfs = [
        materialize_to_scratch(df.where("size(found.spans) > 0"), "hits")
        for df in scanned_dfs
    ]
    return (
        reduce(DataFrame.union, match_dfs)
        .groupBy(*DOC_KEY)
        .agg(
            F.flatten(F.collect_set("found.spans")).alias("earlier_spans"),
            F.flatten(F.collect_set("found.item_ids")).alias("earlier_ids"),
        )
    )


class _BenchmarkIndex:
    """Index of benchmark n-grams, with one hash set per n-gram length."""

    def __init__(self, items: pa.Table, window: int):
        self._item_ids = items["item_id"].combine_chunks()
        words = TokenizedTexts(items["text"].combine_chunks(), NORMALISING_TOKENIZER)
        self._sets = [_WindowSet(words, window, *words.windows(window))]
        for length in np.intersect1d(words.counts, np.arange(1, window)).tolist():
            short_items = np.flatnonzero(words.counts == length)
            self._sets.append(
                _WindowSet(words, length, short_items, words.bounds[short_items])
            )

    def scan(self, texts: pa.Array) -> pa.StructArray:
        words = TokenizedTexts(texts, NORMALISING_TOKENIZER)
        spans, row_item_pairs = [], []
        for ngram_set in self._sets:
            rows, starts, entries = ngram_set.occurrences(words)
            spans.append([rows, starts, starts + ngram_set.length])
            row_item_pairs.append(
                ngram_set.items_of(*np.unique([rows, entries], axis=1))
            )
        rows, items = np.unique(np.concatenate(row_item_pairs, axis=1), axis=1)
        return struct_array(
            n_words=words.counts,
            spans=spans_array(words, *merge_spans(*np.concatenate(spans, axis=1))),
            item_ids=list_array(rows, self._item_ids.take(items), len(texts)),
        )


class _WindowSet:
    """Distinct n-grams of one length, sorted by hash and mapped to the items containing them."""

    def __init__(
        self, words: TokenizedTexts, length: int, items: np.ndarray, starts: np.ndarray
    ):
        self.length = length
        self._spellings = words.spell()
        hashes = rolling_hashes(words.hashes, length)[starts]
        order = np.argsort(hashes)
        items = items[order]
        starts = starts[order]
        hashes = hashes[order]
        first_idx, self._items = np.unique(
            [words.first_copies(starts, hashes, length), items], axis=1
        )
        unique_idx, item_counts = np.unique(first_idx, return_counts=True)
        self._item_bounds = lengths_to_offsets(item_counts)
        self._starts = starts[unique_idx]
        self._hashes = hashes[unique_idx]
        slot_count = max(
            _MIN_SLOTS, 1 << (_SLOTS_PER_WINDOW * len(unique_idx)).bit_length()
        )
        self._is_taken = np.zeros(slot_count, bool)
        self._is_taken[self._slots(self._hashes)] = True

    def occurrences(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, starting word offset and set entry of each matching n-gram."""
        hashes = rolling_hashes(words.hashes, self.length)
        starts = np.flatnonzero(self._is_taken[self._slots(hashes)])
        low = np.searchsorted(self._hashes, hashes[starts], "left")
        counts = np.searchsorted(self._hashes, hashes[starts], "right") - low
        starts = starts[row_indices(counts)]
        entries = concat_ranges(low, counts)
        rows = np.searchsorted(words.bounds, starts, "right") - 1
        is_match = starts + self.length <= words.bounds[rows + 1]
        for offset in range(self.length):
            actual = words.spell(starts + offset)
            expected = self._spellings.take(self._starts[entries] + offset)
            is_match &= pc.equal(actual, expected).to_numpy(zero_copy_only=False)
        return rows[is_match], starts[is_match], entries[is_match]

    def items_of(self, rows: np.ndarray, entries: np.ndarray) -> list[np.ndarray]:
        """Pair each row with every benchmark item that contains its matched n-gram."""
        low = self._item_bounds[entries]
        counts = self._item_bounds[entries + 1] - low
        return [rows[row_indices(counts)], self._items[concat_ranges(low, counts)]]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._is_taken) - 1)
