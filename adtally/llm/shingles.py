"""Shingle sets for a batch of texts, with signatures such that any two similar sets share one.

A shingle is represented by its 64-bit hash, and a set by the 128-bit hash of its sorted shingles.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from adtally.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    list_array,
    row_indices,
    concat_ranges,
    find_runs,
)
from adtally.llm.words import LOWERCASE_TOKENIZER, TokenizedTexts, rolling_hashes

# Use 25% more partitions than required, so a set can skip its smallest, least selective ones.
_PART_HEADROOM_FACTOR = 1.25


class ShingleSets:
    """The distinct shingles of ``shingle_words`` words in each text.

    A shorter text yields a single shingle, or none if it has no words.
    """

    def __init__(self, texts: pa.Array, shingle_words: int):
        words = TokenizedTexts(texts, LOWERCASE_TOKENIZER)
        shingle_counts = np.where(
            words.counts < shingle_words,
            words.counts > 0,
            words.counts - shingle_words + 1,
        )
        text_indices = row_indices(shingle_counts)
        offsets = lengths_to_offsets(shingle_counts)
        hashes = np.empty(offsets[-1], np.uint64)
        _, starts = words.windows(shingle_words)
        hashes[(words.counts >= shingle_words)[text_indices]] = rolling_hashes(
            words.hashes, shingle_words
        )[starts]
        for word_count in range(1, shingle_words):
            short_texts = np.flatnonzero(words.counts == word_count)
            word_hashes = words.hashes[
                concat_ranges(words.bounds[short_texts], words.counts[short_texts])
            ]
            hashes[offsets[short_texts]] = rolling_hashes(word_hashes, word_count)[
                ::word_count
            ]
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        distinct_indices, _ = find_runs(text_indices, hashes)
        self._values = hashes[distinct_indices]
        self.sizes = np.bincount(text_indices[distinct_indices], minlength=len(texts))
        self._bounds = lengths_to_offsets(self.sizes)

    def as_lists(self) -> pa.ListArray:
        """Return each set as a list of shingle hashes."""
        return list_array(
            row_indices(self.sizes),
            pa.array(self._values.view(np.int64)),
            len(self.sizes),
        )

    def identify(self) -> tuple[list[bytes], np.ndarray]:
        """Return each set's 128-bit id, and its int64 prefix for steps that tolerate collisions."""
        ids = [
            xxh3_128_digest(self._values[start:end])
            for start, end in pairwise(self._bounds)
        ]
        return ids, np.frombuffer(b"".join(ids), np.int64)[::2]

    def signatures(self, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
        """Return text indices and signatures; sets with similarity >= threshold share a signature.

        Shingles are hash-partitioned, and a signature is the hash of one partition's contents.
        Sets that differ in ``d`` shingles differ in at most ``d`` partitions, so they agree on one
        of their ``d + 1`` largest (Deng et al., "An efficient partition based method for exact set
        similarity joins", 2015). The partition count depends on the size class of the smaller set,
        so a set emits signatures for every class that could contain a smaller matching set.
        """
        non_empty = np.flatnonzero(self.sizes)
        min_match_size = -(
            -self.sizes[non_empty] * threshold.numerator // threshold.denominator
        )
        min_class = _size_class(min_match_size)
        max_class = _size_class(self.sizes[non_empty])
        text_indices = non_empty[row_indices(max_class - min_class + 1)]
        size_class = concat_ranges(min_class, max_class - min_class + 1)
        sizes = self.sizes[text_indices]
        class_max_size = (1 << size_class) - 1
        signature_counts = (
            _max_symmetric_difference(sizes, class_max_size, threshold) + 1
        )
        max_signature_counts = (
            _max_symmetric_difference(class_max_size, class_max_size, threshold) + 1
        )
        partition_counts = np.ceil(_PART_HEADROOM_FACTOR * max_signature_counts).astype(
            np.int64
        )

        hashes = self._values[concat_ranges(self._bounds[text_indices], sizes)]
        partition_offsets = lengths_to_offsets(partition_counts)[:-1]
        partition_ids = np.repeat(partition_offsets, sizes) + hashes.view(
            np.int64
        ) % np.repeat(partition_counts, sizes)
        partition_hashes = combine_hashes(
            np.repeat(size_class, partition_counts),
            concat_ranges(np.zeros_like(partition_counts), partition_counts),
        )
        np.add.at(partition_hashes, partition_ids, hashes)
        partition_sizes = np.bincount(partition_ids, minlength=len(partition_hashes))
        largest_first = np.argsort(
            (row_indices(partition_counts) << 32) - partition_sizes, kind="stable"
        )
        selected = largest_first[concat_ranges(partition_offsets, signature_counts)]
        return np.repeat(text_indices, signature_counts), partition_hashes[
            selected
        ].view(np.int64)


def _size_class(sizes: np.ndarray) -> np.ndarray:
    """Return the bit length of each size."""
    return np.frexp(sizes)[1].astype(np.int64)


def _max_symmetric_difference(
    sizes: np.ndarray, class_max_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the maximum symmetric difference size for a match, given the smaller set's class."""
    numerator, denominator = threshold.as_integer_ratio()
    max_match_size = np.where(
        sizes <= class_max_size, sizes * denominator // numerator, class_max_size
    )
    return (
        (sizes + max_match_size)
        * (denominator - numerator)
        // (denominator + numerator)
    )
