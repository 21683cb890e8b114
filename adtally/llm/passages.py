"""Split texts into passages and extract a fixed-length feature vector for each passage."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from adtally.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    min_per_run,
    row_indices,
    concat_ranges,
)
from adtally.llm.words import LOWERCASE_TOKENIZER, TokenizedTexts, rolling_hashes

PASSAGE_WORDS = 64

# Classes for the byte histogram. All other bytes, including control characters and non-ASCII
# bytes, fall into one additional class.
_BYTE_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " ",
    "\t",
    "\r\n",
    *punctuation,
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES, 1)
            if chr(byte) in members
        ),
        0,
    )
    for byte in range(256)
)
_MAX_WORD_LENGTH = 16
_WORD_BUCKETS = 32
_PHRASE_WORDS = 3

FEATURE_COUNT = len(_BYTE_CLASSES) + 1 + _MAX_WORD_LENGTH + _WORD_BUCKETS + 4


class PassageBags(NamedTuple):
    """Texts as bags of passages: a row of ``features`` per passage, and the size of each bag."""

    features: np.ndarray
    sizes: np.ndarray

    def take(self, text_indices: np.ndarray) -> PassageBags:
        """Return the bags at the given text indices."""
        sizes = self.sizes[text_indices]
        return PassageBags(
            self.features[
                concat_ranges(lengths_to_offsets(self.sizes)[text_indices], sizes)
            ],
            sizes,
        )


def extract_passage_features(texts: pa.Array) -> PassageBags:
    """Split each text evenly into passages of up to ``PASSAGE_WORDS`` words and extract features.

    All features are in [0, 1]: histograms of byte classes, word lengths and hashed words, three
    repetition rates, and the passage length. A text without words yields one passage.
    """
    words = TokenizedTexts(texts, LOWERCASE_TOKENIZER)
    bag_sizes = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    text_indices = row_indices(bag_sizes)
    passage_indices = concat_ranges(np.zeros_like(bag_sizes), bag_sizes)
    word_offsets = (
        words.bounds[text_indices]
        + passage_indices * words.counts[text_indices] // bag_sizes[text_indices]
    )
    byte_offsets = words.text_bounds[text_indices]
    byte_offsets[passage_indices > 0] = words.starts[word_offsets[passage_indices > 0]]
    word_counts = np.diff(word_offsets, append=words.bounds[-1])
    byte_counts = np.diff(byte_offsets, append=len(words.data))

    byte_classes = np.frombuffer(words.data.translate(_BYTE_TO_CLASS), np.uint8)
    word_lengths = np.minimum(words.ends - words.starts, _MAX_WORD_LENGTH) - 1
    word_buckets = words.hashes.view(np.int64) % _WORD_BUCKETS
    features = np.column_stack(
        [
            # Take the square root, since even a few symbols among hundreds of letters matter.
            np.sqrt(
                _normalized_histograms(
                    byte_counts, byte_classes, len(_BYTE_CLASSES) + 1
                )
            ),
            _normalized_histograms(word_counts, word_lengths, _MAX_WORD_LENGTH),
            _normalized_histograms(word_counts, word_buckets, _WORD_BUCKETS),
            *(
                _normalized_histograms(word_counts, flags, 2)[:, 1]
                for flags in _flag_repetitions(words, word_counts)
            ),
            word_counts / PASSAGE_WORDS,
        ]
    )
    return PassageBags(features.astype(np.float32), bag_sizes)


def _normalized_histograms(
    lengths: np.ndarray, bin_indices: np.ndarray, bin_count: int
) -> np.ndarray:
    """Return a normalized histogram per passage, splitting ``bin_indices`` by ``lengths``."""
    flat_indices = np.repeat(np.arange(len(lengths)) * bin_count, lengths)
    flat_indices += bin_indices
    histograms = np.bincount(flat_indices, minlength=len(lengths) * bin_count).reshape(
        -1, bin_count
    )
    return histograms / np.maximum(lengths, 1)[:, None]


def _flag_repetitions(
    words: TokenizedTexts, word_counts: np.ndarray
) -> list[np.ndarray]:
    """Return three per-word repetition masks.

    They flag words that repeat the previous word, repeat an earlier word in the passage, or start
    an n-gram seen earlier in the text.
    """
    passage_word_hashes = combine_hashes(words.hashes, row_indices(word_counts))
    repeats_previous = np.zeros(len(passage_word_hashes), bool)
    repeats_previous[1:] = passage_word_hashes[1:] == passage_word_hashes[:-1]
    text_indices, starts = words.windows(_PHRASE_WORDS)
    repeats_ngram = np.zeros(len(passage_word_hashes), bool)
    repeats_ngram[starts] = _flag_duplicates(
        combine_hashes(
            rolling_hashes(words.hashes, _PHRASE_WORDS)[starts], text_indices
        )
    )
    return [repeats_previous, _flag_duplicates(passage_word_hashes), repeats_ngram]


def _flag_duplicates(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    is_duplicate = np.empty(len(keys), bool)
    is_duplicate[order] = order != min_per_run(keys[order], order)
    return is_duplicate
