"""Tokenize a batch of texts into flat arrays and compute n-grams over the tokens."""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import cached_property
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

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Any large odd number with well-mixed bits will do.
_HASH_BASE = 0xD1342543DE82EF95


class TokenizerConfig(NamedTuple):
    """The ASCII token separators, and whether to lowercase A-Z before comparing tokens."""

    separators: bytes
    fold_case: bool


CASE_SENSITIVE_TOKENIZER = TokenizerConfig(string.whitespace.encode(), fold_case=False)
LOWERCASE_TOKENIZER = TokenizerConfig(string.whitespace.encode(), fold_case=True)
# Tokens consist of letters, digits and non-ASCII bytes; punctuation is treated like whitespace.
NORMALISING_TOKENIZER = TokenizerConfig(
    bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True
)


class TokenizedTexts:
    """The tokens of a batch of texts, indexed consecutively across the batch.

    ``data`` holds the concatenated bytes and ``text_bounds`` the byte offsets of each text.
    ``starts`` and ``ends`` are the byte offsets of each token. ``counts`` is the number of tokens
    per text, and ``bounds`` delimits each text's range of token indices.
    """

    def __init__(
        self, texts: pa.Array, rule: TokenizerConfig = CASE_SENSITIVE_TOKENIZER
    ):
        self.data, self.text_bounds = concat_text_bytes(texts)
        self._rule = rule
        token_byte_table = bytes(byte not in rule.separators for byte in range(256))
        in_token = np.frombuffer(self.data.translate(token_byte_table), bool)
        continues_token = np.zeros(len(self.data) + 1, bool)
        continues_token[1:-1] = in_token[1:] & in_token[:-1]
        continues_token[self.text_bounds] = False
        self.starts = np.flatnonzero(in_token > continues_token[:-1])
        self.ends = np.flatnonzero(in_token > continues_token[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def _compared(self) -> bytes:
        """The bytes, lowercased if configured and padded to allow 8-byte reads at any offset."""
        return (self.data.lower() if self._rule.fold_case else self.data) + bytes(8)

    @cached_property
    def _words_and_gaps(self) -> pa.LargeBinaryArray:
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._compared)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    def spell(self, token_indices: np.ndarray | None = None) -> pa.LargeBinaryArray:
        """Return the bytes of the given tokens (all by default), lowercased if configured."""
        return self._words_and_gaps.take(
            2 * (np.arange(self.bounds[-1]) if token_indices is None else token_indices)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each token, computed from its length and all its 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data), "<u8", self._compared, strides=1)

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = ends - starts
            return combine_hashes(
                uint64_view[starts] & _LOW_BYTE_MASKS.take(remaining, mode="clip"),
                remaining,
            )

        hashes = hash_chunks(self.starts, self.ends)
        long_tokens = np.flatnonzero(self.ends - self.starts > 8)
        starts = self.starts[long_tokens]
        ends = self.ends[long_tokens]
        extra_chunks = (ends - starts - 1) >> 3
        token_indices = row_indices(extra_chunks)
        offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        tail_hashes = hash_chunks(starts[token_indices] + offsets, ends[token_indices])
        hashes[long_tokens] = combine_hashes(
            hashes[long_tokens],
            np.add.reduceat(tail_hashes, lengths_to_offsets(extra_chunks)[:-1]),
        )
        return hashes

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first token index of each n-gram. N-grams never span texts."""
        ngram_counts = np.maximum(self.counts - ngram_size + 1, 0)
        return row_indices(ngram_counts), concat_ranges(self.bounds[:-1], ngram_counts)

    def first_copies(
        self, starts: np.ndarray, hashes: np.ndarray, ngram_size: int
    ) -> np.ndarray:
        """Return the index of each n-gram's first occurrence among the given n-grams.

        Sorting by hash groups candidate duplicates, which are then compared token by token. Hash
        collisions are regrouped and compared again, so the result is exact.
        """
        first_indices = np.arange(len(starts))
        pending = np.argsort(hashes)
        while len(pending):
            candidates = min_per_run(hashes[pending], pending)
            needs_check = pending != candidates
            pending = pending[needs_check]
            candidates = candidates[needs_check]
            pending_starts = starts[pending]
            candidate_starts = starts[candidates]
            token_ids = self._number_words(
                np.concatenate([pending_starts, candidate_starts]), ngram_size
            )
            is_match = np.ones(len(pending), bool)
            for offset in range(ngram_size):
                is_match &= (
                    token_ids[offset:][pending_starts]
                    == token_ids[offset:][candidate_starts]
                )
            first_indices[pending[is_match]] = candidates[is_match]
            pending = pending[~is_match]
        return first_indices

    def _number_words(self, starts: np.ndarray, ngram_size: int) -> np.ndarray:
        """Dictionary-encode the tokens in the given n-grams, with one ID per distinct token."""
        start_mask = np.zeros(self.bounds[-1] + ngram_size - 1, bool)
        start_mask[starts + ngram_size - 1] = True
        covered_indices = np.flatnonzero(~rolling_min(~start_mask, ngram_size))
        token_ids = np.empty(self.bounds[-1], np.int32)
        token_ids[covered_indices] = (
            self.spell(covered_indices).dictionary_encode().indices
        )
        return token_ids


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the polynomial hash of each sliding window of ``window_size`` token hashes."""
    for step in _doubling_steps(window_size):
        scaled = hashes[:-step] * np.uint64(pow(_HASH_BASE, step, 1 << 64))
        hashes = np.add(scaled, hashes[step:], out=scaled)
    return hashes


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    for step in _doubling_steps(window_size):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(window_size: int) -> Iterator[int]:
    """Yield the shifts that double a window from 1 up to ``window_size``. The last may overlap."""
    span = 1
    while span < window_size:
        yield (step := min(span, window_size - span))
        span += step


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of the texts and the offsets that delimit each text."""
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes() if data else b"", bounds - bounds[
        0
    ]
