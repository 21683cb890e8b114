"""Count the tokens in every prefix of a text under a byte-level BPE vocabulary.

The dynamic programming relies on two properties. A token sequence is a valid encoding if and only
if each adjacent pair is the encoding of its own bytes. Dropping the last token of an encoding gives
the encoding of the shorter prefix. So exactly one of the tokens ending at a position is compatible
with the preceding token, and the count there is one more than the count at that token's start.
"""

from __future__ import annotations

import json
import math
from array import array
from functools import cache, lru_cache
from itertools import accumulate, compress
from operator import sub

import ahocorasick
import numpy as np
import regex
from tokenizers.pre_tokenizers import ByteLevel

# Byte-level pre-tokenization pattern. Tokens never cross a pre-token boundary.
_PRETOKEN_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A prefix ending within one of these matches is pre-tokenized differently from the full text.
_UNSTABLE_SPLIT_PATTERN = regex.compile(r"\s{2,}|'(?:re|ve|ll)")
# Below the first unassigned code point, all Unicode versions agree on which characters are letters.
_NON_LATIN_PATTERN = regex.compile(r"[^\x00-\u0377]")

# Bytes that map to themselves in the vocabulary. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_BYTE_TO_UNICODE = "".join(
    chr(b if b in _PRINTABLE_BYTES else 0x100 + _UNPRINTABLE_BYTES.index(b))
    for b in range(256)
)
_IS_UTF8_START_BYTE = bytes(byte & 0xC0 != 0x80 for byte in range(256))

# Each cache takes a few tens of megabytes.
_PRETOKEN_CACHE_SIZE = 300_000
_PAIR_CACHE_SIZE = 100_000
_MAX_CACHED_LENGTH = 64


def validate_tokenizer(definition: str) -> None:
    """Raise ``ValueError`` unless a tokenizer's JSON describes plain byte-level BPE."""
    spec = json.loads(definition)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type"), spec["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "prefix counts need a byte-level BPE vocabulary without normalisation"
        )


class PrefixTokenCounter:
    """Counts tokens, including special tokens, to match the given JSON tokenizer definition."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self._steps = _TokenCountDeltas(spec["model"]["merges"])
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len
        )
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens[::-1])) or '(?!)'})"
        )

    def prefix_counts(self, text: str) -> np.ndarray:
        """Return an array whose element ``n`` is the token count of ``text[:n]`` encoded alone."""
        counts = np.zeros(len(text) + 1, np.int32)
        start = 0
        for match in self._special.finditer(text):
            # A partial special token is ordinary text and may merge with the preceding pre-token.
            last_pretoken = self._fill(counts, text, start, match.start())
            base_count = counts[match.start()] - self._count(last_pretoken)
            for length in range(1, len(match[0])):
                tail = last_pretoken + match[0][:length]
                counts[match.start() + length] = base_count + self._count(tail)
            start = match.end()
            counts[start] = counts[match.start()] + 1
        self._fill(counts, text, start, len(text))
        return counts

    def _fill(self, counts: np.ndarray, text: str, start: int, end: int) -> str:
        """Fill ``counts`` for a span with no special tokens and return its last pre-token."""
        pretokens = _pretokenize(text[start:end])
        deltas = np.frombuffer(
            b"".join(map(self._steps.__getitem__, pretokens)), np.int16
        )
        counts[start + 1 : end + 1] = counts[start] + np.cumsum(deltas, dtype=np.int32)
        if unstable_spans := [
            match.span() for match in _UNSTABLE_SPLIT_PATTERN.finditer(text, start, end)
        ]:
            offsets = np.fromiter(
                accumulate(map(len, pretokens), initial=start), np.int64
            )
            base_counts = counts[offsets]
            for span_start, span_end in unstable_spans:
                idx = np.searchsorted(offsets, span_start, "right") - 1
                for pos in (span_end - 1, span_end):
                    counts[pos] = base_counts[idx] + self._count(
                        text[offsets[idx] : pos]
                    )
        return pretokens[-1] if pretokens else ""

    def _count(self, text: str) -> int:
        parts = self._special.split(text)
        pretokens = (pretoken for part in parts[::2] for pretoken in _pretokenize(part))
        return len(parts) // 2 + sum(
            sum(array("h", self._steps[pretoken])) for pretoken in pretokens
        )


@lru_cache(maxsize=1)
def prefix_counter(definition: str) -> PrefixTokenCounter:
    """Return a per-process counter so that tasks share its pre-token cache."""
    return PrefixTokenCounter(definition)


class _TokenCountDeltas(dict):
    """Cache mapping each pre-token to its per-character token count deltas, packed as int16."""

    def __init__(self, merges: list):
        pairs = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in merges
        ]
        self._rank_of_pair = {pair: rank for rank, pair in enumerate(pairs)}
        self._made_by = dict.fromkeys(_BYTE_TO_UNICODE, (-1, None, None))
        for rank, (left, right) in enumerate(pairs):
            if {left, right} <= self._made_by.keys() and self._stay_apart(
                left, right, rank
            ):
                self._made_by[left + right] = (rank, left, right)
        self._tokens = ahocorasick.Automaton()
        for token in self._made_by:
            self._tokens.add_word(token, token)
        self._tokens.make_automaton()
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def __missing__(self, pretoken: str) -> bytes:
        data = pretoken.encode()
        counts = self._counts_by_byte(data)
        if len(data) > len(pretoken):
            counts = [
                *compress(counts, data.translate(_IS_UTF8_START_BYTE)),
                counts[-1],
            ]
        deltas = array("h", map(sub, counts[1:], counts)).tobytes()
        if len(self) >= _PRETOKEN_CACHE_SIZE:
            # Frequent pre-tokens are cached early, so evict the most recently added half.
            for _ in range(_PRETOKEN_CACHE_SIZE // 2):
                self.popitem()
        if len(pretoken) <= _MAX_CACHED_LENGTH:
            self[pretoken] = deltas
        return deltas

    def _counts_by_byte(self, data: bytes) -> list[int]:
        counts, last_tokens, next_pos = [0], [None], 0
        for end_pos, token in self._tokens.iter(
            data.decode("latin-1").translate(_BYTE_TO_UNICODE)
        ):
            if end_pos == next_pos:
                start = end_pos + 1 - len(token)
                if start == 0 or self._may_follow(last_tokens[start], token):
                    counts.append(counts[start] + 1)
                    last_tokens.append(token)
                    next_pos += 1
        return counts

    def _stay_apart(self, left: str, right: str, rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the two tokens' boundary.

        Undoes the tokens' own merges in reverse order and checks each pair at the boundary.
        """
        while self._rank_of_pair.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self._made_by[left]
            right_rank, right_head, _ = self._made_by[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_head is None:
                return True
            else:
                # Merges of equal rank are applied left to right.
                rank_limit, right = right_rank + 1, right_head
        return False


def _pretokenize(text: str) -> list[str]:
    if text.isascii() or all(
        map(_unicode_class_matches, set(_NON_LATIN_PATTERN.findall(text)))
    ):
        return _PRETOKEN_PATTERN.findall(text)
    return _pretokenize_slow(text)


def _pretokenize_slow(text: str) -> list[str]:
    pretokens = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return [text[start:end] for _, (start, end) in pretokens]


@cache
def _unicode_class_matches(character: str) -> bool:
    """Check that the Unicode versions of the tokenizer and ``regex`` classify a character alike."""
    probe = f"a{character} 1{character} !{character}"
    return _PRETOKEN_PATTERN.findall(probe) == _pretokenize_slow(probe)
