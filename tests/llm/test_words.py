"""Tests for array-based word tokenization, sliding windows and span removal."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adtally.llm.spans import SPANS_TYPE, cut_spans
from adtally.llm.words import (
    CASE_SENSITIVE_TOKENIZER,
    NORMALISING_TOKENIZER,
    TokenizedTexts,
    rolling_min,
)

TEXTS = st.lists(st.none() | st.text("aB é \t\n\x0b\x1c_-9😀", max_size=12), max_size=6)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_tokenization_matches_reference_regex(texts):
    sliced = pa.array(["left out", *texts], pa.string())[1:]
    for tokenizer, pattern in (
        (CASE_SENSITIVE_TOKENIZER, rb"[^\x20\x09-\x0D]+"),
        (NORMALISING_TOKENIZER, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ):
        encoded = [(text or "").encode() for text in texts]
        expected = [
            re.findall(pattern, text.lower() if tokenizer.fold_case else text)
            for text in encoded
        ]
        words = TokenizedTexts(sliced, tokenizer)
        assert words.counts.tolist() == list(map(len, expected))
        assert words.spell().to_pylist() == sum(expected, [])


def test_word_hashes_depend_on_every_byte_and_ignore_context():
    paddings = ["a" * length for length in range(20)]
    tokens = [
        prefix + char + suffix
        for prefix in paddings
        for suffix in paddings
        for char in "ab\0"
    ]
    words = TokenizedTexts(pa.array([" ".join(tokens), "\n".join(reversed(tokens))]))
    pairs = set(zip(words.spell().to_pylist(), words.hashes))
    assert len(pairs) == len(set(tokens)) == len(set(words.hashes))


def test_rolling_min_matches_brute_force():
    values = np.random.default_rng(0).integers(100, size=40)
    for window in (1, 2, 7, 16, 40, 41):
        expected = [values[i : i + window].min() for i in range(41 - window)]
        assert rolling_min(values, window).tolist() == expected


def test_duplicate_matches_are_exact_when_all_hashes_collide():
    words = TokenizedTexts(pa.array(["a b a b c", "b c a b"]))
    _, starts = words.windows(2)
    first_occurrences = words.first_copies(starts, np.zeros(len(starts), np.uint64), 2)
    assert first_occurrences.tolist() == [0, 1, 0, 3, 3, 5, 0]


def test_cut_spans_preserves_all_other_bytes(spark):
    rows = [
        ("a  b\nc d\te ", [(1, 2), (4, 5)]),
        (" a b c d", [(1, 3), (0, 2)]),
        ("a b", [(0, 1), (1, 2)]),
        (" é ", []),
        (None, None),
    ]
    df = spark.createDataFrame(rows, f"text string, spans {SPANS_TYPE}").coalesce(1)
    result = df.select(
        cut_spans(spark, F.col("text"), F.col("spans"), CASE_SENSITIVE_TOKENIZER).alias(
            "cut"
        )
    )
    assert [tuple(row) for row in result.select("cut.*").collect()] == [
        ("a  c d", 5, 2, [(1, 2), (4, 5)]),
        ("d", 4, 3, [(0, 3)]),
        ("", 2, 2, [(0, 2)]),
        (" é ", 1, 0, []),
        (None, 0, 0, []),
    ]
