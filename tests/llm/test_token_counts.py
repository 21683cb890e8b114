"""Tests for prefix token counts against the tokenizer's encoding of each prefix."""

import os
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.llm import queries
from adtally.llm.byte_pairs import PrefixTokenCounter
from adtally.llm.token_counts import (
    count_prefix_tokens,
    truncate_to_budget,
    with_prefix_counts,
)
from tests.llm.support import (
    assert_handles_empty_input,
    assert_keeps_other_columns,
    collect_by_id,
    documents,
)
from tests.support.compare import collect_sorted_rows

FRAGMENTS = [
    *"aeilrstv19 '.<|>\n\t\r\x1c\x85  é中😀\U00011f04\U000323b0",
    *("'re", "'ll", "  ", "\n\n", " the", "ing", "<|endoftext|>", "<|endof"),
]


@pytest.fixture(scope="module")
def counter(tokenizer):
    return PrefixTokenCounter(tokenizer.to_str())


def encoded_length(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


@given(
    text=st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
    | st.text(max_size=20)
)
@settings(max_examples=2000, deadline=None, database=None)
def test_prefix_counts_match_tokenizer(counter, tokenizer, text):
    expected = [encoded_length(tokenizer, text[:end]) for end in range(len(text) + 1)]
    assert counter.prefix_counts(text).tolist() == expected


def test_handles_nulls_duplicates_and_long_texts(spark, tokenizer, tokenizer_file):
    texts = [
        None,
        "",
        "same",
        "same",
        "a" * 50_001,
        " " * 20_000,
        "many words, " * 300_000,
    ]
    rows = [(None if i == 1 else i, text) for i, text in enumerate(texts)]
    counts_df = with_prefix_counts(documents(spark, rows), tokenizer_file)
    expected = {doc_id: encoded_length(tokenizer, text) for doc_id, text in rows}
    assert collect_by_id(counts_df, "n_tokens") == expected


def test_truncation_keeps_longest_prefix_within_budget(
    spark, tokenizer, tokenizer_file
):
    text = "The international understanding we're after:\n\n naïve 😀"
    counts_df = with_prefix_counts(documents(spark, [text, None]), tokenizer_file)
    expected_counts = [
        encoded_length(tokenizer, text[:end]) for end in range(len(text) + 1)
    ]
    assert expected_counts != sorted(expected_counts)
    for budget in (0, 2, 7, 99):
        end = max(end for end, count in enumerate(expected_counts) if count <= budget)
        truncated = collect_by_id(
            truncate_to_budget(counts_df, budget), "text", "n_tokens"
        )
        assert truncated == {0: (text[:end], expected_counts[end]), 1: (None, 0)}
    result = counts_df.select(count_prefix_tokens(14), count_prefix_tokens(999))
    assert collect_sorted_rows(result) == [
        (0, 0),
        (expected_counts[14], expected_counts[-1]),
    ]


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_file):
    unsupported_file = os.path.join(
        os.path.dirname(tokenizer_file), "word_bpe_49k.json"
    )
    with pytest.raises(ValueError, match="byte-level"):
        with_prefix_counts(documents(spark, ["a"]), unsupported_file)


def test_preserves_other_columns_and_handles_empty_input(spark, tokenizer_file):
    docs = documents(spark, ["a b"])
    transform = partial(with_prefix_counts, tokenizer_file=tokenizer_file)
    assert_keeps_other_columns(transform, docs, "n_tokens")
    assert_handles_empty_input(transform, docs)


def test_query_matches_tokenizer(spark, corpus, tokenizer):
    expected = {}
    docs = queries.read_corpus_table(spark, corpus, "documents")
    for doc_id, text in collect_by_id(docs, "text").items():
        count = encoded_length(tokenizer, text)
        expected[doc_id] = (len(text.encode()), count, count > 512)
    counts_df = queries.token_counts(spark, corpus)
    assert collect_by_id(counts_df, "n_bytes", "n_tokens", "over_limit") == expected
