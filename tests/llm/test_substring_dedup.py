"""Tests for substring deduplication against a brute-force scan of all word n-grams."""

from functools import partial

import pytest

from adtally.llm import queries
from adtally.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    assert_handles_empty_input,
    assert_keeps_other_columns,
    assert_matches_corpus_sql,
    collect_by_id,
    documents,
    generate_text,
)
from tests.support.compare import collect_sorted_rows


def brute_force_substring_dedup(texts, window):
    seen, deduplicated = set(), {}
    for doc_id, text in enumerate(texts):
        words, removed = text.split(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        deduplicated[doc_id] = (
            [word for i, word in enumerate(words) if i not in removed],
            len(removed),
        )
    return deduplicated


def collect_kept_words(df):
    rows_by_id = collect_by_id(df, "text", "n_removed")
    return {
        doc_id: (text.split(), n_removed)
        for doc_id, (text, n_removed) in rows_by_id.items()
    }


@pytest.mark.parametrize("window, vocabulary", [(1, 900), (3, 12), (9, 2), (20, 1)])
def test_matches_brute_force(spark, window, vocabulary):
    texts = [generate_text(seed, seed % 47, vocabulary) for seed in range(120)]
    result = remove_repeated_passages(
        documents(spark, texts, 7), window, bucket_bytes=60
    )
    assert collect_kept_words(result) == brute_force_substring_dedup(texts, window)


def test_handles_high_frequency_passage_and_long_text(spark):
    passage = generate_text("shared", 60)
    texts = [
        f"{generate_text(n, 15)} {passage * (n % 3 == 0)} {generate_text(-n, 5, 99)}"
        for n in range(300)
    ]
    texts += [
        f"{generate_text('long', 400_000)} {passage}",
        generate_text("long", 1000),
    ]
    assert collect_kept_words(
        remove_repeated_passages(documents(spark, texts))
    ) == brute_force_substring_dedup(texts, 20)


@pytest.mark.parametrize("partitions", [1, 8])
def test_handles_nulls_and_duplicates(spark, partitions):
    rows = [
        (None, "a b c z"),
        (2, "x\ta  b\nc"),
        (1, "a b c"),
        (1, "a b c"),
        (3, None),
        (4, " "),
    ]
    result = remove_repeated_passages(documents(spark, rows, partitions), window=3)
    assert collect_sorted_rows(
        result, "doc_id", "text", "n_words", "removed_spans"
    ) == [
        (None, "z", 4, [(0, 3)]),
        (1, "a b c", 3, []),
        (1, "a b c", 3, []),
        (2, "x", 4, [(1, 4)]),
        (3, None, 0, []),
        (4, " ", 0, []),
    ]


def test_keeps_one_occurrence_when_different_texts_share_an_id(spark):
    result = remove_repeated_passages(
        documents(spark, [(1, "a b x"), (1, "y a b")]), window=2
    )
    assert collect_sorted_rows(result, "n_removed") == [(0,), (2,)]


def test_preserves_other_columns_and_handles_empty_input(spark):
    docs = documents(spark, ["a b", "a b c"])
    transform = partial(remove_repeated_passages, window=2)
    assert_keeps_other_columns(transform, docs, "n_words")
    assert_handles_empty_input(transform, docs)


def test_query_matches_reference_sql(spark, corpus):
    result = queries.repeated_passages(spark, corpus)
    assert_matches_corpus_sql(result, corpus, queries.REPEATED_PASSAGES_SQL)
