"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

from functools import partial

import pytest

from adtally.llm import queries
from adtally.llm.decontamination import (
    cut_contaminated,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    assert_handles_empty_input,
    assert_keeps_other_columns,
    assert_matches_corpus_sql,
    collect_by_id,
    documents,
    generate_text,
)
from tests.support.compare import get_physical_plan, collect_sorted_rows


def make_benchmark(spark, rows):
    return documents(spark, rows, 2, "item_id bigint, text string")


def brute_force_contamination(text, items, window):
    words = text.split()
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in enumerate(map(str.split, items)):
        length = min(window, len(item))
        ngrams = (
            [item[i : i + length] for i in range(len(item) - length + 1)]
            if item
            else []
        )
        for start in range(len(words)):
            if words[start : start + length] in ngrams:
                matched_positions.update(range(start, start + length))
                matched_item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize("set_bytes", [10_000, 150])
def test_matches_brute_force_with_single_or_multiple_hash_sets(spark, set_bytes):
    items = [
        generate_text(-seed, seed % 9, 5) for seed in range(2, 30) if seed % 9 != 1
    ]
    texts = [generate_text(seed + 99, seed % 30, 6) for seed in range(150)]
    result_df = find_contamination(
        documents(spark, texts), make_benchmark(spark, items), 4, set_bytes
    )
    expected = {
        doc_id: brute_force_contamination(text, items, 4)
        for doc_id, text in enumerate(texts)
    }
    assert collect_by_id(result_df, "n_words", "n_hit", "item_ids") == expected


def test_matching_ignores_ascii_case_and_punctuation(spark):
    benchmark = make_benchmark(spark, ["What is the café's name?"])
    texts = [
        "Quiz: WHAT-is the\ncafé s name! Next.",
        "what is the CAFÉ's name",
        "what is",
        "the",
    ]
    docs = documents(spark, texts, 1)
    assert collect_by_id(cut_contaminated(docs, benchmark), "text") == {
        **dict(enumerate(texts)),
        0: "Quiz: Next.",
    }
    assert (
        collect_sorted_rows(drop_contaminated(docs, benchmark))
        == list(enumerate(texts))[1:]
    )


def test_handles_nulls_duplicates_and_long_text(spark):
    benchmark = make_benchmark(
        spark, [(None, "x y"), (7, "a b"), (7, "a b"), (8, None), (9, "?!")]
    )
    rows = [
        (None, "a b"),
        (1, None),
        (2, ""),
        (3, "x y"),
        (3, "x y"),
        (4, "z " * 2_000_000 + "a b"),
    ]
    result_df = find_contamination(documents(spark, rows), benchmark)
    assert collect_sorted_rows(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == [
        (None, 2, 2, [7], True),
        (1, 0, 0, [], False),
        (2, 0, 0, [], False),
        (3, 2, 2, [], True),
        (3, 2, 2, [], True),
        (4, 2_000_002, 2, [7], True),
    ]


def test_preserves_extra_columns_and_handles_empty_tables(spark):
    docs = documents(spark, ["a b", "c"])
    operator = partial(find_contamination, benchmark=make_benchmark(spark, ["a b"]))
    assert_keeps_other_columns(operator, docs, "n_hit")
    assert_handles_empty_input(operator, docs)
    assert drop_contaminated(docs, make_benchmark(spark, [])).count() == 2


def test_benchmark_overlap_matches_sql_without_shuffle(spark, corpus):
    result_df = queries.benchmark_overlap(spark, corpus)
    assert "Exchange" not in get_physical_plan(result_df)
    assert_matches_corpus_sql(result_df, corpus, queries.BENCHMARK_OVERLAP_SQL)
