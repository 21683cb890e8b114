"""Tests for the suffix array and line deduplication against brute-force implementations."""

import random
from os.path import commonprefix

import pytest

from adtally.llm import queries
from adtally.llm.line_dedup import remove_repeated_lines, find_repeated_line_runs
from adtally.llm.suffix_array import suffix_array
from tests.llm.support import (
    assert_handles_empty_input,
    assert_keeps_other_columns,
    assert_matches_corpus_sql,
    collect_by_id,
    documents,
)
from tests.support.compare import collect_sorted_rows

LONG_LINE = "a line that is long enough to be deleted by itself"


def brute_force_line_dedup(texts, min_lines, long_line_chars):
    suffixes, removed_by_doc = [], {}
    for doc_id, text in enumerate(texts):
        non_blank = [
            (n, line.strip())
            for n, line in enumerate(text.split("\n"), 1)
            if line.strip()
        ]
        removed_lines = set()
        for start in range(len(non_blank)):
            suffix = [line for _, line in non_blank[start:]]
            run_length = max(
                (len(commonprefix([suffix, earlier])) for earlier in suffixes),
                default=0,
            )
            if run_length < min_lines:
                run_length = min(run_length, len(suffix[0]) >= long_line_chars)
            removed_lines.update(
                line_no for line_no, _ in non_blank[start : start + run_length]
            )
            suffixes.append(suffix)
        removed_by_doc[doc_id] = sorted(removed_lines)
    return removed_by_doc


def test_suffix_array_and_lcp_match_naive_sort(spark, as_if_huge):
    rng = random.Random(0)
    sequences = [
        rng.choices([0, 1, 2], [8, 2, 1], k=rng.randint(1, 30)) for _ in range(25)
    ]
    rows, suffixes = [], []
    for sequence_id, sequence in enumerate(
        [*sequences, sequences[0], sequences[1][2:], [0] * 29]
    ):
        start = 100 * sequence_id
        for offset, symbol in enumerate(sequence):
            rows.append((start + offset, start, start + len(sequence), symbol))
            suffixes.append((sequence[offset:], start + offset))
    suffixes.sort()
    expected = {
        position: (index, len(commonprefix([suffix, prev_suffix])))
        for index, ((suffix, position), (prev_suffix, _)) in enumerate(
            zip(suffixes, [([], 0), *suffixes]), 1
        )
    }
    symbols = spark.createDataFrame(
        rows, "position long, first long, end long, symbol long"
    )
    assert (
        collect_by_id(suffix_array(symbols), "index", "lcp", key="position") == expected
    )


@pytest.mark.parametrize("min_lines", [1, 3])
def test_matches_brute_force(spark, as_if_huge, min_lines):
    rng = random.Random(min_lines)
    line_pool = [*"abcde", " a\r", "", LONG_LINE, LONG_LINE + "!"]
    texts = [
        "\n".join(rng.choice([*line_pool, f"own {rng.random()}"]) for _ in range(i % 9))
        for i in range(90)
    ]
    actual = collect_by_id(
        remove_repeated_lines(documents(spark, texts), min_lines),
        "removed_lines",
        "text",
    )
    for doc_id, removed in brute_force_line_dedup(texts, min_lines, 40).items():
        lines = enumerate(texts[doc_id].split("\n"), 1)
        assert actual[doc_id] == (
            removed,
            "\n".join(line for n, line in lines if n not in removed),
        )


def test_removes_single_short_duplicate_lines_unless_trivial(spark, tmp_path):
    # The footer and the other lines are synthetic test data.
    texts = [f"All rights reserved.\nown {n}\n}}\nmore {n}\n1." for n in range(25)]
    texts += [
        "Seen twice\nfirst\n目次",
        "目次\nsecond\n Seen twice",
        "-" * 40,
        "-" * 40,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    removed = collect_by_id(
        queries.deduplicated_lines(spark, str(tmp_path)), "removed_lines"
    )
    assert removed == dict(enumerate([[], *[[1]] * 24, [], [1, 3], [], [1]]))


def test_keeps_adjacent_trivial_line_when_run_is_below_min_lines(spark):
    result = remove_repeated_lines(documents(spark, ["end\n}", "end\n}"]), min_lines=3)
    assert collect_by_id(result, "text") == {0: "end\n}", 1: "}"}


def test_reports_maximal_runs_with_their_first_occurrence(spark):
    docs = documents(spark, ["x\na\nb\nc", "a\n\nb\nc\ny", "z\nw\na\nb\nc\nv", "c"])
    assert collect_sorted_rows(find_repeated_line_runs(docs)) == [
        (1, 1, 3, 3, 0, 2),
        (2, 3, 3, 3, 0, 2),
    ]


def test_handles_nulls_duplicates_and_long_text(spark):
    long_text = "\n".join(map(str, range(100_000)))
    rows = [
        (None, f"{LONG_LINE}\n"),
        (1, LONG_LINE),
        (1, LONG_LINE),
        (2, None),
        (3, ""),
        (4, f"{long_text}\n{LONG_LINE}"),
    ]
    assert collect_sorted_rows(remove_repeated_lines(documents(spark, rows))) == [
        (None, "", 2, [1], True),
        (1, LONG_LINE, 1, [], False),
        (1, LONG_LINE, 1, [], False),
        (2, None, 0, [], False),
        (3, "", 0, [], False),
        (4, long_text, 100_001, [100_001], False),
    ]


def test_preserves_other_columns_and_handles_empty_input(spark):
    docs = documents(spark, [LONG_LINE, LONG_LINE])
    assert_keeps_other_columns(remove_repeated_lines, docs, "n_lines")
    assert_handles_empty_input(remove_repeated_lines, docs)


def test_query_matches_reference_sql(spark, corpus):
    result = queries.deduplicated_lines(spark, corpus)
    assert_matches_corpus_sql(result, corpus, queries.DEDUPLICATED_LINES_SQL)
