"""Tests for Merkle fingerprints against a hashlib reference implementation."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from adtally.llm.merkle import (
    find_changed_paragraphs,
    tree_similarity,
    build_merkle_tree,
    with_fingerprints,
)
from tests.llm.support import (
    assert_handles_empty_input,
    assert_keeps_other_columns,
    collect_by_id,
    documents,
    generate_text,
)
from tests.support.compare import get_physical_plan

LINES = [generate_text(seed, 8) for seed in range(200)]


def compute_merkle_root(text):
    def digest(content):
        return sha256(content.encode()).hexdigest()

    sections = [""]
    for paragraph in (text or "").split("\n"):
        sections[-1] += digest(paragraph)
        if paragraph in ("", "\r") or digest(paragraph) < "2":
            sections.append("")
    return digest("".join(digest(section) for section in sections if section))


def compare(spark, *pairs):
    """Return the similarity and each side's changed paragraphs for every pair of texts."""
    trees = spark.createDataFrame(pairs, "a string, b string").select(
        build_merkle_tree("a").alias("a"), build_merkle_tree("b").alias("b")
    )
    a, b = F.col("a"), F.col("b")
    result = trees.select(
        tree_similarity(a, b),
        find_changed_paragraphs(a, b),
        find_changed_paragraphs(b, a),
    )
    return [tuple(row) for row in result.collect()]


def test_roots_match_hashlib_for_edge_cases_and_long_texts(spark):
    texts = [None, "", "\n", "a", "a ", "a\n", "a\nb", "b\na", "a\r\n\r\nb", "😀", "a"]
    texts += ["\n".join(LINES * 300), "x, " * 1_000_000]
    rows = [(i or None, text) for i, text in enumerate(texts)]
    result = with_fingerprints(documents(spark, rows))
    fingerprints = collect_by_id(result, "fingerprint")
    assert fingerprints == {doc_id: compute_merkle_root(text) for doc_id, text in rows}
    assert len(set(fingerprints.values())) == len({text or "" for text in texts})
    assert "EvalPython" not in get_physical_plan(result)


def test_tree_diff_locates_edited_paragraphs(spark):
    edited = [
        "a new first line",
        *LINES[:50],
        "rewritten",
        *LINES[51:120],
        *LINES[121:],
    ]
    [(similarity, removed, added)] = compare(
        spark, ("\n".join(LINES), "\n".join(edited))
    )
    assert (removed, added) == ([51, 121], [1, 52])
    assert 0.98 < similarity < 1


def test_inserted_paragraph_changes_one_section(spark):
    docs = documents(spark, ["\n".join(LINES), "\n".join(["inserted", *LINES])])
    before, after = collect_by_id(
        with_fingerprints(docs), "tree.sections.digest"
    ).values()
    assert len(before) > 10 and len(set(before) ^ set(after)) <= 2


def test_similarity_is_fraction_of_shared_clauses(spark):
    pairs = [
        ("same", "same"),
        (None, ""),
        ("", "x"),
        ("one, two", "one, six"),
        ("a\nb", "b\na"),
    ]
    assert [similarity for similarity, *_ in compare(spark, *pairs)] == pytest.approx(
        [1, 1, 0, 8 / 16, 4 / 6]
    )


def test_preserves_other_columns_and_handles_empty_input(spark):
    docs = documents(spark, ["a", "a"])
    assert_keeps_other_columns(with_fingerprints, docs, "tree")
    assert_handles_empty_input(with_fingerprints, docs)
