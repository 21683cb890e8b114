"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from adtally.llm import queries, voronoi_join
from adtally.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from adtally.llm.regions import JaccardSpace, join_region
from adtally.llm.shingles import ShingleSets
from tests.llm.support import (
    assert_handles_empty_input,
    assert_keeps_other_columns,
    assert_matches_corpus_sql,
    collect_by_id,
    documents,
    generate_text,
)
from tests.support.compare import collect_sorted_rows, collect_sorted_values


def shingles(text, shingle_size):
    words = text.split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def find_similar_pairs(texts, shingle_size, threshold):
    shingle_sets = enumerate(shingles(text, shingle_size) for text in texts)
    pairs = combinations(shingle_sets, 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if a and len(a & b) >= threshold * len(a | b)
    ]


def brute_force_clusters(texts, shingle_size, threshold):
    components, degrees = list(range(len(texts))), [0] * len(texts)
    for i, j in find_similar_pairs(texts, shingle_size, threshold):
        degrees[i] += 1
        degrees[j] += 1
        low, high = sorted((components[i], components[j]))
        if low != high:
            components = [
                low if component == high else component for component in components
            ]
    return dict(enumerate(zip(components, degrees)))


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = [f"e{rng.randrange(50)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def make_chained_texts(count):
    """Generate sliding-window texts whose similarity graph forms a long chain."""
    words = generate_text("chain", 3 * count + 40, 10**6).split()
    return [" ".join(words[3 * i : 3 * i + 40]) for i in range(count) if i % 97 != 50]


def make_near_duplicates(count):
    return [
        apply_random_edits(generate_text("crowd", 60), seed, seed % 6)
        for seed in range(count)
    ]


@pytest.mark.parametrize("threshold", ["0.2", "0.5", "0.8", "0.9", "1"])
def test_similar_sets_of_any_size_share_a_signature(threshold):
    base_texts = [
        generate_text(size, size, 400)
        for size in (*range(1, 20), 31, 32, 33, 63, 64, 70, 128, 140)
    ]
    texts = [
        apply_random_edits(base, seed, seed % 12)
        for base in base_texts
        for seed in range(14)
    ]
    doc_indices, signatures = ShingleSets(pa.array(texts), 1).signatures(
        Fraction(threshold)
    )
    doc_signatures = [set(signatures[doc_indices == i]) for i in range(len(texts))]
    similar_pairs = find_similar_pairs(texts, 1, Fraction(threshold))
    assert similar_pairs and all(
        doc_signatures[i] & doc_signatures[j] for i, j in similar_pairs
    )


def test_recursive_region_join_is_exact_and_prunes_comparisons(monkeypatch):
    texts = make_chained_texts(700)
    comparison_counts = []
    original_compare = JaccardSpace.compare

    def counting_compare(space, sets, pivots):
        comparison_counts.append(len(sets) * len(pivots))
        return original_compare(space, sets, pivots)

    monkeypatch.setattr(JaccardSpace, "compare", counting_compare)
    space = JaccardSpace(ShingleSets(pa.array(texts), 2).as_lists(), Fraction(4, 5))
    indices = np.arange(len(texts))
    shuffled = np.random.default_rng(0).permutation(indices)
    degrees, roots = join_region(space, shuffled, indices, np.ones_like(indices))
    assert dict(enumerate(zip(roots, degrees))) == brute_force_clusters(
        texts, 2, Fraction(4, 5)
    )
    assert sum(comparison_counts) < len(texts) ** 2


@pytest.mark.parametrize("count_links", [True, False])
def test_handles_regions_and_dense_clusters_too_large_for_one_task(
    spark, monkeypatch, count_links
):
    templated = [
        f"{generate_text('template', 50)} {generate_text(seed, 12)}"
        for seed in range(30)
    ]
    texts = [
        *make_chained_texts(110),
        *make_near_duplicates(120),
        *templated,
        *(generate_text(seed, 30) for seed in range(20)),
    ]
    random.Random(0).shuffle(texts)
    split_calls = []
    original_children = voronoi_join._children
    monkeypatch.setattr(
        voronoi_join,
        "_children",
        lambda rows: split_calls.append(1) or original_children(rows),
    )
    groups = near_duplicate_groups(
        documents(spark, texts), 2, 0.8, count_links, region_shingles=1500
    )
    expected = brute_force_clusters(texts, 2, Fraction(4, 5))
    assert split_calls
    if count_links:
        assert collect_by_id(groups, "component_id", "n_links") == expected
    else:
        assert collect_by_id(groups, "component_id") == {
            doc_id: pair[0] for doc_id, pair in expected.items()
        }


def test_dense_clusters_linked_only_at_core_boundaries_form_one_component(spark):
    # Only adjacent texts in the chain are linked. Every third text has many near-duplicates.
    chain = [
        " ".join(f"w{n}" for n in range(start, start + 100))
        for start in range(0, 130, 10)
    ]
    texts = [*chain, *(f"{text} own{n}" for text in chain[::3] for n in range(60))]
    groups = near_duplicate_groups(
        documents(spark, texts), 1, 0.8, False, region_shingles=3000
    )
    expected = {
        doc_id: pair[0]
        for doc_id, pair in brute_force_clusters(texts, 1, Fraction(4, 5)).items()
    }
    actual = collect_by_id(groups, "component_id")
    assert len(set(actual.values())) == 1
    assert actual == expected


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e f g h i j", "A B c d e f g h i", "a b c d e f g x", "É", "é"]
    groups = near_duplicate_groups(documents(spark, texts), 1, 0.9)
    assert collect_by_id(groups, "component_id") == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4}


def test_handles_nulls_duplicates_and_extreme_text_lengths(spark):
    long_text = generate_text("long", 300_000)
    rows = [
        (None, "a  b"),
        (1, "a b"),
        (1, "a b"),
        (2, None),
        (3, None),
        (4, " "),
        (5, "b a"),
    ]
    docs = documents(spark, [*rows, (6, long_text), (7, f"{long_text} more")])
    columns = ("doc_id", "n_shingles", "component_id", "is_first", "n_links")
    assert collect_sorted_rows(near_duplicate_groups(docs), *columns) == [
        (None, 1, 1, False, 1),
        (1, 1, 1, True, 1),
        (1, 1, 1, True, 1),
        (2, 0, 2, True, 0),
        (3, 0, 3, True, 0),
        (4, 0, 4, True, 0),
        (5, 1, 5, True, 0),
        (6, 299_996, 6, True, 1),
        (7, 299_997, 6, False, 1),
    ]
    assert collect_sorted_values(
        drop_near_duplicates(documents(spark, rows)), "doc_id"
    ) == [1, 2, 3, 4, 5]


def test_preserves_other_columns_and_handles_empty_input(spark):
    docs = documents(spark, ["a b", "a b"])
    assert_keeps_other_columns(near_duplicate_groups, docs, "component_id")
    assert_handles_empty_input(near_duplicate_groups, docs)


def test_query_matches_reference_sql(spark, corpus):
    result = queries.similar_documents(spark, corpus)
    assert_matches_corpus_sql(result, corpus, queries.SIMILAR_DOCUMENTS_SQL)
