"""Tests for source mixing: hand-computed targets, exact quotas and splitting tree distribution."""

from collections import Counter
from functools import partial
from math import comb

import pytest
from pyspark.sql import functions as F

from adtally.llm import queries
from adtally.llm.mixing import MixConfig, assign_cyclic_weights, mix_sources, plan_mix
from adtally.llm.splitting_tree import (
    assign_slots_to_shards,
    multivariate_hypergeometric,
    permute,
)
from tests.llm.support import (
    assert_handles_empty_input,
    assert_keeps_other_columns,
    documents,
    generate_text,
)
from tests.support.compare import collect_sorted_rows, collect_sorted_values

DOCS_WITH_SOURCE_SCHEMA = "doc_id bigint, text string, source string"


def weights(spark, *rows):
    return spark.createDataFrame(rows, "source string, weight int")


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    counts = F.lit([3, 0, 5, 2]).cast("array<bigint>")
    trials = 20_000
    samples = spark.range(trials).select(
        multivariate_hypergeometric(counts, F.lit(4), F.col("id"))
    )
    observed = Counter(tuple(row[0]) for row in samples.collect())
    assert len(observed) == 11
    for (a, b, c, d), frequency in observed.items():
        probability = comb(3, a) * comb(0, b) * comb(5, c) * comb(2, d) / comb(10, 4)
        assert frequency / trials == pytest.approx(probability, abs=0.01)


def test_large_samples_have_expected_mean_and_stddev(spark):
    counts = F.lit([10**6, 3 * 10**6]).cast("array<bigint>")
    first_count = multivariate_hypergeometric(counts, F.lit(40_000), F.col("id"))[0]
    mean, stddev = (
        spark.range(400).agg(F.avg(first_count), F.stddev(first_count)).first()
    )
    assert mean == pytest.approx(10_000, abs=15) and stddev == pytest.approx(
        86.2, rel=0.12
    )


def test_each_slot_is_assigned_once_and_shards_are_balanced(spark):
    assignments = collect_sorted_rows(
        assign_slots_to_shards(spark, [5000, 0, 1500, 7], 130, seed=1), "slot", "shard"
    )
    assert [slot for slot, _ in assignments] == list(range(6507))
    assert Counter(Counter(shard for _, shard in assignments).values()) == {
        50: 123,
        51: 7,
    }
    first_category_counts = Counter(
        shard for slot, shard in assignments if slot < 5000
    ).values()
    assert 25 < min(first_category_counts) < 36 and 42 < max(first_category_counts) < 50


def test_permute_is_a_pseudorandom_bijection(spark):
    for size in (1, 2, 1000):
        permuted = spark.range(size).select(
            permute(F.col("id"), F.lit(size), F.lit(7)).alias("image")
        )
        assert collect_sorted_values(permuted, "image") == list(range(size))
    assert (
        abs(
            permuted.withColumn("id", F.monotonically_increasing_id()).corr(
                "id", "image"
            )
        )
        < 0.1
    )


def test_excess_from_capped_sources_is_redistributed_repeatedly(spark, as_if_huge):
    sizes = {"a": 170, "b": 20, None: 10}
    rows = [
        (source, "w " * 10) for source, size in sizes.items() for _ in range(size // 10)
    ]
    docs = documents(
        spark,
        [(n, text, source) for n, (source, text) in enumerate(rows)],
        3,
        DOCS_WITH_SOURCE_SCHEMA,
    )
    assert collect_sorted_rows(assign_cyclic_weights(docs, (1, 2, 3))) == [
        (None, 3),
        ("a", 1),
        ("b", 2),
    ]
    plan = plan_mix(
        docs, weights(spark, ("a", 1), ("b", 1), (None, 3)), MixConfig(block_words=16)
    )
    targets = plan.documents.select("source", "source_size", "target").distinct()
    assert collect_sorted_rows(targets) == [
        (None, 10, 30),
        ("a", 170, 110),
        ("b", 20, 60),
    ]


def test_mix_of_many_sources_is_exact_shuffled_and_deterministic(spark):
    rows = [
        (n, generate_text(n, 5 + n % 7), f"s{n % 200}" if n % 3 else "hot")
        for n in range(900)
    ]
    docs = documents(spark, rows, 3, DOCS_WITH_SOURCE_SCHEMA)
    config = MixConfig(block_words=20, shards=6)
    source_weights = weights(spark, ("hot", 400), *((f"s{n}", 1) for n in range(200)))
    mixed = mix_sources(docs, source_weights, config).collect()
    total_words = sum(len(text.split()) for _, text, _ in rows)
    words_by_source = Counter()
    for row in mixed:
        assert row["text"].split() == rows[row["doc_id"]][1].split()[: row["taken"]]
        words_by_source[row["source"]] += row["taken"]
    assert words_by_source == {
        "hot": round(total_words * 2 / 3),
        **{f"s{n}": round(total_words / 600) for n in range(200)},
    }
    assert len({(row["doc_id"], row["epoch"]) for row in mixed}) == len(mixed)
    for shard in range(6):
        shard_rows = [row for row in mixed if row["shard"] == shard]
        assert [row["position"] for row in shard_rows] == list(
            range(1, len(shard_rows) + 1)
        )
        assert (
            0.4
            < sum(row["source"] == "hot" for row in shard_rows) / len(shard_rows)
            < 0.8
        )
    assert sorted(
        mix_sources(docs.repartition(7), source_weights, config).collect()
    ) == sorted(mixed)


def test_handles_nulls_duplicates_unweighted_sources_and_long_text(spark):
    long_text = "w\n" * 300_000
    rows = [
        (None, "a b", None),
        (1, "c", "x"),
        (1, "c", "x"),
        (2, None, "x"),
        (3, " ", "blank"),
    ]
    rows += [(4, "never", "unweighted"), (5, long_text, "long")]
    source_weights = weights(
        spark, (None, 1), ("x", 1), ("blank", 1), ("long", 1), ("absent", 1)
    )
    mixed = mix_sources(
        documents(spark, rows, 3, DOCS_WITH_SOURCE_SCHEMA),
        source_weights,
        MixConfig(400_006, max_epochs=2),
    )
    assert collect_sorted_rows(mixed, "doc_id", "epoch", "text") == [
        (None, 0, "a b"),
        (None, 1, "a b"),
        (1, 0, "c"),
        (1, 1, "c"),
        (5, 0, long_text),
        (5, 1, long_text[:199_999]),
    ]


def test_preserves_other_columns_and_handles_empty_input(spark):
    docs = documents(spark, [(1, "a b", "x")], 1, DOCS_WITH_SOURCE_SCHEMA)
    transform = partial(mix_sources, weights=weights(spark, ("x", 1)))
    assert_keeps_other_columns(transform, docs, "shard")
    assert_handles_empty_input(transform, docs)


def test_query_meets_target_word_count_for_every_source(spark, corpus):
    rows = queries.source_mix(spark, corpus).collect()
    assert len(rows) == queries.read_corpus_table(spark, corpus, "documents").count()
    assert all(row["taken"] <= 3 * row["size"] for row in rows)
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in rows))
    for source, target in targets.items():
        assert (
            abs(sum(row["taken"] for row in rows if row["source"] == source) - target)
            <= 0.5
        )
