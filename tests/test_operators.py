"""Test the generic operators against plain Python on small and skewed inputs."""

import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtally.operators import filters, joins, merging, ordering, sampling
from adtally.operators.balancing import suggest_partition_count
from adtally.operators.components import connected_components
from adtally.operators.fuzzy import edit_distance_join
from adtally.operators.neighbours import cosine_neighbours
from adtally.schema import UnknownFieldError
from adtally.session import overridden
from tests.support.brute_force import edit_distance
from tests.support.builders import ad_rows
from tests.support.compare import (
    get_physical_plan,
    collect_sorted_rows,
    collect_sorted_values,
)


@pytest.fixture(scope="module")
def skewed():
    """Return (group, id, amount) rows skewed towards one hot group."""
    rng = random.Random(1)
    groups = ["hot"] * 12 + ["", None, "cold"]
    return [
        (rng.choice(groups), id_, rng.randrange(-3, 9))
        for id_ in rng.sample(range(900), 600)
    ]


@pytest.fixture
def skewed_rows(spark, skewed):
    return spark.createDataFrame(skewed, "group string, id bigint, amount int")


def max_partition_share(df):
    counts = collect_sorted_values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(counts) / sum(counts)


class TestFilters:
    def test_in_list_and_not_in_list_are_complementary(self, spark, either_size):
        df = spark.createDataFrame([("a",), ("a",), ("A",), (None,)], "name string")
        lookup_df = spark.createDataFrame([("a",), ("a",), (None,)], "name string")
        name = F.col("name")
        assert collect_sorted_values(
            filters.filter_in_list(df, name, lookup_df), "name"
        ) == ["a", "a"]
        assert collect_sorted_values(
            filters.filter_not_in_list(df, name, lookup_df), "name"
        ) == [None, "A"]
        flagged_df = filters.flag_in_list(df, "listed", name, lookup_df)
        assert collect_sorted_rows(flagged_df) == [
            (None, False),
            ("A", False),
            ("a", True),
            ("a", True),
        ]

    def test_filter_month_includes_first_and_last_day(self, spark):
        days = ["2016-01-31", "2016-02-01", "2016-02-29", "2016-03-01", None]
        df = ad_rows(spark, *({"report_date": day} for day in days))
        assert collect_sorted_values(filters.filter_month(df, "2016-02"), "row_id") == [
            2,
            3,
        ]

    @pytest.mark.parametrize("month", ["January", "2015-13", "2015-1", 2015])
    def test_filter_month_rejects_malformed_month(self, skewed_rows, month):
        with pytest.raises(ValueError, match="YYYY-MM"):
            filters.filter_month(skewed_rows, month)

    def test_filter_equal_rejects_unknown_column(self, skewed_rows):
        with pytest.raises(UnknownFieldError, match="GROUP"):
            filters.filter_equal(skewed_rows, "GROUP", "hot")


class TestJoins:
    def test_broadcasts_only_below_size_threshold(self, skewed_rows, configure):
        assert joins.choose_join_strategy(skewed_rows) == "broadcast"
        configure({joins.BROADCAST_BYTES_SETTING: 10_000})
        assert joins.choose_join_strategy(skewed_rows) == "merge"

    def test_group_aggregates_include_null_key(self, skewed, skewed_rows, either_size):
        sizes = Counter(group for group, _, _ in skewed)
        counted_df = joins.with_group_aggregates(
            skewed_rows, ["group"], F.count("*").alias("size")
        )
        expected = sorted((id_, sizes[group]) for group, id_, _ in skewed)
        assert collect_sorted_rows(counted_df, "id", "size") == expected

    def test_range_join_spreads_large_range_across_partitions(self, spark, as_if_huge):
        df = spark.range(1, 1001).withColumn("file", F.expr("id div 5000"))
        ranges_df = spark.createDataFrame([(0, 1000)], "file bigint, size bigint")
        joined_df = joins.range_join(
            df, ranges_df, ["file"], "id", (F.lit(1), F.col("size"))
        )
        assert collect_sorted_values(joined_df, "id") == list(range(1, 1001))
        assert max_partition_share(joined_df) < 0.4


class TestBalancing:
    def test_balanced_scan_needs_no_repartition(self, spark):
        partition_sizes_df = spark.range(900).selectExpr(
            "if(id = 0, 10000000, 1000000) AS rows"
        )
        assert suggest_partition_count(partition_sizes_df) is None

    def test_suggests_repartition_for_skewed_partition(self, spark):
        partition_sizes_df = spark.range(401).selectExpr(
            "if(id = 0, 600000000, 1000000) AS rows"
        )
        assert suggest_partition_count(partition_sizes_df) == 1000

    def test_suggests_repartition_for_many_small_partitions(self, spark):
        assert (
            suggest_partition_count(spark.range(100_000).selectExpr("10000 AS rows"))
            == 1000
        )


class TestOrdering:
    def test_running_total_crosses_range_partitions(
        self, skewed, skewed_rows, either_size
    ):
        expected = []
        for group in {row[0] for row in skewed}:
            ids, amounts = zip(
                *sorted((row[1:] for row in skewed if row[0] == group), reverse=True)
            )
            for row_no, (id_, running_total) in enumerate(
                zip(ids, accumulate(amounts)), start=1
            ):
                expected.append((id_, row_no, running_total, sum(amounts)))
        totals_df = ordering.with_running_total(
            skewed_rows, "amount", [F.desc("id")], ["group"]
        )
        assert collect_sorted_rows(
            totals_df, "id", "row_no", "running_total", "group_total"
        ) == sorted(expected)

    def test_lag_crosses_range_partitions(self, skewed, skewed_rows, as_if_huge):
        expected = []
        for group in {row[0] for row in skewed}:
            ids = sorted(id_ for name, id_, _ in skewed if name == group)
            expected += zip(ids, [None, *ids])
        lagged_df = ordering.with_lag(skewed_rows, "id", ["group"])
        assert collect_sorted_rows(lagged_df, "id", "previous") == sorted(expected)

    def test_global_row_number_avoids_single_partition(
        self, skewed, skewed_rows, as_if_huge
    ):
        numbered_df = ordering.with_row_number(skewed_rows, "n", ["id"])
        ids = sorted(id_ for _, id_, _ in skewed)
        assert collect_sorted_rows(numbered_df, "n", "id") == list(
            enumerate(ids, start=1)
        )
        assert "SinglePartition" not in get_physical_plan(numbered_df)

    def test_ties_share_a_rank(self, skewed, skewed_rows, as_if_huge):
        ranked_df = ordering.with_rank(skewed_rows, "rank", [F.desc("amount")])
        amounts = [amount for _, _, amount in skewed]
        expected = [
            (amount, 1 + sum(other > amount for other in amounts)) for amount in amounts
        ]
        assert collect_sorted_rows(ranked_df, "amount", "rank") == sorted(expected)

    def test_top_n_per_group_applies_limit_before_shuffle(self, skewed_rows):
        top_df = ordering.top_n_per_group(skewed_rows, "rank", 2, ["id"], ["group"])
        assert collect_sorted_values(top_df, "rank") == [1, 1, 1, 1, 2, 2, 2, 2]
        assert "row_number(), 2, Partial" in get_physical_plan(top_df)


class TestMerging:
    def test_upsert_keeps_entire_row_of_latest_version(self, spark, either_size):
        target_df = ad_rows(
            spark,
            {"row_id": 5, "market": None, "clicks": 9},
            {"row_id": 6, "market": "Beta"},
            {"row_id": 7, "market": "Untouched"},
        )
        updates_df = ad_rows(
            spark,
            *[{"row_id": 8, "market": None, "clicks": None, "media_cost": "2.5"}] * 2,
            {"row_id": 9, "market": "Beta", "loaded_at": "2015-01-01"},
            {"row_id": 1, "market": ""},
        )
        merged_df = merging.upsert_latest(
            target_df, updates_df, ["market"], ["loaded_at", "row_id"]
        )
        assert merged_df.dtypes == target_df.dtypes
        assert collect_sorted_rows(
            merged_df, "row_id", "market", "clicks", "media_cost"
        ) == [
            (1, "", 0, 1),
            (6, "Beta", 0, 1),
            (7, "Untouched", 0, 1),
            (8, None, None, Decimal("2.5")),
        ]

    def test_upsert_bounds_partition_size_with_hot_key(self, spark):
        target_df = spark.range(2000).selectExpr("id AS key", "0L AS version")
        updates_df = spark.range(1000, 6000).selectExpr(
            "if(id < 3000, id, 0) AS key", "id AS version"
        )
        merged_df = merging.upsert_latest(
            target_df, updates_df, ["key"], ["version"], rows_per_task=300
        )
        other_rows = [(key, key if key >= 1000 else 0) for key in range(1, 3000)]
        assert collect_sorted_rows(merged_df) == [(0, 5999), *other_rows]
        assert (
            max(
                collect_sorted_values(
                    merged_df.groupBy(F.spark_partition_id()).count(), "count"
                )
            )
            <= 300
        )


class TestSampling:
    def test_exact_sample_is_uniform_and_independent_of_partitioning(self, spark):
        df = spark.range(10_000)
        sampled_ids = collect_sorted_values(
            sampling.sample_exact(df, ["id"], 750), "id"
        )
        assert len(set(sampled_ids)) == 750
        assert all(
            45 <= count <= 105
            for count in Counter(id_ // 1000 for id_ in sampled_ids).values()
        )
        assert (
            collect_sorted_values(
                sampling.sample_exact(df.repartition(7), ["id"], 750), "id"
            )
            == sampled_ids
        )
        assert (
            collect_sorted_values(sampling.sample_exact(df, ["id"], 750, seed=1), "id")
            != sampled_ids
        )

    def test_exact_sample_returns_all_rows_of_small_input(self, spark):
        assert collect_sorted_values(
            sampling.sample_exact(spark.range(3), ["id"]), "id"
        ) == [0, 1, 2]

    def test_sample_per_group_ignores_duplicates(
        self, skewed, skewed_rows, either_size
    ):
        def collect_sample(df):
            return collect_sorted_rows(
                sampling.sample_per_group(df, "group", "id", 50),
                "group",
                "id",
                "weight",
            )

        sampled_rows = collect_sample(skewed_rows)
        assert (
            collect_sample(skewed_rows.union(skewed_rows.where("id < 400")))
            == sampled_rows
        )
        for group, size in Counter(group for group, _, _ in skewed).items():
            weights = [weight for name, _, weight in sampled_rows if name == group]
            assert (len(weights), sum(weights)) == (min(size, 50), pytest.approx(size))

    def test_is_sampled_selects_exact_sample_size(self, spark):
        df = spark.range(1, 120).withColumn(
            "position", F.expr("explode(sequence(1, id))")
        )
        is_sampled = sampling.is_sampled(
            F.col("id"), F.col("position"), F.col("id"), size=10
        )
        counts = collect_sorted_rows(df.where(is_sampled).groupBy("id").count())
        assert counts == [(count, min(count, 10)) for count in range(1, 120)]

    def test_is_sampled_selects_positions_uniformly(self, spark):
        df = spark.range(7000).withColumn("position", F.expr("explode(sequence(1, 7))"))
        is_sampled = sampling.is_sampled(
            F.col("id"), F.col("position"), F.lit(7), size=3
        )
        counts = collect_sorted_values(
            df.where(is_sampled).groupBy("position").count(), "count"
        )
        assert counts == pytest.approx([3000] * 7, abs=170)


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(2).sample(range(100), 100)
    star = [(500, leaf) for leaf in range(501, 560)]
    edges = [*zip(chain, chain[1:]), *star, *star, (700, 701), (701, 700), (900, 900)]
    labels_df = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    members_df = labels_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert collect_sorted_values(members_df, "nodes") == [
        list(range(100)),
        list(range(500, 560)),
        [700, 701],
    ]


def test_connected_components_avoids_plan_explosion_on_long_chain(spark):
    labels_df = connected_components(spark.range(50_000).selectExpr("id", "id + 1"))
    assert collect_sorted_values(labels_df.groupBy("component").count(), "count") == [
        50_001
    ]


@pytest.mark.parametrize("limit", [0, 1, 2])
def test_edit_distance_join_matches_brute_force(spark, limit):
    texts = [
        "".join(text)
        for length in range(7)
        for text in product("a\U0001f4fa", repeat=length)
    ]
    texts_df = spark.createDataFrame([(text,) for text in texts], "text string")
    pairs = [
        (left, right, edit_distance(left, right))
        for left, right in product(texts, texts)
    ]
    expected = sorted(pair for pair in pairs if pair[2] <= limit)
    assert (
        collect_sorted_rows(edit_distance_join(texts_df, texts_df, limit)) == expected
    )


def test_cosine_neighbours_are_exact_when_reach_is_one(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(1, 50, (90, 9)) * (rng.random((90, 9)) < 0.4)
    vectors[:, 0] += 1
    vectors[:30] = vectors[0]
    vectors[:, 8], vectors[89] = 0, np.eye(9)[8]
    entries = [
        (int(i), int(j), int(vectors[i, j])) for i, j in zip(*np.nonzero(vectors))
    ]
    neighbours_df = cosine_neighbours(
        spark.createDataFrame(entries), count=3, reach=1, block_rows=12
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarity_matrix = unit_vectors @ unit_vectors.T - np.eye(90)
    rows = collect_sorted_rows(neighbours_df, "item", "rank", "neighbour", "similarity")
    assert [row[:2] for row in rows] == list(product(range(89), [1, 2, 3]))
    assert len({(item, neighbour) for item, _, neighbour, _ in rows}) == len(rows)
    for item, rank, neighbour, similarity in rows:
        assert similarity == pytest.approx(similarity_matrix[item, neighbour])
        assert similarity == pytest.approx(np.sort(similarity_matrix[item])[-rank])


def test_skewed_group_is_split_with_default_session_config(spark):
    session = spark.newSession()
    small_partition_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with overridden(session, small_partition_conf):
        df = session.range(0, 100_000, 1, 20).selectExpr(
            "id", "if(id % 10 > 0, -1, id) AS key"
        )
        totals_df = joins.with_group_aggregates(df, ["key"], F.sum("id").alias("total"))
        assert max_partition_share(totals_df.where("total >= id")) < 0.25
