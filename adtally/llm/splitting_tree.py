"""Assign blocks from several categories to shards as a full shuffle would, using only counts.

The root of a binary tree holds all shards and the exact block count of each category. Each node
samples its left child's share of blocks without replacement, which is a multivariate
hypergeometric draw (Sanders et al., "Efficient parallel random sampling", 2018). All randomness
comes from hashes, so task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.expressions import let, total

# Number of tree levels to expand between repartitions.
_LEVELS_PER_STAGE = 7
_SWAP_ROUNDS = 32


def assign_slots_to_shards(
    spark: SparkSession, quotas: Sequence[int], num_shards: int, seed: int
) -> DataFrame:
    """Return the ``shard`` of each ``slot``. Slots are numbered from 0 across the quotas in order.

    Shard sizes differ by at most one slot.
    """
    base_size, remainder = divmod(sum(quotas), num_shards)

    def count_slots_before(shard: Column) -> Column:
        return shard * base_size + F.least(shard, F.lit(remainder))

    start_shard, end_shard, counts, starts = map(
        F.col, ("shard", "end_shard", "counts", "starts")
    )
    mid_shard = F.shiftright(start_shard + end_shard + 1, 1)

    def split_node(left_counts: Column) -> Column:
        right_counts = F.zip_with(
            counts, left_counts, lambda count, left_count: count - left_count
        )
        right_starts = F.zip_with(
            starts, left_counts, lambda start, left_count: start + left_count
        )
        return F.array(
            _make_node(start_shard, mid_shard, left_counts, starts),
            _make_node(mid_shard, end_shard, right_counts, right_starts),
        )

    left_size = count_slots_before(mid_shard) - count_slots_before(start_shard)
    key = F.xxhash64(F.lit(seed), start_shard, end_shard)
    children = F.inline(
        let(multivariate_hypergeometric(counts, left_size, key), split_node)
    )
    slot_offsets = list(accumulate(quotas, initial=0))[:-1]
    nodes = spark.range(1, numPartitions=1).select(
        F.inline(
            F.array(
                _make_node(
                    F.lit(0),
                    F.lit(num_shards),
                    F.lit(list(quotas)),
                    F.lit(slot_offsets),
                )
            )
        )
    )
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = nodes.select(children).where(start_shard < end_shard)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(spark.sparkContext.defaultParallelism, "shard")
    slot_ranges = nodes.select(
        "shard", F.inline(F.arrays_zip("starts", "counts"))
    ).where(counts > 0)
    return slot_ranges.select(
        "shard", F.explode(F.sequence(starts, starts + counts - 1)).alias("slot")
    )


def multivariate_hypergeometric(counts: Column, draws: Column, key: Column) -> Column:
    """Sample ``draws`` items without replacement and return the count for each category."""

    def make_state(
        remaining_draws: Column, population: Column, sampled_counts: Column
    ) -> Column:
        return F.struct(
            remaining_draws.alias("due"),
            population.alias("pool"),
            sampled_counts.alias("taken"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        remaining_draws = acc["due"]
        population = acc["pool"]
        sampled_counts = acc["taken"]
        sample = _sample_hypergeometric(
            population, count, remaining_draws, F.xxhash64(key, F.size(sampled_counts))
        )
        return let(
            sample,
            lambda n: make_state(
                remaining_draws - n,
                population - count,
                F.concat(sampled_counts, F.array(n)),
            ),
        )

    initial_state = make_state(
        draws.cast("bigint"), total(counts), F.array().cast("array<bigint>")
    )
    return F.aggregate(counts, initial_state, sample_category)["taken"]


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map an index through a keyed permutation of 0 to ``size`` - 1, without sorting.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012).
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - position, size)
        should_swap = F.xxhash64(key, round_number, F.greatest(position, partner)) < 0
        return F.when(should_swap, partner).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SWAP_ROUNDS)), index.cast("bigint"), swap_or_not
    )


def _make_node(
    start_shard: Column, end_shard: Column, counts: Column, starts: Column
) -> Column:
    return F.struct(start_shard, end_shard, counts, starts).cast(
        "struct<shard: bigint, end_shard: bigint, counts: array<bigint>, starts: array<bigint>>"
    )


def _sample_hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample from a hypergeometric distribution using the Gumbel-max trick.

    Log weights are accumulated from the probability ratios of consecutive outcomes. Outcomes more
    than ``max_deviation`` from the mean are skipped, being rarer than a 64-bit hash can represent.
    """
    mean = draws.cast("double") * successes / F.greatest(population, F.lit(1))
    max_deviation = 10 * F.sqrt(mean) + 20
    low = F.greatest(
        F.lit(0), draws + successes - population, F.ceil(mean - max_deviation)
    )
    high = F.least(draws, successes, F.floor(mean + max_deviation))

    def make_state(
        log_weight: Column, score: Column, outcome: Column, *other_candidates: Column
    ) -> Column:
        candidate = F.struct(score.alias("score"), outcome.alias("outcome"))
        best = (
            F.greatest(candidate, *other_candidates) if other_candidates else candidate
        )
        return F.struct(log_weight.alias("log_weight"), best.alias("best"))

    def score_outcome(acc: Column, outcome: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, outcome), 12) + 0.5) / 2**52
        x = outcome.cast("double")
        log_weight = acc["log_weight"]
        ratio = (
            (successes - x)
            * (draws - x)
            / ((x + 1) * (population - successes - draws + x + 1))
        )
        score = log_weight - F.log(-F.log(uniform))
        return make_state(log_weight + F.log(ratio), score, outcome, acc["best"])

    initial_state = make_state(F.lit(0.0), F.lit(float("-inf")), low)
    return F.aggregate(F.sequence(low, high), initial_state, score_outcome)["best"][
        "outcome"
    ]
