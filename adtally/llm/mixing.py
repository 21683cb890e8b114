"""Mix sources to target weights and shuffle them into shards, without running Python in tasks.

Each source's documents are shuffled and concatenated, repeating for as many epochs as its word
quota requires. That stream is split into blocks, and a document belongs to the block in which it
starts. A splitting tree determines how many blocks of each source every shard gets, a permutation
selects which ones, and each shard shuffles its own documents. Planning uses document sizes rather
than texts, and no task holds an entire source.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.expressions import integer_divide, word_count
from adtally.llm.rows import DOC_KEY, doc_key, wrap_rows, unwrap_rows
from adtally.llm.splitting_tree import assign_slots_to_shards, permute
from adtally.operators.joins import join_null_safe, choose_join_strategy
from adtally.operators.ordering import with_row_number, with_running_total
from adtally.storage.scratch import materialize_to_scratch

# The document key includes the source, because the same text may appear in several sources.
MIX_KEY = [*DOC_KEY, "source_hash"]

# Maximum number of block categories per tree node. Beyond that, sources share a category; blocks
# are permuted within a category, so each source is still distributed as in a full shuffle.
_MAX_CATEGORIES = 128
_MIN_SHARDS = 1024
_BLOCKS_PER_SHARD = 8192


class MixConfig(NamedTuple):
    """Size and sharding settings for a mix.

    ``words`` is the size of the mix and defaults to the corpus size. No source contributes more
    than ``max_epochs`` times its size. ``shards`` defaults to 1024, or more if needed to keep each
    shard within 8192 blocks.
    """

    words: int | None = None
    max_epochs: float = 3
    block_words: int = 2048
    shards: int | None = None
    seed: int = 0


class MixPlan(NamedTuple):
    """A sampling plan without the texts. ``documents`` and ``draws`` both contain ``MIX_KEY``.

    ``documents`` has each document's ``doc_id``, ``source``, ``size``, ``source_size`` and its
    source's ``target``. ``draws`` has one row per draw of a document, with ``epoch``, ``taken``
    (the number of words used), ``shard`` and ``position``.
    """

    documents: DataFrame
    draws: DataFrame


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with null last."""
    sources = with_row_number(
        docs.select("source").distinct(), "rank", [F.asc_nulls_last("source")]
    )
    weight_index = ((F.col("rank") - 1) % len(weight_cycle)).cast("int")
    return sources.select(
        "source", F.get(F.lit(list(weight_cycle)), weight_index).alias("weight")
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, recipe: MixConfig = MixConfig()
) -> DataFrame:
    """Return one row per draw, with its ``shard``, ``position``, ``epoch`` and words ``taken``.

    ``weights`` has a ``weight`` per ``source``. Words are allocated in proportion to weight, and
    any excess over a source's capacity is redistributed to the others. Each source meets its word
    target exactly, so at most one of its documents is truncated. Rows are grouped by shard and
    ordered by position, and the result is deterministic.

    Null is treated as a regular source, and sources without a positive weight contribute nothing.
    Texts without words are never drawn. Input rows are deduplicated on ``doc_id``, ``text`` and
    ``source``.
    """
    draws = plan_mix(docs, weights, recipe).draws
    shard_window = Window.partitionBy("shard").orderBy("position")
    mixed = (
        wrap_rows(docs, *_mix_key())
        .join(draws.hint("shuffle_hash"), MIX_KEY)
        .withColumn("position_before", F.lag("position", 1, 0).over(shard_window))
        .where("position <> position_before")
    )
    words = F.split("row.text", r"(?<=\S)(?=\s)")
    truncated = F.array_join(F.slice(words, 1, F.col("taken").cast("int")), "")
    text = F.when(F.col("taken") < F.col("size"), truncated).otherwise(
        F.col("row.text")
    )
    return unwrap_rows(mixed, "shard", "position", "epoch", "taken", text=text)


def plan_mix(
    docs: DataFrame, weights: DataFrame, recipe: MixConfig = MixConfig()
) -> MixPlan:
    """Build the sampling plan for ``mix_sources`` without shuffling any text."""
    if recipe.block_words < 1 or recipe.max_epochs < 0 or (recipe.shards or 0) < 0:
        raise ValueError(f"sizes must be positive: {recipe}")
    doc_sizes = docs.select(
        *_mix_key(), "doc_id", "source", word_count("text").alias("size")
    )
    doc_sizes = materialize_to_scratch(doc_sizes.distinct(), "sizes")
    sources = materialize_to_scratch(
        _with_blocks(_with_targets(doc_sizes, weights, recipe), recipe), "quotas"
    )
    shuffle_order = [F.xxhash64(F.lit(recipe.seed), *DOC_KEY), *DOC_KEY]
    hinted_sources = sources.hint(choose_join_strategy(sources))
    streams = join_null_safe(
        with_running_total(doc_sizes, "size", shuffle_order, ["source"]),
        hinted_sources,
        ["source"],
    )
    documents = join_null_safe(doc_sizes, hinted_sources, ["source"])
    return MixPlan(
        documents.select(*doc_sizes.columns, "source_size", "target"),
        _assign_shards(_generate_draws(streams, recipe), sources, recipe),
    )


def _mix_key() -> list[Column]:
    return [*doc_key(), F.xxhash64("source").alias("source_hash")]


def _with_targets(
    doc_sizes: DataFrame, weights: DataFrame, recipe: MixConfig
) -> DataFrame:
    """Compute each source's word target by water-filling.

    The level (words per unit of weight) rises until the sources with spare capacity fill the mix.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = join_null_safe(source_sizes, source_weights, ["source"], "left")
    sources = materialize_to_scratch(
        sources.withColumn("weight", F.greatest("weight", F.lit(0))), "sources"
    )
    total_words = recipe.words
    if total_words is None:
        total_words = sources.agg(F.sum("source_size")).first()[0] or 0
    weight = F.col("weight")
    capacity = F.col("source_size") * float(recipe.max_epochs)
    level, next_level = -1.0, 0.0
    while next_level > level:
        level = next_level
        is_capped = capacity <= next_level * weight
        totals = sources.agg(
            F.sum(F.when(is_capped, capacity)), F.sum(F.when(~is_capped, weight))
        )
        capped_words, uncapped_weight = totals.first()
        if uncapped_weight:
            next_level = (total_words - (capped_words or 0)) / uncapped_weight
    return sources.select(
        "source", "source_size", F.least(capacity, level * weight).alias("target")
    )


def _with_blocks(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add each source's word ``quota``, contiguous block range and category (``kind``)."""
    quota = F.round("target").cast("bigint")
    block_count = integer_divide(quota + (recipe.block_words - 1), recipe.block_words)
    source_quotas = sources.withColumns({"quota": quota, "blocks": block_count})
    return with_running_total(source_quotas, "blocks", ["source"]).select(
        *source_quotas.columns,
        (F.col("running_total") - F.col("blocks")).alias("first_block"),
        integer_divide(
            (F.col("row_no") - 1) * _MAX_CATEGORIES,
            max(sources.count(), _MAX_CATEGORIES),
        ).alias("kind"),
    )


def _generate_draws(streams: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return one row, with its block, per document occurrence starting within its source's quota."""
    start = F.col("running_total") - F.col("size")
    offset = F.col("offset")
    return (
        streams.where((F.col("size") > 0) & (start < F.col("quota")))
        .withColumn(
            "offset", F.explode(F.sequence(start, F.col("quota") - 1, "source_size"))
        )
        .select(
            *MIX_KEY,
            "size",
            "kind",
            integer_divide(offset, F.col("source_size")).cast("int").alias("epoch"),
            F.least("size", F.col("quota") - offset).alias("taken"),
            (F.col("first_block") + integer_divide(offset, recipe.block_words)).alias(
                "block"
            ),
        )
    )


def _assign_shards(
    draws: DataFrame, sources: DataFrame, recipe: MixConfig
) -> DataFrame:
    categories = sorted(
        sources.groupBy("kind").agg(F.min("first_block"), F.sum("blocks")).collect()
    )
    first_blocks = [row[1] for row in categories] or [0]
    block_counts = [row[2] for row in categories] or [0]
    shard_count = recipe.shards or max(
        _MIN_SHARDS, math.ceil(sum(block_counts) / _BLOCKS_PER_SHARD)
    )
    slots = assign_slots_to_shards(
        draws.sparkSession,
        block_counts,
        min(shard_count, sum(block_counts) or 1),
        recipe.seed,
    )
    first_block, block_count = (
        F.get(F.lit(values), F.col("kind").cast("int"))
        for values in (first_blocks, block_counts)
    )
    slot = first_block + permute(
        F.col("block") - first_block,
        block_count,
        F.xxhash64(F.lit(recipe.seed), "kind"),
    )
    draw_key = [*MIX_KEY, "epoch"]
    shuffle_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(recipe.seed), *draw_key), *draw_key
    )
    return (
        materialize_to_scratch(draws.withColumn("slot", slot), "uses")
        .join(materialize_to_scratch(slots, "slots"), "slot")
        .select(
            *draw_key,
            "size",
            "taken",
            "shard",
            F.row_number().over(shuffle_window).alias("position"),
        )
    )
