"""Cosine nearest-neighbour search using an inverted file (IVF) index instead of a cross join.

1. Sample ``sqrt(n)`` of the ``n`` vectors as centroids. Assign each vector to the cell of its
   nearest centroid, and split large cells into blocks.
2. Search each vector's own block to get an upper bound on the distance to its neighbours.
3. Also probe the cells whose boundary lies within ``reach`` times that distance.

The default reach never misses a neighbour. A smaller value skips cells that barely overlap the
search radius. Similarities are always exact, and no task holds more than two blocks.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators import vector_blocks
from adtally.operators.joins import broadcast_if_small
from adtally.operators.ordering import top_n_per_group
from adtally.operators.sampling import sample_exact
from adtally.operators.vector_blocks import CellIndex
from adtally.storage.scratch import checkpoint
from adtally.storage.shipping import ship_package

LOSSLESS_REACH = 1.0
BLOCK_ROWS = 2000


def cosine_neighbours(
    features_df: DataFrame,
    count: int,
    reach: float = LOSSLESS_REACH,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find each item's ``count`` nearest neighbours, excluding the item itself.

    ``features_df`` has one row per item and feature, in three columns: item, feature and positive
    weight. The result has the columns ``item``, ``neighbour``, ``rank`` and ``similarity``.
    """
    ship_package(features_df.sparkSession)
    vectors_df = checkpoint(
        _build_unit_vectors(features_df.toDF("item", "feature", "weight"))
    )
    routed_df = checkpoint(
        _assign_search_blocks(*_build_index(vectors_df, block_rows), count, reach)
    )
    matches_df = _search_blocks(routed_df, count, block_rows)
    nearest_df = top_n_per_group(
        matches_df, "rank", count, [F.desc("similarity"), "neighbour"], ["item"]
    )
    return nearest_df.select("item", "neighbour", "rank", "similarity")


def _build_unit_vectors(features_df: DataFrame) -> DataFrame:
    weight = F.col("weight").cast("double")
    pair = F.struct(F.xxhash64("feature").alias("feature"), weight.alias("weight"))
    items_df = features_df.groupBy("item").agg(
        F.sort_array(F.collect_list(pair)).alias("pairs"),
        F.sqrt(F.sum(weight * weight)).alias("norm"),
    )
    return items_df.select(
        "item",
        F.col("pairs.feature").alias("features"),
        F.transform("pairs.weight", lambda value: value / F.col("norm")).alias(
            "weights"
        ),
    )


def _build_index(vectors_df: DataFrame, block_rows: int) -> tuple[DataFrame, CellIndex]:
    """Build the IVF index, assigning each vector a ``cell`` and a ``home`` block within it.

    Each centroid takes 4 kB, so the centroids for 100 million vectors take 40 MB.
    """
    sample_df = sample_exact(vectors_df, ["item"], math.isqrt(vectors_df.count()) + 1)
    centroids = vector_blocks.project_vectors(sample_df.toArrow().to_pandas())
    assigned_df = checkpoint(
        vectors_df.mapInPandas(
            lambda blocks: (
                vector_blocks.with_cell(block, centroids) for block in blocks
            ),
            vectors_df.withColumn("cell", F.lit(0)).schema,
        )
    )
    block_counts = np.zeros(len(centroids), np.int64)
    for cell, size in assigned_df.groupBy("cell").count().collect():
        block_counts[cell] = math.ceil(size / block_rows)
    first_blocks = np.cumsum(block_counts) - block_counts
    block_offset = F.pmod(F.xxhash64("item"), F.get(F.lit(block_counts), "cell"))
    home_block = F.get(F.lit(first_blocks), "cell") + block_offset
    return assigned_df.withColumn("home", home_block), CellIndex(
        centroids, first_blocks, block_counts
    )


def _assign_search_blocks(
    indexed_df: DataFrame, cell_index: CellIndex, count: int, reach: float
) -> DataFrame:
    """Add a ``blocks`` column listing the blocks to probe for each vector."""
    schema = indexed_df.drop("cell").withColumn("blocks", F.array("home")).schema
    return indexed_df.groupBy("home").applyInPandas(
        lambda block: vector_blocks.route(block, cell_index, count, reach), schema
    )


def _search_blocks(routed_df: DataFrame, count: int, block_rows: int) -> DataFrame:
    """Find each vector's top matches in every block it probes, salting hot blocks to limit skew."""
    vector_cols = ["item", "features", "weights"]
    probes_df = routed_df.select(*vector_cols, F.explode("blocks").alias("block"))
    salt_counts_df = broadcast_if_small(
        probes_df.groupBy("block").agg(
            F.ceil(F.count("*") / block_rows).alias("shifts")
        )
    )
    query_salt = F.pmod(F.hash("item"), "shifts")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("shifts") - 1))
    queries_df = probes_df.join(salt_counts_df, "block").select(
        *vector_cols, "block", query_salt.alias("shift")
    )
    candidates_df = (
        routed_df.select(*vector_cols, F.col("home").alias("block"))
        .join(salt_counts_df, "block")
        .select(*vector_cols, "block", all_salts.alias("shift"))
    )
    # Both sides derive from the same DataFrame, so re-alias to avoid ambiguous cogroup columns.
    candidates_df = candidates_df.toDF(*candidates_df.columns)
    schema = routed_df.selectExpr(
        "item", "item AS neighbour", "0D AS similarity"
    ).schema
    cogrouped = queries_df.groupBy("block", "shift").cogroup(
        candidates_df.groupBy("block", "shift")
    )
    return cogrouped.applyInPandas(
        lambda left, right: vector_blocks.find_top_matches(left, right, count), schema
    )
