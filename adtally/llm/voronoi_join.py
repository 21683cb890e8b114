"""Exact Jaccard similarity self-join of sets using recursive Voronoi partitioning.

Based on Silva and Reed, "Exploiting MapReduce-based similarity joins", 2012. Spark splits regions
that are too large for one task, level by level, and tasks split the rest locally in the same way
(see ``regions``). A cluster of near-duplicates is too dense for any window to separate, so it is
divided into resident-by-target tiles that are joined in parallel. Links are counted and merged
within each task and never materialized as pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrays import list_array
from adtally.llm.regions import PIVOT_COUNT, JaccardSpace, join_region
from adtally.operators.balancing import get_write_partition_count
from adtally.operators.joins import choose_join_strategy
from adtally.operators.ordering import top_n_per_group
from adtally.storage.scratch import materialize_to_scratch
from adtally.storage.shipping import ship_package

# Split a region if it exceeds this many shingles or the average load per task.
REGION_SHINGLES = 1 << 20
# Regions with fewer shingles than this are not worth splitting.
_FEW_SHINGLES = 1 << 14
# Minimum load counted per set, in shingles. This also bounds the number of sets in a region.
_LEAST_LOAD = 32

_SET = ["set_id", "copies", "shingles"]
_MEMBER = ["region", *_SET, "is_resident", "is_target"]
_FOUND_SCHEMA = "set_id binary, root binary, n_links bigint"
_PLACED_SCHEMA = (
    "region bigint, set_id binary, copies bigint, shingles array<bigint>, is_resident boolean, "
    "home bigint, windows array<bigint>, linked_pivots array<binary>"
)


def voronoi_join(
    sets: DataFrame,
    threshold: Fraction,
    count_links: bool = True,
    region_shingles: int = REGION_SHINGLES,
) -> DataFrame:
    """Find all links within each ``region`` of distinct sets (``set_id``, ``copies``, ``shingles``).

    Returns one or more rows per linked set. Each row maps the set to a ``root`` in its connected
    component, and the rows' ``n_links`` sum to the total ``copies`` of its neighbours. If
    ``count_links`` is false, those sums are meaningless, and sets in a dense cluster that are all
    linked to one pivot are not compared with each other.
    """
    ship_package(sets.sparkSession)
    initial_flags = {"is_resident": F.lit(True), "is_target": F.lit(True)}
    members = materialize_to_scratch(
        sets.withColumns(initial_flags).select(_MEMBER), "members"
    )
    num_tasks = get_write_partition_count(sets.sparkSession)
    load_per_task = (members.agg(_sum_shingle_load()).first()[0] or 0) // num_tasks
    capacity = min(region_shingles, max(load_per_task, _FEW_SHINGLES))
    partitioner = _RegionPartitioner(threshold, capacity, region_shingles, num_tasks)

    def join_group(region: pa.Table) -> pa.Table:
        return _join_region_locally(region.sort_by("set_id"), threshold)

    region_dfs, core_link_dfs = [], []
    for small_regions, dense_regions in partitioner.levels(members):
        region_dfs.append(small_regions)
        if dense_regions is not None:
            if not count_links:
                dense_regions, core_links = _prune_core_pairs(dense_regions)
                core_link_dfs.append(core_links)
            region_dfs.append(partitioner.tiles(dense_regions))
    # A dense region's tiles have consecutive IDs, so modulo partitioning spreads them evenly.
    join_results = (
        reduce(DataFrame.unionByName, region_dfs)
        .withColumn("task", F.pmod("region", num_tasks).cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", "region")
        .applyInArrow(join_group, _FOUND_SCHEMA)
    )
    return reduce(DataFrame.unionByName, core_link_dfs, join_results)


class _RegionPartitioner:
    """Splits regions to a target ``capacity`` in shingles, or failing that to an upper ``limit``."""

    def __init__(self, threshold: Fraction, capacity: int, limit: int, num_tasks: int):
        self._threshold = threshold
        self._capacity = capacity
        self._limit = limit
        # Once every task is busy, smaller tiles would only increase replication.
        self._enough_strips = math.isqrt(2 * num_tasks) + 1

    def levels(
        self, members: DataFrame
    ) -> Iterator[tuple[DataFrame, DataFrame | None]]:
        """For each level, yield regions that fit in a task and dense ones that cannot be split."""
        while True:
            loads = members.groupBy("region").agg(
                F.ceil(_sum_shingle_load() / self._capacity).alias("chunks"),
                F.count_if("is_resident").alias("residents"),
            )
            oversized = _materialize_regions(loads.where("chunks > 1"))
            if oversized.isEmpty():
                yield members, None
                return
            placed = materialize_to_scratch(
                self._place(self._shed(members.join(oversized, "region"))), "placed"
            )
            splittable = _materialize_regions(_find_regions_worth_splitting(placed))
            dense_regions = placed.join(splittable, "region", "anti").withColumn(
                "is_target", F.lit(True)
            )
            yield members.join(oversized, "region", "anti"), dense_regions
            if splittable.isEmpty():
                return
            members = materialize_to_scratch(
                _children(placed.join(splittable, "region")), "members"
            )

    def tiles(self, dense_regions: DataFrame) -> DataFrame:
        """Split dense regions into tiles that cover each resident-target pair exactly once."""

        def count_blocks(load: Column) -> Column:
            preferred_count = F.least(
                F.ceil(load / self._capacity), F.lit(self._enough_strips)
            )
            return F.greatest(preferred_count, F.ceil(load / self._limit))

        is_resident = F.col("is_resident")
        is_target = F.col("is_target")
        rows, columns, tile = map(F.col, ("rows", "columns", "tile"))
        loads = dense_regions.groupBy("region").agg(
            _sum_shingle_load(is_resident).alias("own"),
            _sum_shingle_load(is_target).alias("sought"),
        )
        grid_shapes = loads.where("own > 0 AND sought > 0").select(
            "region",
            count_blocks(F.col("own")).alias("rows"),
            count_blocks(F.col("sought")).alias("columns"),
        )
        row = F.pmod(F.hash("set_id"), rows)
        column = F.pmod(F.hash("set_id"), columns)
        column_tiles = F.sequence(column, rows * columns - 1, columns)
        row_tiles = F.sequence(row * columns, (row + 1) * columns - 1)
        combined_tiles = F.array_union(column_tiles, row_tiles)
        assigned_tiles = (
            F.when(~is_target, row_tiles)
            .when(is_resident, combined_tiles)
            .otherwise(column_tiles)
        )
        return (
            dense_regions.join(_materialize_regions(grid_shapes), "region")
            .withColumn("tile", F.explode(assigned_tiles))
            .select(
                (F.shiftright(F.xxhash64("region"), 1) + tile).alias("region"),
                *_SET,
                (is_resident & (tile - tile % columns == row * columns)).alias(
                    "is_resident"
                ),
                (is_target & (tile % columns == column)).alias("is_target"),
            )
        )

    def _shed(self, members: DataFrame) -> DataFrame:
        """Drop sets with too many shingles unique within their region to reach the threshold."""
        unique_counts = (
            members.select("region", "set_id", F.explode("shingles").alias("shingle"))
            .groupBy("region", "shingle")
            .agg(F.count("*").alias("holders"), F.min("set_id").alias("set_id"))
            .where("holders = 1")
            .groupBy("region", "set_id")
            .agg(F.count("*").alias("private"))
        )
        numerator, denominator = self._threshold.as_integer_ratio()
        size = F.size("shingles").cast("bigint")
        can_link = (
            denominator * (size - F.coalesce("private", F.lit(0))) >= numerator * size
        )
        members_with_counts = members.join(
            unique_counts.hint("shuffle_hash"), ["region", "set_id"], "left"
        )
        return members_with_counts.where(can_link).drop("private")

    def _place(self, members: DataFrame) -> DataFrame:
        """Assign child regions by pivot distance, replicating a region's pivots to each chunk."""
        threshold = self._threshold

        def assign_chunk(chunk: pa.Table) -> pa.Table:
            return _assign_child_regions(chunk.sort_by("set_id"), threshold)

        member_hash = F.xxhash64("region", "set_id")
        # Pre-sample residents so that only a small multiple of PIVOT_COUNT is shuffled for ranking.
        is_candidate = F.pmod(member_hash, F.col("residents") + 1) < 4 * PIVOT_COUNT
        candidates = members.where(F.col("is_resident") & is_candidate)
        pivots = top_n_per_group(
            candidates, "pivot", PIVOT_COUNT, [member_hash], ["region"]
        )
        chunk_ids = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
        return (
            members.withColumn("chunk", F.pmod(member_hash, "chunks"))
            .unionByName(
                pivots.withColumn("chunk", chunk_ids), allowMissingColumns=True
            )
            .groupBy("region", "chunk")
            .applyInArrow(assign_chunk, _PLACED_SCHEMA)
        )


def _sum_shingle_load(condition: Column | bool = True) -> Column:
    return F.sum(
        F.when(F.lit(condition), F.greatest(F.size("shingles"), F.lit(_LEAST_LOAD)))
    )


def _materialize_regions(rows: DataFrame) -> DataFrame:
    """Materialize a region table, adding a broadcast hint if its measured size is small enough."""
    materialized = materialize_to_scratch(rows, "regions")
    return materialized.hint(choose_join_strategy(materialized))


def _explode_child_regions(placed: DataFrame) -> DataFrame:
    exploded = placed.withColumn("child", F.explode("windows"))
    return exploded.withColumn("is_resident", F.expr("is_resident AND child = home"))


def _children(placed: DataFrame) -> DataFrame:
    child_columns = {"region": F.xxhash64("region", "child"), "is_target": F.lit(True)}
    return _explode_child_regions(placed).withColumns(child_columns).select(_MEMBER)


def _find_regions_worth_splitting(placed: DataFrame) -> DataFrame:
    """Return the regions where splitting more than halves the number of resident-target pairs."""
    return (
        _explode_child_regions(placed)
        .groupBy("region", "child")
        .agg(
            F.count_if("is_resident").cast("double").alias("residents"),
            F.count("*").alias("targets"),
            F.count_if(F.expr("child = home")).alias("at_home"),
        )
        .groupBy("region")
        .agg(
            F.expr(
                "2 * sum(residents * targets) < sum(residents) * sum(at_home)"
            ).alias("gains")
        )
        .where("gains")
        .select("region")
    )


def _prune_core_pairs(dense_regions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Link each dense region's *core* to a common root and skip comparisons within the core.

    The core consists of the neighbours of the pivot with the most links. Other residents are still
    compared with all targets. A non-resident may be in the core of its home region and skipped
    there, so core residents are compared with non-residents outside the core in a separate region.
    """
    top_pivots = (
        dense_regions.select("region", F.explode("linked_pivots").alias("root"))
        .groupBy("region", "root")
        .count()
        .groupBy("region")
        .agg(F.max_by("root", "count").alias("root"))
    )
    in_core = F.coalesce(F.array_contains("linked_pivots", F.col("root")), F.lit(False))
    members_with_root = dense_regions.join(
        _materialize_regions(top_pivots), "region", "left"
    )
    is_resident = F.col("is_resident")
    border_regions = members_with_root.where(is_resident == in_core).withColumns(
        {"region": F.xxhash64("region", F.lit("border")), "is_target": ~is_resident}
    )
    return (
        members_with_root.withColumn("is_resident", is_resident & ~in_core).unionByName(
            border_regions
        ),
        members_with_root.where(in_core).select(
            "set_id", "root", F.lit(0).alias("n_links")
        ),
    )


def _assign_child_regions(chunk: pa.Table, threshold: Fraction) -> pa.Table:
    is_pivot = chunk["pivot"].is_valid().to_numpy()
    pivot_indices = np.flatnonzero(is_pivot)
    set_indices = np.flatnonzero(~is_pivot)
    space = JaccardSpace(chunk["shingles"].combine_chunks(), threshold)
    distances, is_linked = space.compare(set_indices, pivot_indices)
    home_regions, window_mask = space.place(distances)
    (window_rows, child_indices), (linked_rows, linked_pivots) = np.nonzero(
        window_mask
    ), np.nonzero(is_linked)
    linked_pivot_ids = (
        chunk["set_id"].combine_chunks().take(pivot_indices[linked_pivots])
    )
    return (
        chunk.select(["region", *_SET, "is_resident"])
        .take(set_indices)
        .append_column("home", pa.array(home_regions))
        .append_column(
            "windows",
            list_array(window_rows, pa.array(child_indices), len(set_indices)),
        )
        .append_column(
            "linked_pivots", list_array(linked_rows, linked_pivot_ids, len(set_indices))
        )
    )


def _join_region_locally(region: pa.Table, threshold: Fraction) -> pa.Table:
    space = JaccardSpace(region["shingles"].combine_chunks(), threshold)
    residents, targets = (
        np.flatnonzero(region[name]) for name in ("is_resident", "is_target")
    )
    link_counts, roots = join_region(
        space, residents, targets, region["copies"].to_numpy()
    )
    linked_indices = np.flatnonzero(
        (link_counts > 0) | (roots != np.arange(len(roots)))
    )
    set_ids = region["set_id"]
    return pa.table(
        {
            "set_id": set_ids.take(linked_indices),
            "root": set_ids.take(roots[linked_indices]),
            "n_links": link_counts[linked_indices],
        }
    )
