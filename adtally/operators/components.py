"""Connected components by randomised contraction.

Each pass merges every node into the node with the smallest hash among itself and its neighbours.
This removes a constant fraction of the nodes for any topology, so even a long chain takes only
a logarithmic number of passes (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). In practice, edges often point to a group's minimum node, and such star graphs
contract in one pass when ordered by node ID. Node IDs are therefore used instead of hashes for as
long as each pass halves the edge count.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.storage.scratch import materialize_to_scratch


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the ``component`` label of each ``node`` in a two-column edge list.

    Each component is labelled with one of its nodes. Nodes with only self-loops are excluded.
    """
    edges_df = edges_df.toDF("node", "neighbour")
    labels_df = edges_df.toDF("node", "component").limit(0)
    mappings = []
    seed = None
    previous_edge_count = math.inf
    while edge_count := (
        edges_df := materialize_to_scratch(_symmetrize_edges(edges_df), "links")
    ).count():
        if seed is not None or 2 * edge_count > previous_edge_count:
            seed = len(mappings)
        previous_edge_count = edge_count
        mapping_df = materialize_to_scratch(
            _assign_min_neighbour(edges_df, seed), "merges"
        )
        mappings.append(mapping_df)
        edges_df = (
            edges_df.join(mapping_df, "node")
            .join(mapping_df.toDF("neighbour", "other_component"), "neighbour")
            .select(
                F.col("component").alias("node"),
                F.col("other_component").alias("neighbour"),
            )
        )
    # Propagate labels from the smallest graph back to the largest, joining each mapping only once.
    for mapping_df in reversed(mappings):
        joined_df = mapping_df.join(
            labels_df.toDF("component", "final"), "component", "left"
        )
        labels_df = joined_df.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels_df


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.where("node <> neighbour")
        .selectExpr("stack(2, node, neighbour, neighbour, node) AS (node, neighbour)")
        .distinct()
    )


def _assign_min_neighbour(edges_df: DataFrame, seed: int | None) -> DataFrame:
    endpoints = map(F.col, ("node", "neighbour"))
    node_key, neighbour_key = (
        endpoint if seed is None else F.xxhash64(F.lit(seed), endpoint)
        for endpoint in endpoints
    )
    min_endpoint = F.when(node_key < neighbour_key, F.col("node")).otherwise(
        F.col("neighbour")
    )
    return edges_df.groupBy("node").agg(
        F.min_by(min_endpoint, F.least(node_key, neighbour_key)).alias("component")
    )
