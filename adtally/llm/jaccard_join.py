"""Group documents by the exact Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated first. The distinct sets are then joined in metric space by
``voronoi_join``. Unrelated texts are equidistant from every pivot, so pivots cannot partition them.
The recursion therefore starts from *candidate components* rather than the whole corpus: the
connected components of sets that share signatures. Any two similar sets share a signature, so no
similarity link crosses components.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.evaluation import evaluate_once
from adtally.llm.arrays import combine_hashes, min_per_run, find_runs, struct_array
from adtally.llm.rows import (
    DOC_KEY,
    doc_key,
    order_to_doc_id,
    join_doc_results,
    unwrap_rows,
)
from adtally.llm.shingles import ShingleSets
from adtally.llm.tasks import flat_map_text_batches, make_text_udf
from adtally.llm.voronoi_join import REGION_SHINGLES, voronoi_join
from adtally.operators.components import connected_components
from adtally.operators.joins import with_group_aggregates
from adtally.storage.scratch import materialize_to_scratch

SHINGLE_WORDS = 5
THRESHOLD = 0.8

_SET_IDENTITY_TYPE = "struct<set_id: binary, node: bigint, n_shingles: bigint>"


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    count_links: bool = True,
    region_shingles: int = REGION_SHINGLES,
) -> DataFrame:
    """Link and group documents whose shingle sets have a similarity of at least ``threshold``.

    Text is tokenized on whitespace, with ASCII letters lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Adds ``n_shingles``, ``component_id`` (the
    minimum ``doc_id`` in the connected component), ``is_first`` (true for that earliest document)
    and, if ``count_links`` is set, ``n_links``. Counting links compares all near-duplicates of a
    text pairwise, which grouping alone can mostly avoid.

    All input rows are returned. Null texts and texts without words are never linked. Duplicate rows
    are treated as the same document and counted once. A null ``doc_id`` sorts last.
    """
    doc_groups = _compute_duplicate_groups(
        docs, shingle_words, threshold, count_links, region_shingles
    )
    count_columns = {"n_links": F.coalesce("n_links", F.lit(0))} if count_links else {}
    return unwrap_rows(
        join_doc_results(docs, doc_groups),
        n_shingles=F.coalesce("n_shingles", F.lit(0)),
        component_id=order_to_doc_id(F.coalesce("leader.doc_order", "doc_order")),
        is_first=_is_canonical(),
        **count_columns,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return one unchanged row for the earliest document per ``near_duplicate_groups`` group."""
    doc_groups = _compute_duplicate_groups(
        docs, shingle_words, threshold, False, REGION_SHINGLES
    )
    return unwrap_rows(
        join_doc_results(docs, doc_groups)
        .where(_is_canonical())
        .dropDuplicates(DOC_KEY)
    )


def _is_canonical() -> Column:
    return F.col("leader").isNull() | (F.col("leader") == F.struct(*DOC_KEY))


def _compute_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    count_links: bool,
    region_shingles: int,
) -> DataFrame:
    """Compute each document's ``n_shingles``, plus ``n_links`` and ``leader`` if it has links."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and a threshold above 0 and up to 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    identity_udf = make_text_udf(
        docs.sparkSession,
        partial(_identify_shingle_sets, shingle_words),
        _SET_IDENTITY_TYPE,
    )
    identified = docs.select(
        *doc_key(), evaluate_once(identity_udf("text")).alias("set")
    )
    members = identified.select(*DOC_KEY, "set.*").where("n_shingles > 0").distinct()
    members = materialize_to_scratch(members, "documents")
    sets = members.groupBy("set_id", "node").agg(
        F.count("*").alias("copies"), F.min(F.struct(*DOC_KEY)).alias("first")
    )
    sets = materialize_to_scratch(sets, "sets")
    candidate_sets = sets.join(
        _find_candidate_components(docs, shingle_words, exact_threshold), "node"
    )
    candidates = _with_shingles(candidate_sets, docs, shingle_words)
    links = materialize_to_scratch(
        voronoi_join(candidates, exact_threshold, count_links, region_shingles), "links"
    )
    grouped = members.join(
        materialize_to_scratch(_resolve_groups(sets, links), "groups"), "set_id", "left"
    )
    return grouped.select(*DOC_KEY, "n_shingles", "leader", "n_links")


def _identify_shingle_sets(shingle_words: int, texts: pa.Array) -> pa.StructArray:
    sets = ShingleSets(texts, shingle_words)
    set_ids, nodes = sets.identify()
    return struct_array(
        set_id=pa.array(set_ids, pa.binary()), node=nodes, n_shingles=sets.sizes
    )


def _find_candidate_components(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Map each ``node`` to its candidate component (``region``), omitting isolated nodes."""
    compute_signatures = partial(_compute_signatures, shingle_words, threshold)
    signatures = flat_map_text_batches(
        docs.select("text"), compute_signatures, "signature bigint, node bigint"
    )
    # A signature has at most one row per batch, regardless of how many documents share it.
    min_node = F.min("node").over(Window.partitionBy("signature")).alias("least")
    edges = materialize_to_scratch(
        signatures.select("node", min_node).where("node <> least").distinct(), "ties"
    )
    return connected_components(edges).toDF("node", "region")


def _compute_signatures(
    shingle_words: int, threshold: Fraction, docs: pa.RecordBatch
) -> pa.RecordBatch:
    """Return a batch's distinct signatures, plus synthetic ones linking sets that share one."""
    sets = ShingleSets(docs["text"], shingle_words)
    text_indices, signatures = sets.signatures(threshold)
    order = np.argsort(signatures)
    nodes = sets.identify()[1][text_indices[order]]
    signatures = signatures[order]
    min_nodes, (run_starts, _) = min_per_run(signatures, nodes), find_runs(signatures)
    src_nodes = nodes[nodes != min_nodes]
    dst_nodes = min_nodes[nodes != min_nodes]
    edge_hashes, unique_indices = np.unique(
        combine_hashes(src_nodes, dst_nodes).view(np.int64), return_index=True
    )
    columns = {
        "signature": np.concatenate([signatures[run_starts], edge_hashes, edge_hashes]),
        "node": np.concatenate(
            [
                min_nodes[run_starts],
                src_nodes[unique_indices],
                dst_nodes[unique_indices],
            ]
        ),
    }
    return pa.record_batch(columns)


def _with_shingles(sets: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the shingles of each given set from its earliest document."""
    shingles_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: ShingleSets(texts, shingle_words).as_lists(),
        "array<bigint>",
    )
    representatives = sets.select("first.*", "region", "set_id", "copies")
    return (
        docs.select(*doc_key(), "text")
        .join(representatives.hint("shuffle_hash"), DOC_KEY)
        .dropDuplicates(DOC_KEY)
        .select("region", "set_id", "copies", shingles_udf("text").alias("shingles"))
    )


def _resolve_groups(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return the canonical document (``leader``) and ``n_links`` per duplicated or linked set."""
    components = connected_components(links.select("set_id", "root")).toDF(
        "set_id", "component"
    )
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("partners"))
    linked_sets = (
        sets.join(components, "set_id", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .join(link_counts, "set_id", "left")
        .selectExpr(
            "set_id",
            "first",
            "coalesce(component, set_id) AS component",
            "coalesce(partners, 0) + copies - 1 AS n_links",
        )
    )
    with_leaders = with_group_aggregates(
        linked_sets, ["component"], F.min("first").alias("leader")
    )
    return with_leaders.select("set_id", "leader", "n_links")
