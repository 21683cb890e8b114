"""A document quality classifier that learns attention weights over passages.

The model is fitted on a bounded sample of labelled documents. Scoring covers every passage of every
text, runs within the tasks that scan the corpus, and uses only the text.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.evaluation import evaluate_once
from adtally.llm.arrays import list_array, row_indices, struct_array
from adtally.llm.attention import AttentionNetwork
from adtally.llm.expressions import word_count
from adtally.llm.passages import (
    FEATURE_COUNT,
    PASSAGE_WORDS,
    PassageBags,
    extract_passage_features,
)
from adtally.llm.rows import wrap_rows, unwrap_rows
from adtally.llm.tasks import make_text_udf
from adtally.storage.scratch import materialize_to_scratch

QUALITY_THRESHOLD = 0.7

_SCORE_TYPE = "struct<score: double, passage_weights: array<float>>"


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_passages: int = 200_000,
    steps: int = 1500,
    seed: int = 0,
) -> AttentionNetwork:
    """Fit a model on ``labels``, where ``quality`` is 1 for a good ``doc_id`` and 0 for a bad one.

    Whole documents are sampled by hash, up to ``max_documents`` documents and ``max_passages``
    passages in total, and 0.2 kB per passage is collected to the driver. Training is deterministic.
    Null labels and ids are ignored, duplicate rows count once, and conflicting labels are
    averaged. If there are no labelled documents, the returned model accepts every text.
    """
    valid_labels = labels.dropna(subset=["doc_id", "quality"])
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"))
        .limit(max_documents)
    )
    sample_key = F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
    sample = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    sample = materialize_to_scratch(
        sample.select(sample_key, "text", "label").dropDuplicates(["draw"]), "sample"
    )
    features_udf = make_text_udf(docs.sparkSession, _extract_packed_features, "binary")
    limited_sample = sample.join(
        F.broadcast(_limit_sample(sample, max_documents, max_passages)), "draw"
    )
    examples = sorted(
        limited_sample.select("draw", "label", features_udf("text")).collect()
    )
    if not examples:
        return AttentionNetwork.accepting_all()
    _, targets, packed_features = zip(*examples)
    features = np.frombuffer(b"".join(packed_features), np.float16).reshape(
        -1, FEATURE_COUNT
    )
    bag_sizes = np.array(list(map(len, packed_features))) // features[0].nbytes
    return AttentionNetwork(seed).fit(
        PassageBags(features, bag_sizes), np.array(targets), steps
    )


def score_quality(
    docs: DataFrame, model: AttentionNetwork, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= threshold) and ``passage_weights``.

    The weights give each passage's contribution and sum to 1. Scores depend only on the text, so
    duplicates get the same score. A null or empty text is scored as one empty passage.
    """
    score_udf = make_text_udf(
        docs.sparkSession, partial(_score_texts, model), _SCORE_TYPE
    )
    return unwrap_rows(
        wrap_rows(docs, evaluate_once(score_udf("text")).alias("reading")),
        "reading.score",
        predicted=(F.col("reading.score") >= threshold).cast("int"),
        passage_weights=F.col("reading.passage_weights"),
    )


def filter_by_quality(
    docs: DataFrame, model: AttentionNetwork, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the input rows that score at or above the threshold, unchanged."""
    return unwrap_rows(
        score_quality(wrap_rows(docs, "text"), model, threshold).where("predicted = 1")
    )


def _limit_sample(
    sample: DataFrame, max_documents: int, max_passages: int
) -> DataFrame:
    passage_count = F.greatest(F.ceil(word_count("text") / PASSAGE_WORDS), F.lit(1))
    return (
        sample.select("draw", evaluate_once(passage_count).alias("passages"))
        .where(F.col("passages") <= max_passages)
        .orderBy("draw")
        .limit(max_documents)
        .withColumn("so_far", F.sum("passages").over(Window.orderBy("draw")))
        .where(F.col("so_far") <= max_passages)
        .select("draw")
    )


def _extract_packed_features(texts: pa.Array) -> pa.BinaryArray:
    features, bag_sizes = extract_passage_features(texts)
    bags = np.split(features.astype(np.float16), np.cumsum(bag_sizes)[:-1])
    return pa.array([bag.tobytes() for bag in bags], pa.binary())


def _score_texts(model: AttentionNetwork, texts: pa.Array) -> pa.StructArray:
    bags = extract_passage_features(texts)
    output = model.read(bags)
    weights = pa.array(output.weights[:, 0].astype(np.float32))
    return struct_array(
        # Round, because the low-order bits of a matrix product depend on a row's batch position.
        score=output.scores.round(9),
        passage_weights=list_array(row_indices(bags.sizes), weights, len(texts)),
    )
