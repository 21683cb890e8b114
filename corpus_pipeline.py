"""Build a training mix from raw documents in five stages.

Each stage takes the session, the previous stage's output, and the directory of corpus tables
(see ``adtally.llm.queries``). Every stage except the last preserves its input schema.
See each stage's operator for how it handles nulls, duplicate rows and empty tables.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.decontamination import drop_contaminated
from adtally.llm.jaccard_join import drop_near_duplicates
from adtally.llm.line_dedup import remove_repeated_lines
from adtally.llm.mixing import assign_cyclic_weights, mix_sources
from adtally.llm.quality import filter_by_quality
from adtally.llm.queries import SOURCE_WEIGHTS, fit_on_training_split, read_corpus_table
from adtally.llm.rows import wrap_rows, unwrap_rows
from adtally.session import build_session
from adtally.storage.folders import require_outputs_absent
from adtally.storage.scratch import materialize_to_scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return filter_by_quality(docs, fit_on_training_split(docs, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become empty."""
    deduplicated = remove_repeated_lines(wrap_rows(docs, "doc_id", "text"))
    return _recompute_n_chars(unwrap_rows(deduplicated.where("NOT is_emptied"), "text"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document per near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the input's word count by source weight into shuffled shards, one row per sample."""
    return _recompute_n_chars(
        mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each as Parquet in shared scratch space."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_scratch(stage(spark, docs, sf_dir), name)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the mix, as Parquet")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    require_outputs_absent(spark, args.output)
    run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
