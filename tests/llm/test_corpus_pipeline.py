"""Tests for the corpus pipeline, using a synthetic corpus with a case injected for each stage."""

import pytest
from pyspark.sql import functions as F

from adtally.storage.scratch import materialize_to_scratch
from corpus_pipeline import STAGES, run
from tests.llm.support import CONFLICTING_COLUMN_NAMES, generate_text

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_QUESTION = generate_text("question", 14)
FOOTER = generate_text("footer", 12)
GOOD_TEXTS = [generate_text(seed, 90) for seed in range(24)]
SPAM_TEXTS = [
    " ".join(f"{word.upper()}!!!" for word in generate_text(-n, 40).split())
    for n in range(1, 13)
]
INJECTED_DOCS = {
    100: GOOD_TEXTS[0],
    101: f"{GOOD_TEXTS[1]} and a little more",
    102: f"{generate_text('leak', 80)} {BENCHMARK_QUESTION}",
    103: f"{generate_text('first', 80)}\n{FOOTER}",
    104: f"{generate_text('second', 80)}\n{FOOTER}",
}


def write_corpus(spark, folder, texts):
    rows = [
        (doc_id, text, "en", f"s{doc_id % 2}", len(text))
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, int(text in GOOD_TEXTS))
        for doc_id, text in texts.items()
        if doc_id not in INJECTED_DOCS
    ]
    tables = {
        "documents": spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        "labels": spark.createDataFrame(labels, "doc_id bigint, quality int"),
        "benchmark": spark.createDataFrame(
            [(0, BENCHMARK_QUESTION)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = dict(enumerate(GOOD_TEXTS + SPAM_TEXTS)) | INJECTED_DOCS
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), texts)


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    schema = docs.schema
    remaining_ids = {row["doc_id"] for row in docs.collect()}
    for (name, stage), dropped_ids in zip(
        STAGES, [set(range(24, 36)), {100}, {101}, {102}]
    ):
        docs = materialize_to_scratch(stage(spark, docs, folder), name)
        rows_by_id = {row["doc_id"]: row for row in docs.collect()}
        assert (
            docs.schema == schema and remaining_ids - rows_by_id.keys() == dropped_ids
        )
        remaining_ids -= dropped_ids
    assert (rows_by_id[103]["text"], rows_by_id[104]["text"]) == (
        INJECTED_DOCS[103],
        generate_text("second", 80),
    )
    mixed_rows = run(spark, folder).collect()
    assert {row["doc_id"] for row in mixed_rows} <= remaining_ids
    assert all(
        row["n_chars"] == len(row["text"])
        for row in [*rows_by_id.values(), *mixed_rows]
    )
    total_words = sum(len(row["text"].split()) for row in rows_by_id.values())
    for source, share in (("s0", 1 / 3), ("s1", 2 / 3)):
        texts = [row["text"] for row in mixed_rows if row["source"] == source]
        assert len(" ".join(texts).split()) == round(share * total_words)


@pytest.mark.parametrize("stage", [stage for _, stage in STAGES])
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(spark, folder, stage):
    long_text = generate_text("long", 100_000)
    rows = [
        (None, None, None, None, None),
        (1, "", "en", "s", 0),
        (2, long_text, None, None, None),
    ]
    docs = spark.createDataFrame(
        [*rows, *[(3, GOOD_TEXTS[3], "en", "s", 9)] * 2], DOCUMENTS_SCHEMA
    )
    extra_cols = [
        name
        for name in (*CONFLICTING_COLUMN_NAMES, "score", "contaminated")
        if name != "position"
    ]
    docs = docs.select("*", *(F.lit(name).alias(name) for name in extra_cols))
    result_df = stage(spark, docs, folder)
    assert result_df.columns[: len(docs.columns)] == docs.columns
    result_rows = result_df.collect()
    assert {2, 3} <= {row["doc_id"] for row in result_rows}
    assert all(row[name] == name for row in result_rows for name in extra_cols)


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    assert run(spark, write_corpus(spark, tmp_path, {})).collect() == []
