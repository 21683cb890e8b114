"""Queries that apply the operators to a folder of corpus tables, returning one row per input row.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``conversations``
(conv_id, turn, role, text), each as ``<name>.parquet``. Queries that can be expressed in SQL are
followed by a DuckDB reference implementation, which the tests compare them against.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.attention import AttentionNetwork
from adtally.llm.decontamination import find_contamination
from adtally.llm.expressions import null_to_empty
from adtally.llm.jaccard_join import near_duplicate_groups
from adtally.llm.line_dedup import remove_repeated_lines
from adtally.llm.main_text import extract_main_text
from adtally.llm.mixing import MIX_KEY, assign_cyclic_weights, plan_mix
from adtally.llm.quality import fit_quality_model, score_quality
from adtally.llm.substring_dedup import remove_repeated_passages
from adtally.llm.token_counts import with_prefix_counts

DEFAULT_VOCABULARY = "byte_bpe_50k"
# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)

_WORD_SQL = r"'[^\x20\x09-\x0D]+'"
_FOLDED_SQL = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from the corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer_file(extension: str = "json") -> str:
    """Return the path of a default vocabulary file under ``$TOKENIZER_DIR``."""
    return os.path.join(
        os.environ["TOKENIZER_DIR"], f"{DEFAULT_VOCABULARY}.{extension}"
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split used to measure accuracy."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_on_training_split(docs: DataFrame, folder: str) -> AttentionNetwork:
    """Fit a quality model on the folder's labels, excluding the holdout split."""
    labels = read_corpus_table(docs.sparkSession, folder, "labels")
    return fit_quality_model(docs, labels.where(~is_held_out()))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_corpus_table(spark, folder, "documents")
    scored = score_quality(
        docs.select("doc_id", "text"), fit_on_training_split(docs, folder)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main article text from each page."""
    pages = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and report the removed lines."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    n_removed = F.size("removed_lines").cast("bigint").alias("n_removed")
    return remove_repeated_lines(docs).select(
        "doc_id", "n_lines", n_removed, "removed_lines", "text"
    )


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(range(1, len(parts) + 1)) AS line_no, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
), filled AS (
    SELECT *, lead(content) OVER (PARTITION BY doc_id ORDER BY line_no) AS following
    FROM (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
          FROM lines)
    WHERE content <> ''
), repeats AS (
    SELECT doc_id, line_no,
           (length(content) >= 40 OR len(regexp_extract_all(content, '[\p{L}\p{N}]')) > 1)
               AND row_number() OVER (PARTITION BY content ORDER BY doc_id, line_no) > 1 AS alone,
           following IS NOT NULL AND row_number()
               OVER (PARTITION BY content, following ORDER BY doc_id, line_no) > 1 AS paired
    FROM filled
), marked AS (
    SELECT doc_id, line_no,
           alone OR bool_or(paired)
               OVER (PARTITION BY doc_id ORDER BY line_no ROWS 1 PRECEDING) AS gone
    FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_lines, list(line_no ORDER BY line_no) FILTER (gone) AS removed,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (gone IS NOT true), '')
               AS rest
    FROM lines LEFT JOIN marked USING (doc_id, line_no) GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(len(removed), 0) AS n_removed,
       coalesce(removed, []) AS removed_lines, coalesce(rest, text) AS text
FROM documents LEFT JOIN kept USING (doc_id)
"""


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count and shards in a mix using ``SOURCE_WEIGHTS``."""
    docs = read_corpus_table(spark, folder, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    draws_by_doc = plan.draws.groupBy(*MIX_KEY).agg(
        F.sum("taken").alias("taken"),
        F.sort_array(F.collect_list("shard")).alias("shards"),
    )
    return plan.documents.join(draws_by_doc, MIX_KEY, "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).alias("taken"),
        "source",
        F.coalesce("shards", F.array()).alias("shards"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item ids."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    contamination = find_contamination(
        docs, read_corpus_table(spark, folder, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = rf"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        {_FOLDED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS n FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, n, unnest(range(1, len(words) - n + 2)) AS start,
           unnest([array_to_string(words[i:i + n - 1], ' ')
                   FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM texts JOIN lengths ON NOT is_item OR n = least(len(words), 10)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item, unnest(range(doc.start, doc.start + doc.n)) AS word
    FROM windows doc JOIN windows item USING (phrase) WHERE item.is_item AND NOT doc.is_item
), found AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       found.id IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (id) WHERE NOT is_item
"""


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words removed as duplicates and a digest of the kept words."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    kept_words = F.trim(F.regexp_replace(null_to_empty("text"), r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept_words, 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_SQL}) AS words FROM documents
), places AS (
    SELECT doc_id, unnest(range(1, len(words) + 1)) AS place, unnest(words) AS word,
           unnest([array_to_string(words[i:i + 19], ' ')
                   FOR i IN range(1, len(words) - 18)]) AS phrase
    FROM texts
), repeats AS (
    SELECT *, phrase IS NOT NULL
              AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS repeats
    FROM places
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def token_counts(
    spark: SparkSession,
    folder: str,
    limit: int = 512,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return with_prefix_counts(docs, tokenizer_file or default_tokenizer_file()).select(
        "doc_id",
        F.octet_length(null_to_empty("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and number of matches.

    Documents match if their sets of 3-word shingles have a Jaccard similarity of at least 0.9.
    """
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    groups = near_duplicate_groups(docs, shingle_words=3, threshold=0.9)
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


SIMILAR_DOCUMENTS_SQL = rf"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 2], ' ')
                                    FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM (SELECT doc_id, regexp_extract_all({_FOLDED_SQL}, {_WORD_SQL}) AS words FROM documents)
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other, a.size
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, coalesce(min(size), 0) AS n_shingles, min(origin) AS component_id,
       count(*) FILTER (other <> doc_id) AS n_links
FROM (SELECT doc_id, min(origin) AS origin FROM reached GROUP BY doc_id)
LEFT JOIN links USING (doc_id) GROUP BY doc_id
"""
