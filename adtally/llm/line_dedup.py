"""Deduplicate repeated runs of lines using a suffix array over line ids.

A unique line cannot be part of a repeat, so unique lines split each document into segments, and
only the segments of repeated lines are indexed. Suffixes with a long enough common prefix are
adjacent in the array. Each such LCP interval is a repeated run whose length is the interval's
minimum LCP; the earliest occurrence is kept and the rest are removed. No Python runs on executors,
and the texts are shuffled once.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.evaluation import evaluate_once
from adtally.llm.expressions import let
from adtally.llm.rows import (
    DOC_KEY,
    doc_key,
    order_to_doc_id,
    join_doc_results,
    unwrap_rows,
)
from adtally.llm.suffix_array import lcp_intervals, suffix_array
from adtally.storage.scratch import materialize_to_scratch

MIN_LINES = 2
LONG_LINE_CHARS = 40

_LINE_HASH_COLUMNS = ["hash_high", "hash_low"]
# Require two letters or digits, to exclude braces, horizontal rules and list markers.
_TWO_ALPHANUMERICS_PATTERN = r"[\p{L}\p{N}][^\p{L}\p{N}]*[\p{L}\p{N}]"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, long_line_chars: int = LONG_LINE_CHARS
) -> DataFrame:
    """Remove from ``text`` every run of lines that also starts at an earlier position.

    A single line also counts as a run, regardless of length or frequency, unless it is *trivial*:
    it has at most one letter or digit (e.g. a closing brace or list marker) and is shorter than
    ``long_line_chars``. Trivial lines are removed only within a repeat of at least ``min_lines``
    lines. Lines are trimmed before comparison. Blank lines are ignored and never removed. Positions
    are ordered by document, then line number, so the first occurrence of every line is kept. Adds
    ``n_lines`` (before removal), ``removed_lines`` (1-based) and ``is_emptied`` (true if removal
    leaves only blank lines).

    All input rows are returned, and null texts stay null. Duplicate rows are treated as the same
    document, so they do not count as repeats of each other. A null ``doc_id`` sorts last.
    """
    newly_covered = F.sequence(
        F.greatest("ordinal", "covered_until"), F.col("until") - 1
    )
    deletions = (
        _find_duplicate_runs(docs, min_lines, long_line_chars)
        .groupBy(*DOC_KEY)
        .agg(F.sort_array(F.flatten(F.collect_list(newly_covered))).alias("ordinals"))
    )
    text = F.col("row.text")
    ordinals = F.col("ordinals")
    non_blank_line_numbers = F.col("filled")
    # Only re-split texts that have lines to remove.
    with_deletions = join_doc_results(
        docs, materialize_to_scratch(deletions, "deletions")
    ).withColumn(
        "filled",
        evaluate_once(
            F.when(ordinals.isNotNull(), _split_non_blank_lines(text)["line_no"])
        ),
    )
    removed_line_numbers = _gather(non_blank_line_numbers, ordinals, 0)
    deduplicated_text = let(
        F.split(text, "\n"), lambda lines: _remove_lines(lines, removed_line_numbers)
    )
    newline_count = F.regexp_count(text, F.lit("\n"))
    return unwrap_rows(
        with_deletions,
        text=F.when(ordinals.isNull(), text).otherwise(deduplicated_text),
        n_lines=F.when(text != "", newline_count + 1).otherwise(0).cast("bigint"),
        removed_lines=F.coalesce(removed_line_numbers, F.array()),
        is_emptied=F.coalesce(
            F.array_size(ordinals) == F.array_size(non_blank_line_numbers), F.lit(False)
        ),
    )


def find_repeated_line_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, long_line_chars: int = LONG_LINE_CHARS
) -> DataFrame:
    """Return the runs that ``remove_repeated_lines`` removes, excluding those nested in another.

    Each row has the run's ``doc_id``, ``first_line``, ``n_lines`` (excluding blank lines), number
    of ``occurrences``, and earliest occurrence as ``original_doc_id`` and ``original_line``.
    """
    return _find_duplicate_runs(docs, min_lines, long_line_chars).select(
        order_to_doc_id(F.col("doc_order")).alias("doc_id"),
        F.col("line_no").alias("first_line"),
        "n_lines",
        "occurrences",
        order_to_doc_id(F.col("original.doc_order")).alias("original_doc_id"),
        F.col("original.line_no").alias("original_line"),
    )


def _split_non_blank_lines(text: Column) -> Column:
    """Split text into trimmed, numbered, non-blank lines. A line's array index is its *ordinal*."""

    def to_numbered_line(line: Column, index: Column) -> Column:
        trimmed = F.btrim(line, F.lit(string.whitespace))
        return F.struct((index + 1).alias("line_no"), trimmed.alias("line"))

    return F.filter(
        F.transform(F.split(text, "\n"), to_numbered_line),
        lambda entry: entry["line"] != "",
    )


def _find_repeated_lines(docs: DataFrame, long_line_chars: int) -> DataFrame:
    """Return the segments of lines that occur more than once, as sequences of line ids."""
    exploded = docs.select(*doc_key(), "text").select(
        *DOC_KEY,
        F.posexplode(_split_non_blank_lines(F.col("text"))).alias("ordinal", "entry"),
    )
    line = F.col("entry.line")
    hashed = exploded.select(
        *DOC_KEY,
        "ordinal",
        "entry.line_no",
        (
            (F.length(line) >= long_line_chars) | line.rlike(_TWO_ALPHANUMERICS_PATTERN)
        ).alias("stands_alone"),
        *(
            F.xxhash64(F.lit(hash_column), "entry.line").alias(hash_column)
            for hash_column in _LINE_HASH_COLUMNS
        ),
    )
    lines = materialize_to_scratch(hashed, "lines")
    repeated_hashes = lines.groupBy(_LINE_HASH_COLUMNS).count().where("count > 1")
    line_ids = repeated_hashes.select(
        *_LINE_HASH_COLUMNS, F.monotonically_increasing_id().alias("symbol")
    )
    segment_window = Window.partitionBy(*DOC_KEY, F.col("position") - F.col("ordinal"))
    return (
        lines.join(materialize_to_scratch(line_ids, "line-ids"), _LINE_HASH_COLUMNS)
        .drop(*_LINE_HASH_COLUMNS)
        .distinct()
        .repartition(*DOC_KEY)
        .sortWithinPartitions(*DOC_KEY, "ordinal")
        .withColumn("position", F.monotonically_increasing_id())
        .withColumns(
            {
                "first": F.min("position").over(segment_window),
                "end": F.max("position").over(segment_window) + 1,
            }
        )
    )


def _find_duplicate_runs(
    docs: DataFrame, min_lines: int, long_line_chars: int
) -> DataFrame:
    """Find non-first occurrences ``[ordinal, until)`` that extend past ``covered_until``."""
    if min_lines < 1:
        raise ValueError("a run needs at least one line")
    lines = materialize_to_scratch(
        _find_repeated_lines(docs, long_line_chars), "stretches"
    )
    has_min_lines = F.col("end") - F.col("position") >= min_lines
    depths = F.array(F.when(F.col("stands_alone"), 1), F.when(has_min_lines, min_lines))
    suffixes = (
        suffix_array(lines)
        .join(lines, "position")
        .withColumn("depths", F.array_distinct(F.array_compact(depths)))
        .select(*DOC_KEY, "ordinal", "line_no", "index", "lcp", "depths")
    )
    occurrences = lcp_intervals(
        materialize_to_scratch(suffixes, "suffixes"), F.col("depths")
    )
    location = F.struct(*DOC_KEY, "line_no")
    min_lcp = F.min("shared")
    runs = occurrences.groupBy("interval").agg(
        F.min(location).alias("original"),
        F.when(min_lcp >= min_lines, min_lcp).otherwise(1).alias("n_lines"),
        F.count("*").alias("occurrences"),
    )
    preceding_window = (
        Window.partitionBy(*DOC_KEY)
        .orderBy("ordinal", F.desc("until"), "interval")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.join(
            materialize_to_scratch(runs.where("occurrences > 1"), "runs"), "interval"
        )
        .where(location != F.col("original"))
        .withColumn("until", F.col("ordinal") + F.col("n_lines"))
        .withColumn(
            "covered_until", F.coalesce(F.max("until").over(preceding_window), F.lit(0))
        )
        .where("until > covered_until")
    )


def _gather(values: Column, indices: Column, index_base: int) -> Column:
    return F.transform(
        indices, lambda index: F.get(values, (index - index_base).cast("int"))
    )


def _remove_lines(lines: Column, removed_line_numbers: Column) -> Column:
    retained_line_numbers = F.array_except(
        F.sequence(F.lit(1), F.size(lines)), removed_line_numbers
    )
    return F.array_join(_gather(lines, retained_line_numbers, 1), "\n")
