"""Compute exact token counts for texts and all their prefixes.

Truncating a text changes how its end is tokenized, so counting the tokens before the truncation
point is not enough to enforce a budget. ``with_prefix_counts`` stores the exact count for every
prefix. The other functions query that column with native Spark expressions and need no tokenizer.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrays import lengths_to_offsets
from adtally.llm.byte_pairs import validate_tokenizer, prefix_counter
from adtally.llm.rows import wrap_rows, unwrap_rows
from adtally.llm.tasks import to_python_strings, make_text_udf


def with_prefix_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens`` and ``prefix_counts``, the token counts of each text and its prefixes.

    ``prefix_counts[n]`` is the token count of the first ``n`` characters. ``tokenizer_file`` is the
    JSON file of a byte-level BPE tokenizer and is only needed on the driver. No BOS or EOS token is
    added, and a special token's string in a text counts as a single token. Rows are counted
    independently, and null text is treated as empty.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    validate_tokenizer(tokenizer_json)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def compute_prefix_counts(texts: pa.Array) -> pa.ListArray:
        counts = list(
            map(
                prefix_counter(tokenizer_broadcast.value).prefix_counts,
                to_python_strings(texts),
            )
        )
        offsets = pa.array(lengths_to_offsets([len(row) for row in counts]), pa.int32())
        return pa.ListArray.from_arrays(offsets, np.concatenate(counts))

    prefix_counts = make_text_udf(
        docs.sparkSession, compute_prefix_counts, "array<int>"
    )("text")
    return unwrap_rows(
        wrap_rows(docs, prefix_counts.alias("prefix_counts")),
        n_tokens=F.element_at("prefix_counts", -1).cast("bigint"),
        prefix_counts=F.col("prefix_counts"),
    )


def count_prefix_tokens(
    num_chars: Column | int, counts: Column | str = "prefix_counts"
) -> Column:
    """Return the token count of the first ``num_chars`` characters, or the whole text if shorter."""
    return F.get(counts, F.least(F.lit(num_chars), F.size(counts) - 1).cast("int"))


def max_prefix_length(
    budget: Column | int, counts: Column | str = "prefix_counts"
) -> Column:
    """Return the character length of the longest prefix within a non-negative token budget.

    Searches from the end because the count can decrease when an extra character completes a token.
    """
    within_budget = F.transform(counts, lambda count: count <= budget)
    return (F.size(counts) - F.array_position(F.reverse(within_budget), True)).cast(
        "int"
    )


def truncate_to_budget(docs_with_counts: DataFrame, budget: int) -> DataFrame:
    """Truncate each ``text`` and its token counts to the longest prefix within the budget."""
    if budget < 0:
        raise ValueError("a budget cannot be negative")
    prefix_length = F.col("kept")
    return unwrap_rows(
        wrap_rows(docs_with_counts, max_prefix_length(budget).alias("kept")),
        text=F.left("row.text", prefix_length),
        n_tokens=F.get("row.prefix_counts", prefix_length).cast("bigint"),
        prefix_counts=F.slice("row.prefix_counts", 1, prefix_length + 1),
    )
