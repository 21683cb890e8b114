"""Fingerprint texts as Merkle trees using native Spark expressions, without a shuffle.

A *paragraph* is a line. A *section* is a run of paragraphs that ends at a blank paragraph or at one
whose digest falls below a boundary threshold. This is content-defined chunking, so inserting or
deleting a paragraph leaves the other sections unchanged. A tree is a struct::

    root        SHA-256 of the sections' digests
    sections    each with the SHA-256 of its paragraphs' digests, and those paragraphs
      paragraphs    each with its 1-based number, the SHA-256 of its text, and its clauses

Clauses are the leaf nodes, used to measure how much of an edited paragraph is unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.evaluation import evaluate_once
from adtally.llm.expressions import count_below, let, null_to_empty, total
from adtally.llm.rows import wrap_rows, unwrap_rows

# One in eight hexadecimal digests sorts before this.
_SECTION_BOUNDARY_THRESHOLD = "2"
_CLAUSE_SEPARATOR_PATTERN = r" (?<=[.!?,;:] )"
# Each clause is packed into one integer: its length in these low bits, and its hash in the rest.
_LENGTH_MASK = (1 << 24) - 1


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add each text's Merkle ``tree``, and its root hash as ``fingerprint``.

    Fingerprints match if and only if the texts are identical, including whitespace. Rows are
    processed independently, and null texts are treated as empty strings.
    """
    trees = wrap_rows(docs, evaluate_once(build_merkle_tree("text")).alias("tree"))
    return unwrap_rows(trees, fingerprint=F.col("tree.root"), tree=F.col("tree"))


def compare_versions(docs: DataFrame, *version_columns: str) -> DataFrame:
    """Add the ``fingerprint`` of ``text``, and compare the text with each of ``version_columns``.

    For each column ``x``, adds ``x_fingerprint``, the similarity ``near_x``, and ``changed_in_x``
    (the numbers of the paragraphs that are new in that version). Nulls count as empty strings.
    """
    trees = wrap_rows(docs, evaluate_once(build_merkle_tree("text")).alias("tree"))
    output_columns = {"fingerprint": F.col("tree.root")}
    for index, version in enumerate(version_columns):
        trees = trees.withColumn(
            f"tree_{index}", evaluate_once(build_merkle_tree(F.col("row")[version]))
        )
        base_tree = F.col("tree")
        version_tree = F.col(f"tree_{index}")
        output_columns[f"{version}_fingerprint"] = version_tree["root"]
        output_columns[f"near_{version}"] = tree_similarity(base_tree, version_tree)
        output_columns[f"changed_in_{version}"] = find_changed_paragraphs(
            version_tree, base_tree
        )
    return unwrap_rows(trees, **output_columns)


def build_merkle_tree(text: Column | str) -> Column:
    """Build the Merkle tree struct for a text column."""
    paragraphs = F.transform(F.split(null_to_empty(text), "\n"), _build_paragraph_node)
    return let(
        let(paragraphs, _build_section_nodes),
        lambda sections: F.struct(
            _hash_children(sections).alias("root"), sections.alias("sections")
        ),
    )


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the length-weighted Dice similarity of two texts' distinct clauses, from 0 to 1.

    Only equal roots score 1. Differing roots each count as one unmatched character, so texts with
    the same clauses in a different order score just below 1.
    """

    def dice_similarity(left: Column, right: Column) -> Column:
        return (
            2
            * _total_clause_length(F.array_intersect(left, right))
            / (_total_clause_length(left) + _total_clause_length(right) + 2)
        )

    similarity = let(
        _get_distinct_clauses(tree),
        lambda left: let(
            _get_distinct_clauses(other), lambda right: dice_similarity(left, right)
        ),
    )
    return F.when(tree["root"] == other["root"], 1.0).otherwise(similarity)


def find_changed_paragraphs(tree: Column, other: Column) -> Column:
    """Return the numbers of the paragraphs in ``tree`` that have no match in ``other``.

    Only sections that differ are compared. Swap the arguments to find deleted paragraphs.
    """
    paragraphs = F.flatten(
        _find_unmatched_nodes(tree["sections"], other["sections"])["paragraphs"]
    )
    other_paragraphs = F.flatten(
        _find_unmatched_nodes(other["sections"], tree["sections"])["paragraphs"]
    )
    empty_array = F.array().cast("array<int>")
    return F.when(tree["root"] == other["root"], empty_array).otherwise(
        _find_unmatched_nodes(paragraphs, other_paragraphs)["number"]
    )


def _build_paragraph_node(text: Column, index: Column) -> Column:
    def encode_clause(clause: Column) -> Column:
        length = F.least(F.octet_length(clause), F.lit(_LENGTH_MASK))
        return F.xxhash64(clause).bitwiseAND(~_LENGTH_MASK).bitwiseOR(length)

    return F.struct(
        (index + 1).alias("number"),
        F.sha2(text, 256).alias("digest"),
        F.transform(F.split(text, _CLAUSE_SEPARATOR_PATTERN), encode_clause).alias(
            "clauses"
        ),
    )


def _build_section_nodes(paragraphs: Column) -> Column:
    def is_section_end(paragraph: Column) -> Column:
        digest = paragraph["digest"]
        is_blank = digest.isin(*(F.sha2(F.lit(blank), 256) for blank in ("", "\r")))
        is_last = paragraph["number"] == F.size(paragraphs)
        return is_last | is_blank | (digest < _SECTION_BOUNDARY_THRESHOLD)

    def build_section(children: Column) -> Column:
        return F.struct(
            _hash_children(children).alias("digest"), children.alias("paragraphs")
        )

    def split_into_sections(boundaries: Column) -> Column:
        def slice_section(end: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(boundaries, index - 1), F.lit(0))
            return F.slice(paragraphs, previous_end + 1, end - previous_end)

        return F.transform(F.transform(boundaries, slice_section), build_section)

    return let(F.filter(paragraphs, is_section_end)["number"], split_into_sections)


def _hash_children(children: Column) -> Column:
    return F.sha2(F.array_join(children["digest"], ""), 256)


def _get_distinct_clauses(tree: Column) -> Column:
    return F.array_distinct(
        F.flatten(F.flatten(tree["sections"]["paragraphs"])["clauses"])
    )


def _total_clause_length(clauses: Column) -> Column:
    return total(F.transform(clauses, lambda clause: clause.bitwiseAND(_LENGTH_MASK)))


def _find_unmatched_nodes(nodes: Column, other_nodes: Column) -> Column:
    """Return the nodes whose digest does not appear in ``other_nodes``."""

    def filter_unmatched(digests: Column) -> Column:
        def is_missing(node: Column) -> Column:
            return ~node["digest"].eqNullSafe(
                F.get(digests, count_below(digests, node["digest"]))
            )

        return F.filter(nodes, is_missing)

    return let(F.sort_array(other_nodes["digest"]), filter_unmatched)
