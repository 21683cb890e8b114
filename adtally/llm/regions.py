"""Voronoi partitioning by Jaccard distance, for a collection of sets that fits in one task.

A region has *queries*, the sets to find matches for, and *candidates*, the sets to search. Every
match of a query is a candidate in its region. To split a region, a few queries are chosen as
pivots. Each query is assigned to its nearest pivot, and each candidate is replicated to every pivot
whose queries it could match according to the triangle inequality.

Unrelated texts are all at distance 1 from each other and would be replicated to every pivot. To
avoid this, an extra virtual pivot lies at distance 0.5 from every set. It preserves the triangle
inequality and receives the sets that are far from all real pivots.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from adtally.llm.arrays import lengths_to_offsets, row_indices, concat_ranges

PIVOT_COUNT = 16

_VIRTUAL_PIVOT_DISTANCE = 0.5
# Tolerance added to the search radius so that rounding errors never drop a match.
_EPSILON = 1e-9


class JaccardSpace:
    """Exact Jaccard distances within a collection of sets.

    Each set is stored as its symmetric difference from the majority set (the elements present in
    more than half of the sets). This preserves pairwise differences and makes near-duplicates of a
    text cheap to compare regardless of its length.
    """

    def __init__(self, sets: pa.ListArray, threshold: Fraction):
        self._threshold = threshold
        self._sizes = sets.value_lengths().to_numpy().astype(np.int64)
        rows = row_indices(self._sizes)
        codes = sets.flatten().dictionary_encode().indices.to_numpy()
        is_majority_code = 2 * np.bincount(codes) > len(sets)
        majority_codes = np.flatnonzero(is_majority_code)
        in_majority = is_majority_code[codes]
        is_missing = np.ones((len(sets), len(majority_codes)), bool)
        is_missing[
            rows[in_majority], (np.cumsum(is_majority_code) - 1)[codes[in_majority]]
        ] = False
        missing_rows, missing_columns = np.nonzero(is_missing)
        rows = np.concatenate([rows[~in_majority], missing_rows])
        codes = np.concatenate([codes[~in_majority], majority_codes[missing_columns]])
        self._codes = codes[np.argsort(rows, kind="stable")]
        self._departures = np.bincount(rows, minlength=len(sets))
        self._bounds = lengths_to_offsets(self._departures)
        self._marks = np.zeros(len(is_majority_code), bool)

    def compare(
        self, set_indices: np.ndarray, pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return set-to-pivot distances and a match mask computed with exact integer arithmetic."""
        counts = self._departures[set_indices]
        rows = row_indices(counts)
        codes = self._codes[concat_ranges(self._bounds[set_indices], counts)]
        diff_sizes = counts[:, None] + self._departures[pivots]
        for column, pivot in enumerate(pivots):
            pivot_codes = self._codes[self._bounds[pivot] : self._bounds[pivot + 1]]
            self._marks[pivot_codes] = True
            diff_sizes[:, column] -= 2 * np.bincount(
                rows[self._marks[codes]], minlength=len(set_indices)
            )
            self._marks[pivot_codes] = False
        union_sizes = (
            self._sizes[set_indices][:, None] + self._sizes[pivots] + diff_sizes
        ) // 2
        numerator, denominator = self._threshold.as_integer_ratio()
        return (
            diff_sizes / union_sizes,
            denominator * (union_sizes - diff_sizes) >= numerator * union_sizes,
        )

    def place(self, distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's nearest pivot and a mask of the pivots it must be replicated to.

        The virtual pivot has the last index.
        """
        radius = float(1 - self._threshold) + _EPSILON
        min_real_distance = distances.min(axis=1, keepdims=True, initial=1)
        # A real pivot's queries are within 0.5 of it, while the virtual pivot's queries are further
        # than that from every real pivot.
        can_match = np.hstack(
            [
                distances <= _VIRTUAL_PIVOT_DISTANCE + radius,
                min_real_distance >= _VIRTUAL_PIVOT_DISTANCE - radius,
            ]
        )
        distances = np.hstack(
            [distances, np.full_like(min_real_distance, _VIRTUAL_PIVOT_DISTANCE)]
        )
        is_near_boundary = (
            distances <= distances.min(axis=1, keepdims=True) + 2 * radius
        )
        return distances.argmin(axis=1), can_match & is_near_boundary


def join_region(
    space: JaccardSpace,
    queries: np.ndarray,
    candidates: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total weight of each query's matches and each set's connected component root.

    The root is the smallest set index in the component. The region is split repeatedly, and each
    pivot is dropped from the queries once compared with all candidates, so no pair is processed
    twice and no pairs are stored.
    """
    match_weights = np.zeros(len(weights), np.int64)
    roots = np.arange(len(weights))
    regions = [(queries, candidates)]
    while regions:
        queries, candidates = regions.pop()
        pivots = queries[:PIVOT_COUNT]
        queries = queries[PIVOT_COUNT:]
        distances, match_mask = space.compare(candidates, pivots)
        for pivot, is_match in zip(pivots, match_mask.T):
            matches = candidates[is_match & (candidates != pivot)]
            match_weights[pivot] = weights[matches].sum()
            roots_to_merge = np.append(roots[matches], roots[pivot])
            if roots_to_merge.min() < roots_to_merge.max():
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        if len(queries):
            regions += _partition_by_pivots(
                space, queries, candidates, pivots, distances
            )
    return match_weights, roots


def _partition_by_pivots(
    space: JaccardSpace,
    queries: np.ndarray,
    candidates: np.ndarray,
    pivots: np.ndarray,
    candidate_distances: np.ndarray,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Split a region by pivot, or return it unsplit if replication would outweigh the savings."""
    assignments, _ = space.place(space.compare(queries, pivots)[0])
    _, replication_mask = space.place(candidate_distances)
    subregions = [
        (queries[assignments == i], candidates[replication_mask[:, i]])
        for i in np.unique(assignments)
    ]

    def estimate_scan_cost(regions: list[tuple[np.ndarray, np.ndarray]]) -> int:
        return sum(
            -(-len(query_ids) // PIVOT_COUNT) * len(candidate_ids)
            for query_ids, candidate_ids in regions
        )

    return min(subregions, [(queries, candidates)], key=estimate_scan_cost)
