"""Matrix operations that ``neighbours`` runs on executors, one bounded-size block at a time.

A block is a pandas DataFrame of unit vectors, with an ``item`` column and the array columns
``features`` and ``weights``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

# Vectors this similar are identical up to floating-point error.
_SAME_DIRECTION_THRESHOLD = 1 - 1e-12
_PROJECTION_DIMS = 512
_POINT_BATCH_SIZE = 1000


class CellIndex(NamedTuple):
    """IVF index holding each cell's centroid and its range of consecutive block IDs."""

    centres: np.ndarray
    first_blocks: np.ndarray
    block_counts: np.ndarray

    def blocks_of(self, cell: int) -> np.ndarray:
        """Return the block IDs of a cell."""
        return self.first_blocks[cell] + np.arange(self.block_counts[cell])


def project_vectors(block: pd.DataFrame) -> np.ndarray:
    """Project the vectors to a fixed number of dimensions using feature hashing.

    Each dimension holds the L2 norm of the weights hashed to it, so distances never increase.
    """
    squared_sums = np.zeros((len(block), _PROJECTION_DIMS))
    if len(block):
        rows = np.repeat(np.arange(len(block)), block["features"].map(len))
        features, weights = (
            np.concatenate(block[name].to_list()) for name in ("features", "weights")
        )
        np.add.at(squared_sums, (rows, features % _PROJECTION_DIMS), weights**2)
    return np.sqrt(squared_sums)


def with_cell(block: pd.DataFrame, centroids: np.ndarray) -> pd.DataFrame:
    """Add a ``cell`` column with the index of each vector's nearest centroid."""
    batches = np.array_split(
        project_vectors(block), len(block) // _POINT_BATCH_SIZE + 1
    )
    return block.assign(
        cell=np.concatenate([(batch @ centroids.T).argmax(axis=1) for batch in batches])
    )


def find_top_matches(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Return each query's top ``k`` candidates with positive similarity, excluding itself."""
    similarity = _similarities(queries, candidates)
    columns = np.argpartition(-similarity, min(k, len(candidates)) - 1, axis=1)[:, :k]
    rows = np.broadcast_to(np.arange(len(queries))[:, None], columns.shape)
    is_match = similarity[rows, columns] > 0
    rows, columns = rows[is_match], columns[is_match]
    return pd.DataFrame(
        {
            "item": queries["item"].to_numpy()[rows],
            "neighbour": candidates["item"].to_numpy()[columns],
            "similarity": similarity[rows, columns],
        }
    )


def route(
    block: pd.DataFrame, cell_index: CellIndex, k: int, reach: float
) -> pd.DataFrame:
    """Add the ``blocks`` to probe for each vector: its ``home`` block and those of nearby cells.

    All vectors in the block must belong to the same ``cell``.
    """
    padded = np.pad(_similarities(block, block), ((0, 0), (0, k)))
    kth_similarity = -np.partition(-padded, k - 1, axis=1)[:, k - 1, None]
    radius = np.sqrt(np.maximum(2 - 2 * kth_similarity, 0))
    is_near = _border_distances(block, cell_index.centres) <= reach * radius
    home_block = block["home"].to_numpy()[:1]
    blocks = [
        np.unique(
            np.concatenate(
                [home_block, *map(cell_index.blocks_of, np.flatnonzero(cell_mask))]
            )
        )
        for cell_mask in is_near & (kth_similarity < _SAME_DIRECTION_THRESHOLD)
    ]
    return block.drop(columns="cell").assign(blocks=blocks)


def _border_distances(block: pd.DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Compute each point's distance to the hyperplanes midway between its centroid and the rest."""
    own_centroid = centroids[block["cell"].iloc[0]]
    offsets = centroids - own_centroid
    centroid_distances = np.linalg.norm(offsets, axis=1)
    projections = (
        (project_vectors(block) - own_centroid)
        @ offsets.T
        / np.maximum(centroid_distances, 1e-12)
    )
    return centroid_distances / 2 - projections


def _similarities(queries: pd.DataFrame, candidates: pd.DataFrame) -> np.ndarray:
    """Compute the query-by-candidate cosine similarity matrix, with self-matches set to 0."""
    shared_features = np.intersect1d(
        *(
            np.concatenate(block["features"].to_list())
            for block in (queries, candidates)
        )
    )
    similarity = (
        _dense(queries, shared_features) @ _dense(candidates, shared_features).T
    )
    self_indices = pd.Index(candidates["item"]).get_indexer(queries["item"])
    similarity[np.flatnonzero(self_indices >= 0), self_indices[self_indices >= 0]] = 0
    return similarity


def _dense(block: pd.DataFrame, feature_ids: np.ndarray) -> np.ndarray:
    rows = np.repeat(np.arange(len(block)), block["features"].map(len))
    columns = pd.Index(feature_ids).get_indexer(
        np.concatenate(block["features"].to_list())
    )
    is_selected = columns >= 0
    matrix = np.zeros((len(block), len(feature_ids)))
    matrix[rows[is_selected], columns[is_selected]] = np.concatenate(
        block["weights"].to_list()
    )[is_selected]
    return matrix
