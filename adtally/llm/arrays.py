"""NumPy and Arrow helpers for ragged arrays: variable-length rows stored in one flat array.

Row ``i`` is the slice from ``offsets[i]`` to ``offsets[i + 1]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets into the flat array."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def min_per_run(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum value in its run of equal keys."""
    starts, lengths = find_runs(keys)
    return np.repeat(np.minimum.reduceat(values, starts), lengths)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute a well-mixed 64-bit hash of each ordered pair of 64-bit integers."""
    mixed = left.view(np.uint64) * _GOLDEN_RATIO_64
    mixed += right.view(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MIX_A
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_B
    mixed ^= mixed >> np.uint64(31)
    return mixed


def list_array(rows: np.ndarray, values: pa.Array, row_count: int) -> pa.ListArray:
    """Group values into one Arrow list per row. Values must be sorted by row index."""
    offsets = lengths_to_offsets(np.bincount(rows, minlength=row_count))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
