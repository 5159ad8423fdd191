"""Helpers for ragged arrays, stored as flat ``values`` and list ``offsets``.

List ``i`` is ``values[offsets[i]:offsets[i + 1]]``, matching the Arrow list layout.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list, returning zero for empty lists. Booleans are summed as integers."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return totals


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    return np.append(np.flatnonzero(run_starts(values)), len(values))


def group_distinct_values(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group uint32 values into sorted, deduplicated lists and return ``(offsets, values)``."""
    pairs = np.sort(group_ids.astype(np.int64) << 32 | values)
    pairs = pairs[run_starts(pairs)]
    return np.searchsorted(pairs >> 32, np.arange(num_groups + 1)), pairs & 0xFFFFFFFF


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions in any span ``[start, end)``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow column of numeric lists to ``(offsets, values)``."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return (
        sizes_to_offsets(lists.value_lengths().to_numpy()),
        lists.flatten().to_numpy(),
    )
