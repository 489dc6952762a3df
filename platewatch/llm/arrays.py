"""Hashing and indexing utilities for variable-length sequences stored in one flat array.

``bounds`` always holds the start offset of each sequence, followed by the total length.
"""

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence ``lengths`` to bounds using a prefix sum."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence containing each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal ``keys``."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each sequence in ``values`` along axis 0. Empty sequences sum to zero."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    nonempty_indices = np.flatnonzero(np.diff(bounds))
    sums[nonempty_indices] = np.add.reduceat(values, bounds[nonempty_indices], axis=0)
    return sums


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and their ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def list_bounds(lists: pa.ListArray) -> np.ndarray:
    """Return the bounds of Arrow lists in their flattened values, treating null lists as empty."""
    return lengths_to_bounds(lists.value_lengths().fill_null(0).to_numpy())


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the SplitMix64 finalizer, a bijection on 64-bit values."""
    bits = values.astype(np.uint64)
    bits ^= bits >> 30
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> 27
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> 31
    return bits


class SpanHashes:
    """A 64-bit polynomial rolling hash with O(1) span queries. ``symbols`` must be well mixed."""

    def __init__(self, symbols: np.ndarray):
        count = len(symbols)
        self._totals = np.zeros(count + 1, np.uint64)
        np.cumsum(
            symbols * np.cumprod(np.full(count, _HASH_BASE, np.uint64)),
            out=self._totals[1:],
        )
        self._undo = np.cumprod(np.full(count + 1, _HASH_BASE_INVERSE, np.uint64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._totals[ends] - self._totals[starts]) * self._undo[starts])
