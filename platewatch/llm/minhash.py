"""Shingle sets and their one-permutation MinHash signatures.

Each shingle is hashed once: the leading bits select a bin, and each bin keeps its minimum hash (Li,
Owen and Zhang, NIPS 2012). Empty bins are filled by optimal densification (Shrivastava, ICML 2017):
each copies the first non-empty bin in its own probe sequence, which is the same for all documents.
"""

from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from platewatch.llm.arrays import (
    SpanHashes,
    lengths_to_bounds,
    run_start_mask,
    mix64,
    parent_indices,
    concat_ranges,
)
from platewatch.llm.words import split_words


def shingle_sets(texts: pa.StringArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, and their bounds.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words yields a single
    shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, width)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    shingles = SpanHashes(words.hashes()).of(
        starts, starts + np.repeat(widths, shingle_counts)
    )
    bounds = lengths_to_bounds(shingle_counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles, parent_indices(bounds))
    return shingles[distinct_mask], lengths_to_bounds(distinct_mask)[bounds]


def set_digests(shingles: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Return a 128-bit digest of each set from `shingle_sets`."""
    return [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(bounds.tolist())
    ]


def minhash_signatures(
    shingles: np.ndarray, bounds: np.ndarray, bins: int
) -> np.ndarray:
    """Return a signature of ``bins`` hashes per set from `shingle_sets` (zeros for empty sets)."""
    slots = parent_indices(bounds) * bins + ((shingles >> 32) * bins >> 32).astype(
        np.int64
    )
    is_bin_min = run_start_mask(slots)
    signatures = np.zeros((len(bounds) - 1, bins), np.uint64)
    filled = np.zeros(signatures.shape, bool)
    signatures.flat[slots[is_bin_min]], filled.flat[slots[is_bin_min]] = (
        shingles[is_bin_min],
        True,
    )

    rows, empty_bins = np.nonzero(~filled & (np.diff(bounds) > 0)[:, None])
    for attempt in count(1):
        if not len(rows):
            return signatures
        probed_bins = (mix64(attempt * bins + np.arange(bins)) % bins).astype(np.int64)[
            empty_bins
        ]
        is_hit = filled[rows, probed_bins]
        signatures[rows[is_hit], empty_bins[is_hit]] = signatures[
            rows[is_hit], probed_bins[is_hit]
        ]
        rows = rows[~is_hit]
        empty_bins = empty_bins[~is_hit]


def band_buckets(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each signature band to an LSH bucket, salted so different bands share no buckets."""
    salted = mix64(signatures + mix64(np.arange(signatures.shape[1])))
    return salted.reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)
