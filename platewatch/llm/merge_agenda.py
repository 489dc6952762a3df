"""Byte-pair encoding (BPE) merges using a priority queue (agenda) of adjacent symbol pairs.

A segment is split into characters, and every adjacent pair that forms a vocabulary piece is queued.
The highest-scoring pair (leftmost on ties) is merged and the new adjacent pairs are queued, until
the queue is empty (Kudo and Richardson, EMNLP 2018).
"""

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd


class MergeAgenda:
    """Applies BPE merges using ``pieces``, a mapping from each piece to its id and score."""

    def __init__(self, pieces: Mapping[str, tuple[int, float]]):
        self._pieces = pieces
        merges = {
            pieces[piece[:split]][0] << 32 | pieces[piece[split:]][0]: id_and_score
            for piece, id_and_score in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        }
        self._pairs = pd.Index(merges, dtype=np.int64)
        # The last entries are sentinels for pairs that form no piece (looked up as index -1).
        self._merged = np.array([*(piece_id for piece_id, _ in merges.values()), -1])
        self._scores = np.array(
            [*(score for _, score in merges.values()), -np.inf], np.float32
        )

    def merge(self, segment: str) -> list[str]:
        """Merge a single segment of any length using a heap, and return the resulting symbols."""
        symbols = [*segment, ""]
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(segment)))
        heap: list[tuple[float, int, str]] = []

        def enqueue_pair(left: int) -> None:
            if left >= 0 and (right := symbols[next_pos[left]]):
                if (piece := symbols[left] + right) in self._pieces:
                    heapq.heappush(heap, (-self._pieces[piece][1], left, piece))

        for left in range(len(segment)):
            enqueue_pair(left)
        while heap:
            _, left, piece = heapq.heappop(heap)
            right = next_pos[left]
            if (
                symbols[left]
                and symbols[right]
                and symbols[left] + symbols[right] == piece
            ):
                symbols[left], symbols[right] = piece, ""
                next_pos[left] = next_pos[right]
                prev_pos[next_pos[left]] = left
                enqueue_pair(prev_pos[left])
                enqueue_pair(left)
        return [symbol for symbol in symbols if symbol]

    def merge_rows(self, grid: np.ndarray) -> None:
        """Merge many short segments in place, vectorized with one row of pair scores per segment.

        Each row of ``grid`` holds one segment's character ids, padded with -1 on both sides.
        Symbols merged into their left neighbor are also set to -1.
        """
        symbols = grid.reshape(-1)
        next_pos = np.arange(1, grid.size + 1)
        prev_pos = np.arange(-1, grid.size - 1)
        merged_ids = np.empty_like(symbols)
        score_grid = np.full(grid.shape, -np.inf, np.float32)
        scores = score_grid.reshape(-1)

        def score_pairs(left: np.ndarray) -> None:
            pair_indices = self._pairs.get_indexer(
                symbols[left] << 32 | symbols[next_pos[left]]
            )
            merged_ids[left], scores[left] = (
                self._merged[pair_indices],
                self._scores[pair_indices],
            )

        score_pairs(np.flatnonzero(symbols >= 0))
        active_rows = np.arange(len(grid))
        while len(active_rows):
            left = active_rows * grid.shape[1] + score_grid[active_rows].argmax(axis=1)
            can_merge = scores[left] > -np.inf
            active_rows, left = active_rows[can_merge], left[can_merge]
            right = next_pos[left]
            symbols[left], symbols[right], scores[right] = merged_ids[left], -1, -np.inf
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            score_pairs(prev_pos[left])
            score_pairs(left)
