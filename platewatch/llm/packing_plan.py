"""Build a bin-packing plan from a histogram of piece lengths.

A plan maps each pattern (the piece lengths in one sequence) to the number of sequences that use it.
Each pattern is repeated until too few pieces of one of its lengths remain, so plan size and
planning time depend only on the capacity, not on the corpus size.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

type Pattern = tuple[int, ...]

# Maximum number of pieces used to fill the remaining gap in a sequence exactly.
_MAX_COMPLEMENT_PIECES = 3


class _PieceInventory:
    """Unassigned pieces. ``_ways[k, s]`` counts the combinations of k lengths that sum to s."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_MAX_COMPLEMENT_PIECES + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.add(length, count)

    def _reindex(self, length: int, sizes: range, sign: int) -> None:
        for size in sizes:
            for copies in range(1, min(size, self.counts[length]) + 1):
                shift = copies * length
                self._ways[size, shift:] += sign * self._ways[size - copies, :-shift]

    def add(self, length: int, count: int) -> None:
        """Add ``count`` pieces of ``length``, or remove them if ``count`` is negative."""
        if (
            min(self.counts[length], self.counts[length] + count)
            >= _MAX_COMPLEMENT_PIECES
        ):
            self.counts[length] += count
            return
        self._reindex(length, range(1, _MAX_COMPLEMENT_PIECES + 1), -1)
        self.counts[length] += count
        self._reindex(length, range(_MAX_COMPLEMENT_PIECES, 0, -1), +1)

    def longest(self, limit: int) -> int:
        """Return the longest available length up to ``limit``, or 0 if there is none."""
        return int(np.flatnonzero(self.counts[: limit + 1]).max(initial=0))

    def _choose(self, size: int, gap: int, chosen: Pattern = ()) -> Pattern | None:
        if size == 0:
            return chosen
        # Try the most even split first to reserve short pieces for small gaps.
        lengths = np.arange(gap // size, 0, -1)
        feasible = (self.counts[lengths] > 0) & (
            self._ways[size - 1, gap - lengths] > 0
        )
        for length in map(int, lengths[feasible]):
            if self.counts[length] > chosen.count(length):
                if (
                    found := self._choose(size - 1, gap - length, (*chosen, length))
                ) is not None:
                    return found
        return None

    def complement(self, gap: int) -> Pattern | None:
        """Return the fewest available pieces (at most three) that fill ``gap`` exactly, or None."""
        sizes = np.flatnonzero(self._ways[:, gap])
        return self._choose(int(sizes[0]), gap) if len(sizes) else None


def _find_exact_fit_pattern(
    inventory: _PieceInventory, capacity: int
) -> Pattern | None:
    """Greedily take the longest pieces until the remaining gap can be filled exactly.

    Returns None if no exact fit is found. The inventory is restored before returning.
    """
    reserved: Counter[int] = Counter()
    gap, complement = capacity, None
    while complement is None and (length := inventory.longest(gap)):
        copies = int(
            min(
                inventory.counts[length], max(1, gap // length - _MAX_COMPLEMENT_PIECES)
            )
        )
        inventory.add(length, -copies)
        reserved[length] += copies
        gap -= copies * length
        complement = inventory.complement(gap)
    for length, copies in reserved.items():
        inventory.add(length, copies)
    return (
        None
        if complement is None
        else tuple(sorted([*reserved.elements(), *complement], reverse=True))
    )


def _best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Pack pieces longest first, each into the fullest sequence that still has room for it."""
    by_gap: dict[int, Counter[Pattern]] = defaultdict(Counter)
    by_gap[capacity][()] = sum(counts.values())
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap = next(gap for gap in range(length, capacity + 1) if by_gap.get(gap))
            pattern, available = by_gap[gap].popitem()
            copies = min(remaining, gap // length)
            used = min(available, remaining // copies)
            if used < available:
                by_gap[gap][pattern] = available - used
            by_gap[gap - copies * length][pattern + (length,) * copies] += used
            remaining -= used * copies
    return Counter(
        {key: n for patterns in by_gap.values() for key, n in patterns.items() if key}
    )


def plan_sequences(counts: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Pack all pieces in ``counts``: exact fits first, then best-fit decreasing for the rest."""
    inventory = _PieceInventory(counts, capacity)
    plan: Counter[Pattern] = Counter()
    residual = {}
    while longest := inventory.longest(capacity):
        if (pattern := _find_exact_fit_pattern(inventory, capacity)) is None:
            residual[longest] = int(inventory.counts[longest])
            inventory.add(longest, -residual[longest])
            continue
        required = Counter(pattern)
        repeats = min(
            int(inventory.counts[length]) // copies
            for length, copies in required.items()
        )
        for length, copies in required.items():
            inventory.add(length, -repeats * copies)
        plan[pattern] += repeats
    return plan + _best_fit_decreasing(residual, capacity)
