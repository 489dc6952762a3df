"""Forward-backward for a linear-chain conditional random field (Lafferty et al., ICML 2001)."""

import numpy as np

from platewatch.llm.arrays import lengths_to_bounds, concat_ranges


class Posterior:
    """Posterior label distribution for a batch of sequences.

    ``emissions`` has one row of positive label potentials per position, with sequences concatenated
    and delimited by ``bounds``. ``transitions[i, j]`` is the potential of label j after label i. To
    vectorize across sequences, data is packed in time-major order, longest sequence first, so the
    active sequences at each step form a contiguous slice.
    """

    def __init__(
        self, emissions: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
    ):
        lengths = np.diff(bounds)
        longest_first = np.argsort(-lengths, kind="stable")
        self._widths = np.bincount(lengths)[:0:-1].cumsum()[::-1]
        self._steps = lengths_to_bounds(self._widths)
        time_steps = concat_ranges(np.zeros_like(lengths), lengths)
        self._places = self._steps[time_steps] + np.repeat(
            np.argsort(longest_first), lengths
        )
        self._transitions = transitions.astype(emissions.dtype)

        source_indices = np.empty_like(self._places)
        source_indices[self._places] = np.arange(len(source_indices))
        self._emissions = emissions.take(source_indices, axis=0)
        self._forward = self._emissions.copy()
        self._backward = self._emissions.copy()
        self._total = np.ones_like(self._transitions)
        starts = self._steps.tolist()
        batch_sizes = self._widths.tolist()
        schedule = list(zip(starts, starts[1:], batch_sizes[1:]))
        for prev_start, next_start, batch_size in schedule:
            self._pass_on(
                self._forward, self._transitions, prev_start, next_start, batch_size
            )
        reverse_transitions = self._transitions.T.copy()
        for prev_start, next_start, batch_size in reversed(schedule):
            self._pass_on(
                self._backward, reverse_transitions, next_start, prev_start, batch_size
            )

    def _pass_on(
        self,
        messages: np.ndarray,
        transitions: np.ndarray,
        src: int,
        dst: int,
        batch_size: int,
    ):
        dst_messages = messages[dst : dst + batch_size]
        dst_messages *= messages[src : src + batch_size].dot(transitions)
        dst_messages /= dst_messages.dot(self._total)

    def marginals(self) -> np.ndarray:
        """Return the marginal label probabilities at each position, in input order."""
        joint = self._forward / self._emissions * self._backward
        return (joint / joint.dot(self._total)).take(self._places, axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        forward = self._forward[concat_ranges(self._steps[:-2], self._widths[1:])]
        backward = self._backward[len(self._backward) - len(forward) :]
        normalizers = (forward.dot(self._transitions) * backward).dot(self._total)
        return forward.T.dot(backward / normalizers) * self._transitions
