"""A suffix automaton over passages from multiple documents (Blumer et al., 1985)."""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from operator import itemgetter


class SuffixAutomaton:
    """Accepts every word-level substring of ``passages``, given as (document id, words) pairs.

    Passages are added in id order, and each state records the document in which its substrings
    first appeared. Ignoring states added later restricts the automaton to the documents before any
    given id, so a single automaton can be queried for all documents.
    """

    def __init__(self, passages: Iterable[tuple[int, Sequence[Hashable]]]):
        transitions = [{}]
        suffix_links = [-1]
        lengths = [0]
        first_doc_ids = [0]
        last = 0
        for doc_id, words in sorted(passages, key=itemgetter(0)):
            # The None sentinel never occurs in text, so matches cannot cross passage boundaries.
            for word in (*words, None):
                state, last = last, len(transitions)
                transitions.append({})
                suffix_links.append(0)
                lengths.append(lengths[state] + 1)
                first_doc_ids.append(doc_id)
                while (
                    state >= 0
                    and (target := transitions[state].setdefault(word, last)) == last
                ):
                    state = suffix_links[state]
                if state < 0:
                    continue
                if lengths[target] == lengths[state] + 1:
                    suffix_links[last] = target
                    continue
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                suffix_links.append(suffix_links[target])
                lengths.append(lengths[state] + 1)
                first_doc_ids.append(first_doc_ids[target])
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = suffix_links[state]
        self._tables = transitions, suffix_links, lengths, first_doc_ids

    def matching_statistics(self, words: Sequence[Hashable], doc_id: int) -> list[int]:
        """Return the length of the longest match with an earlier document ending at each word."""
        transitions, suffix_links, lengths, first_doc_ids = self._tables
        match_lengths = []
        state = length = 0
        for word in words:
            while (target := transitions[state].get(word)) is None or first_doc_ids[
                target
            ] >= doc_id:
                if state == 0:
                    break
                state = suffix_links[state]
                length = lengths[state]
            else:
                state, length = target, length + 1
            match_lengths.append(length)
        return match_lengths

    def maximal_spans(
        self, words: Sequence[Hashable], doc_id: int, min_words: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the start and end of each maximal match of at least ``min_words`` words."""
        match_lengths = [*self.matching_statistics(words, doc_id), 0]
        for end, length in enumerate(match_lengths, 1):
            if length >= min_words and match_lengths[end] <= length:
                yield end - length, end
