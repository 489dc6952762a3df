"""Deobfuscate words such as "1d10t", "i d i o t" or "idiooot" with a noisy channel model.

Each character can be kept, replaced with a lookalike letter, or deleted if it is a filler or a
repeat, each at a cost. These candidates form a lattice, and the Viterbi algorithm finds the path
that minimizes the edit costs plus the cost under a character 5-gram model trained on the corpus's
unobfuscated words.
"""

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from platewatch.llm.arrays import (
    to_list_array,
    lengths_to_bounds,
    run_start_mask,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from platewatch.llm.batches import map_chunks, text
from platewatch.llm.words import (
    WordCache,
    Words,
    code_points,
    from_code_points,
    is_letter,
)

# Maps each lookalike character to the letters it can represent.
_LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "€": "e",
    "+": "t",
    "!": "i",
    "|": "il",
    "*": "aeiou",
}
_WORD_INTERNAL_SYMBOLS = "!|*"

# Replaces the spaces in a spelled-out word so it is treated as a single token.
_JOIN_MARKER = chr(0xFDD0)
_FILLERS = f"{_JOIN_MARKER}.-_*/~\N{ZERO WIDTH SPACE}\N{SOFT HYPHEN}"
_SPELLED_OUT = re.compile(r"(?<!\w)\S(?: {1,2}\S(?!\w)){2,}")
_MAYBE_SPELLED_OUT = r" \S {1,2}\S(\W|$)"

# Channel costs in nats.
_LOOKALIKE_COST = 3.0
_LITERAL_SYMBOL_COST = 3.5
_PATTERNED_DELETION_COST = 0.7
_ISOLATED_DELETION_COST = 6.0

# An n-gram is packed into an integer with one base-_ALPHABET_SIZE digit per symbol.
# A final digit of 0 is a wildcard.
_NGRAM_ORDER = 5
_ALPHABET_SIZE = 4096
_BOUNDARY_SYMBOL = 1
_START_CONTEXT = sum(
    _BOUNDARY_SYMBOL * _ALPHABET_SIZE**power for power in range(_NGRAM_ORDER - 1)
)
_INTERPOLATION_WEIGHT = 0.9

# Maximum characters per token part (longer tokens are split), and characters per decoding batch.
_PART_CHARACTERS = 128
_BATCH_CHARACTERS = 100_000


class NgramCounts(NamedTuple):
    """A corpus's sorted n-grams of all orders (``grams``) and their counts (``uses``)."""

    grams: np.ndarray
    uses: np.ndarray

    def of(self, ngrams: np.ndarray) -> np.ndarray:
        """Look up the count of each n-gram, returning zero for unseen ones."""
        if not len(self.grams):
            return np.zeros(len(ngrams), self.uses.dtype)
        indices = np.searchsorted(self.grams, ngrams).clip(max=len(self.grams) - 1)
        return self.uses[indices] * (self.grams[indices] == ngrams)


def _encode_symbols(codepoints: np.ndarray) -> np.ndarray:
    letter_symbols = codepoints.astype(np.int64) % (_ALPHABET_SIZE - 2) + 2
    return np.where(is_letter(codepoints), letter_symbols, _BOUNDARY_SYMBOL)


def _is_any_of(codepoints: np.ndarray, characters: str) -> np.ndarray:
    return np.isin(codepoints, [ord(character) for character in characters])


def _tokenize(texts: pa.StringArray) -> Words:
    """Lowercase and tokenize texts. To undo the split, join with spaces and call `_untokenize`."""
    texts = pc.utf8_lower(texts)
    maybe_spelled_out = pc.match_substring_regex(texts, _MAYBE_SPELLED_OUT)
    joined_texts = [
        _SPELLED_OUT.sub(lambda match: match[0].replace(" ", _JOIN_MARKER), text)
        for text in texts.filter(maybe_spelled_out).to_pylist()
    ]
    texts = pc.replace_with_mask(
        texts, maybe_spelled_out, pa.array(joined_texts, texts.type)
    )
    return Words.of_lists(
        pc.split_pattern(pc.replace_substring(texts, "\n", " \n "), " ")
    )


def _untokenize(texts: pa.StringArray) -> pa.StringArray:
    return pc.replace_substring(texts, " \n ", "\n")


def word_ngrams(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each letter and at each word's end, with per-word bounds."""
    codepoints, bounds = code_points(pc.binary_join_element_wise(words, " ", ""))
    symbols = _encode_symbols(codepoints)
    lengths = np.diff(bounds)
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    ngrams = symbols.copy()
    for lag in range(1, _NGRAM_ORDER):
        ngrams += (
            np.where(positions >= lag, np.roll(symbols, lag), _BOUNDARY_SYMBOL)
            * _ALPHABET_SIZE**lag
        )
    return ngrams, bounds


def _count_ngrams(chunk: pa.RecordBatch) -> dict:
    """Count n-grams in alphabetic tokens, skipping tokens with a letter three times in a row."""
    tokens = _tokenize(chunk["text"])
    words = pc.utf8_trim(tokens.vocabulary, ".,;:!?\"'()")
    is_alpha = np.asarray(pc.utf8_is_alpha(words))
    ngrams, bounds = word_ngrams(words.filter(is_alpha))
    has_triple = segment_sums(
        ngrams % _ALPHABET_SIZE**2 == ngrams // _ALPHABET_SIZE % _ALPHABET_SIZE**2,
        bounds,
    )
    counts = np.repeat(
        np.bincount(tokens.codes)[is_alpha] * ~has_triple, np.diff(bounds)
    )
    codes, unique_ngrams = pd.factorize(ngrams[counts > 0])
    return {
        "gram": unique_ngrams,
        "uses": np.bincount(codes, counts[counts > 0]).astype(np.int64),
    }


def count_character_ngrams(docs: DataFrame) -> NgramCounts:
    """Collect character n-gram counts for ``docs``, at 12 bytes per distinct n-gram or context."""
    ngrams_df = map_chunks(
        docs.select(text()), _count_ngrams, "gram bigint, uses bigint"
    )
    suffixes = [
        col("gram") % _ALPHABET_SIZE**order for order in range(1, _NGRAM_ORDER + 1)
    ]
    contexts = [suffix - col("gram") % _ALPHABET_SIZE for suffix in suffixes]
    counts = (
        ngrams_df.groupBy("gram")
        .agg(F.sum("uses").alias("uses"))
        .select(explode(array(*suffixes, *contexts)).alias("key"), "uses")
        .groupBy("key")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
        .sort_by("key")
    )
    return NgramCounts(
        counts["key"].to_numpy(), counts["uses"].to_numpy().astype(np.float32)
    )


def _candidate_edits(codepoints: np.ndarray, bounds: np.ndarray) -> list[tuple]:
    """Return ``(positions, replacement, cost)`` edits. A replacement of -1 means deletion."""
    lengths = np.diff(bounds)
    letter_mask = is_letter(codepoints)
    in_word = np.repeat(segment_sums(letter_mask, bounds), lengths)
    token_ids = parent_indices(bounds)
    padded_keys = np.pad(token_ids << 32 | codepoints, 2, constant_values=-1)

    def matches_at(offset: int) -> np.ndarray:
        return padded_keys[2:-2] == padded_keys[2 + offset :][: len(codepoints)]

    def is_followed_by(positions: np.ndarray, mask: np.ndarray) -> np.ndarray:
        prefix_counts = lengths_to_bounds(mask)
        return (
            prefix_counts[bounds[token_ids[positions] + 1]]
            > prefix_counts[positions + 1]
        )

    edits = []
    lookalike_positions = np.flatnonzero(
        in_word & _is_any_of(codepoints, "".join(_LOOKALIKES))
    )
    precedes_letter = is_followed_by(lookalike_positions, letter_mask)
    for character, replacements in _LOOKALIKES.items():
        allowed = precedes_letter | (character not in _WORD_INTERNAL_SYMBOLS)
        positions = lookalike_positions[
            allowed & (codepoints[lookalike_positions] == ord(character))
        ]
        edits += [
            (positions, ord(replacement), _LOOKALIKE_COST)
            for replacement in replacements
        ]

    can_be_letter = letter_mask.copy()
    can_be_letter[np.concatenate([positions for positions, _, _ in edits])] = True
    is_repeat = matches_at(-1) & can_be_letter
    is_filler = in_word & _is_any_of(codepoints, _FILLERS)
    is_filler[is_filler] = is_followed_by(np.flatnonzero(is_filler), can_be_letter)
    is_patterned = matches_at(-2) | np.where(
        is_filler, matches_at(2), matches_at(1) | np.roll(is_repeat, 2)
    )
    edits.append(
        (
            np.flatnonzero((is_repeat | is_filler) & is_patterned),
            -1,
            _PATTERNED_DELETION_COST,
        )
    )
    edits.append(
        (
            np.flatnonzero((is_repeat | is_filler) & ~is_patterned),
            -1,
            _ISOLATED_DELETION_COST,
        )
    )
    return edits


def build_lattice(
    codepoints: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions, output code points and costs of lattice arcs, sorted by position."""
    is_lookalike = _is_any_of(codepoints, "".join(_LOOKALIKES))
    identity_arcs = (
        np.arange(len(codepoints)),
        codepoints,
        _LITERAL_SYMBOL_COST * is_lookalike,
    )
    arcs = [
        np.broadcast_arrays(*group)
        for group in (identity_arcs, *_candidate_edits(codepoints, bounds))
    ]
    positions, outputs, costs = map(np.concatenate, zip(*arcs))
    order = np.argsort(positions, kind="stable")
    return positions[order], outputs[order], costs[order]


class Deobfuscator:
    """Deobfuscates text using the n-gram ``counts`` from `count_character_ngrams`."""

    def __init__(self, counts: NgramCounts):
        self._counts = counts
        self._memo = WordCache(self._restore_tokens)

    def surprise(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the interpolated negative log-probability of each n-gram's last symbol."""
        codes, unique_ngrams = pd.factorize(ngrams)
        probs = np.full(len(unique_ngrams), 1 / _ALPHABET_SIZE)
        for order in range(1, _NGRAM_ORDER + 1):
            suffixes = unique_ngrams % _ALPHABET_SIZE**order
            context_counts = self._counts.of(suffixes - unique_ngrams % _ALPHABET_SIZE)
            ngram_counts = np.minimum(self._counts.of(suffixes), context_counts)
            probs += (
                _INTERPOLATION_WEIGHT
                * (ngram_counts - context_counts * probs)
                / (context_counts + 1)
            )
        return -np.log(probs)[codes]

    def _best_paths(self, codepoints: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Viterbi-decode a batch of tokens and return the best output for each character."""
        positions, outputs, arc_costs = build_lattice(codepoints, bounds)
        arc_counts = np.bincount(positions)
        arc_starts = lengths_to_bounds(arc_counts)
        lengths = np.diff(bounds)
        symbols = np.where(
            outputs < 0, 0, _encode_symbols(outputs.clip(0).astype(np.uint32))
        )

        # Each hypothesis holds a token index, an n-gram context and the minimum cost to reach it.
        token_ids = np.arange(len(lengths))
        states = np.full(len(token_ids), _START_CONTEXT)
        costs = np.zeros(len(token_ids))
        trellis = []
        for step in range(lengths.max()):
            active = np.flatnonzero(lengths[token_ids] > step)
            active_positions = bounds[token_ids[active]] + step
            parents = np.repeat(active, arc_counts[active_positions])
            arc_ids = concat_ranges(
                arc_starts[active_positions], arc_counts[active_positions]
            )
            token_ids = token_ids[parents]
            states = states[parents]
            costs = costs[parents] + arc_costs[arc_ids]
            for next_symbols in (
                symbols[arc_ids],
                np.where(lengths[token_ids] == step + 1, _BOUNDARY_SYMBOL, 0),
            ):
                ends_word = (next_symbols == _BOUNDARY_SYMBOL) & (
                    states != _START_CONTEXT
                )
                advancing = np.flatnonzero(
                    (next_symbols > _BOUNDARY_SYMBOL) | ends_word
                )
                ngrams = states[advancing] * _ALPHABET_SIZE + next_symbols[advancing]
                costs[advancing] += self.surprise(ngrams)
                states[advancing] = ngrams % _ALPHABET_SIZE ** (_NGRAM_ORDER - 1)
                states[ends_word] = _START_CONTEXT
            best = np.lexsort((costs, states, token_ids))
            best = best[run_start_mask(token_ids[best], states[best])]
            token_ids = token_ids[best]
            states = states[best]
            costs = costs[best]
            trellis.append((token_ids, parents[best], arc_ids[best]))

        decoded = np.empty(len(codepoints), np.int64)
        path_indices = np.zeros(0, np.int64)
        for step, (token_ids, parents, arc_ids) in reversed(list(enumerate(trellis))):
            path_indices = np.append(
                path_indices, np.flatnonzero(lengths[token_ids] == step + 1)
            )
            decoded[bounds[token_ids[path_indices]] + step] = outputs[
                arc_ids[path_indices]
            ]
            path_indices = parents[path_indices]
        return decoded

    def _restore_tokens(self, tokens: pa.StringArray) -> pa.StringArray:
        codepoints, bounds = code_points(tokens)
        offsets = concat_ranges(np.zeros(len(tokens), np.int64), np.diff(bounds))
        part_bounds = np.append(
            np.flatnonzero(offsets % _PART_CHARACTERS == 0), len(codepoints)
        )
        is_editable = np.zeros(len(codepoints), bool)
        is_editable[
            np.concatenate(
                [
                    positions
                    for positions, _, _ in _candidate_edits(codepoints, part_bounds)
                ]
            )
        ] = True
        candidate_parts = np.flatnonzero(segment_sums(is_editable, part_bounds))
        starts = part_bounds[candidate_parts]
        lengths = np.diff(part_bounds)[candidate_parts]

        decoded = codepoints.astype(np.int64)
        batch_ids = np.cumsum(lengths) // _BATCH_CHARACTERS
        for batch_id in np.unique(batch_ids):
            positions = concat_ranges(
                starts[batch_ids == batch_id], lengths[batch_ids == batch_id]
            )
            decoded[positions] = self._best_paths(
                codepoints[positions], lengths_to_bounds(lengths[batch_ids == batch_id])
            )
        decoded[decoded == ord(_JOIN_MARKER)] = ord(" ")
        return from_code_points(
            decoded[decoded >= 0], lengths_to_bounds(decoded >= 0)[bounds]
        )

    def restore(self, texts: pa.StringArray) -> pa.StringArray:
        """Lowercase and deobfuscate ``texts``. Tokens with no letters are left unchanged."""
        tokens = _tokenize(texts)
        restored = self._memo(tokens.vocabulary).take(tokens.codes)
        return _untokenize(pc.binary_join(to_list_array(restored, tokens.bounds), " "))
