"""Dictionary-encoded words for a batch of texts, so each distinct word is processed once."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from platewatch.llm.arrays import (
    to_list_array,
    lengths_to_bounds,
    list_bounds,
    concat_ranges,
)

_MEMO_BYTES = 48 << 20
_WORD_BATCH_SIZE = 16_384


class Words(NamedTuple):
    """The word sequences of several texts, encoded as ``codes`` that index a ``vocabulary``."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> "Words":
        encoded = lists.flatten().dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), list_bounds(lists))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in order. Hashes are stable across processes."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            self.codes
        ]

    def expand(self, per_word: pa.ListArray) -> pa.ListArray:
        """Given one list per vocabulary entry, concatenate the lists for each text's words."""
        starts = list_bounds(per_word)
        lengths = np.diff(starts)[self.codes]
        values = per_word.flatten().to_numpy()[
            concat_ranges(starts[self.codes], lengths)
        ]
        return to_list_array(values, lengths_to_bounds(lengths)[self.bounds])


def word_lists(texts: pa.StringArray) -> pa.ListArray:
    """Split each text on ASCII whitespace, returning null for blank texts."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def split_words(texts: pa.StringArray) -> Words:
    """Split ``texts`` with `word_lists` and encode the result as `Words`."""
    return Words.of_lists(word_lists(texts))


def code_points(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of ``strings`` and each string's bounds."""
    joined = pc.binary_join(to_list_array(strings, np.array([0, len(strings)])), "")[
        0
    ].as_py()
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    return points, lengths_to_bounds(pc.utf8_length(strings).to_numpy())


def from_code_points(points: np.ndarray, bounds: np.ndarray) -> pa.StringArray:
    """Rebuild a string array from the output of `code_points`."""
    data = points.astype(np.uint32).tobytes().decode("utf-32-le").encode()
    byte_widths = 1 + np.searchsorted([0x80, 0x800, 0x10000], points, side="right")
    offsets = lengths_to_bounds(byte_widths)[bounds].astype(np.int32)
    return pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def is_letter(points: np.ndarray) -> np.ndarray:
    """Return whether each code point is a letter in any script."""
    return np.char.isalpha(points.view("U1"))


class WordCache:
    """Cache of ``compute`` results per distinct word, with least-frequently-used eviction."""

    def __init__(self, compute: Callable[[pa.StringArray], pa.Array]):
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)
        self._uses = np.zeros(0, np.int64)

    def __call__(self, words: pa.StringArray) -> pa.Array:
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        self._uses[hits] += 1

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        batches = (
            new_words[i : i + _WORD_BATCH_SIZE]
            for i in range(0, len(new_words), _WORD_BATCH_SIZE)
        )
        self._values = pa.concat_arrays([self._values, *map(self._compute, batches)])
        self._words = pa.concat_arrays([self._words, new_words])
        self._uses = np.pad(self._uses, (0, len(new_words)))

        values = self._values.take(cache_indices)
        while self._words.nbytes + self._values.nbytes > _MEMO_BYTES:
            top_indices = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            self._words, self._values = self._words.take(
                top_indices
            ), self._values.take(top_indices)
            self._uses = self._uses[top_indices] // 2
        return values
