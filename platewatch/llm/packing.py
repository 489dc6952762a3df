"""Pack tokenized documents into as few fixed-capacity sequences as possible.

Only documents longer than a sequence are split (Ding et al., ICML 2024). Spark builds a histogram
of piece lengths, `plan_sequences` turns it into packing patterns, and each piece is assigned a slot
based on its rank among pieces of the same length.
"""

import itertools
import os
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, row_number, when
from tokenizers import Tokenizer

from platewatch.llm.arrays import (
    to_list_array,
    lengths_to_bounds,
    list_bounds,
    parent_indices,
    concat_ranges,
)
from platewatch.llm.batches import (
    WorkerSingleton,
    arrow_schema,
    map_chunks,
    select_texts,
)
from platewatch.llm.packing_plan import Pattern, plan_sequences
from platewatch.llm.words import WordCache, split_words
from platewatch.settings import get_shuffle_parallelism
from platewatch.sources.scratch import materialize

_WORDS_PER_CALL = 1000
_SPACING_PROBE = "it's  a\ttest ,\n12 x"
_SLOTS_SCHEMA = (
    "length bigint, first_rank bigint, end_rank bigint, copies bigint,"
    " first_sequence bigint, first_offset bigint"
)


class _Encoder:
    """Encode texts as token ids, caching per word if the tokenizer ignores whitespace."""

    def __init__(self, tokenizer_json: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = WordCache(self._encode_words)
        per_word_ids = [
            token for word in _SPACING_PROBE.split() for token in self._encode(word)
        ]
        self._ignores_spacing = per_word_ids == self._encode(_SPACING_PROBE)

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        ids, lengths = [], []
        for batch in itertools.batched(
            words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        ):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        return to_list_array(np.array(ids, np.uint32), lengths_to_bounds(lengths))

    def __call__(self, texts: pa.StringArray) -> pa.ListArray:
        if not self._ignores_spacing:
            return pa.array(map(self._encode, texts.to_pylist()), pa.list_(pa.uint32()))
        words = split_words(texts)
        return words.expand(self._memo(words.vocabulary))


def tokenize_and_split(
    docs: DataFrame, tokenizer_json: bytes, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into pieces of ``capacity`` tokens.

    The last piece may be shorter. Returns ``doc_id``, the zero-based ``piece`` index, ``start``
    within the document, ``length``, and ``ids`` as little-endian uint32 bytes. A null or empty text
    yields only ``eos_id``. Every row is a separate document, even if its id is null or duplicated.
    """
    encoder = WorkerSingleton(docs.sparkSession, lambda: _Encoder(tokenizer_json))

    def tokenize_chunk(chunk: pa.RecordBatch) -> dict:
        tokens = encoder.get()(chunk["text"])
        bounds = list_bounds(tokens)
        ids = np.insert(tokens.flatten().to_numpy(), bounds[1:], eos_id).astype("<u4")
        doc_lengths = np.diff(bounds) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = parent_indices(lengths_to_bounds(piece_counts))
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(
            capacity, doc_lengths[doc_indices] - piece_indices * capacity
        )
        return {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": [
                ids[a:b].tobytes()
                for a, b in itertools.pairwise(lengths_to_bounds(lengths))
            ],
        }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_chunks(select_texts(docs), tokenize_chunk, schema)


def _build_slots(plan: Counter[Pattern]) -> pa.Table:
    """Build a table of the piece rank range assigned to each length in each pattern."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, repeats in plan.items():
        offset = 0
        for length, copies in Counter(pattern).items():
            end_rank = next_rank[length] + repeats * copies
            slots.append(
                (length, next_rank[length], end_rank, copies, sequence_id, offset)
            )
            next_rank[length] = end_rank
            offset += copies * length
        sequence_id += repeats
    schema = arrow_schema(_SLOTS_SCHEMA)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, slot)) for slot in slots], schema
    )


def _rank_within_length(df: DataFrame) -> DataFrame:
    """Rank rows from 0 within each ``length``, using ``lane`` as a salt to avoid skew."""
    cum_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    offsets = (
        df.groupBy("length", "lane")
        .count()
        .withColumn("earlier", cum_count - col("count"))
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "lane").orderBy("serial")
    )
    joined = df.join(offsets.hint("merge"), ["length", "lane"])
    return joined.select(
        "row", "length", (col("earlier") + local_rank - 1).alias("rank")
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset`` based only on its ``length``.

    Existing columns with those two names are replaced, and all others are preserved. Duplicate rows
    each get their own slot. Raises `ValueError` if a length is null or outside 1 to ``capacity``.
    Empty input produces an empty result.
    """
    spark = pieces.sparkSession
    # Materialize so that the generated ids, and therefore the ranks, are stable across task retries.
    salted = materialize(
        pieces.drop("sequence_id", "offset").selectExpr(
            "struct(*) AS row",
            "bigint(length) AS length",
            "monotonically_increasing_id() AS serial",
        )
    ).withColumn("lane", pmod(F.hash("serial"), lit(get_shuffle_parallelism(spark))))

    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(salted.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )
    slots = spark.createDataFrame(
        _build_slots(plan_sequences(counts, capacity)), _SLOTS_SCHEMA
    )
    return (
        _rank_within_length(salted)
        .join(broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> so_far || ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
