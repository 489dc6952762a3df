import itertools
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from platewatch.llm import packing
from platewatch.llm.packing_plan import _PieceInventory, plan_sequences
from platewatch.llm.vocabularies import read_tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_tuples,
    generate_words,
)

HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(1, 5), max_size=8)


@settings(deadline=None, database=None)
@given(HISTOGRAMS, st.integers(0, 30))
def test_finds_complement_when_up_to_three_pieces_fill_gap(counts, gap):
    pieces = list(Counter(counts).elements())
    feasible_sizes = [
        k for k in range(4) if gap in map(sum, itertools.combinations(pieces, k))
    ]
    inventory = _PieceInventory(
        {length: count + 2 for length, count in counts.items()}, 30
    )
    for length in counts:
        inventory.add(length, -2)
    result = inventory.complement(gap)
    assert (result is None) == (not feasible_sizes)
    if feasible_sizes:
        assert (sum(result), len(result)) == (gap, feasible_sizes[0]) and Counter(
            result
        ) <= Counter(counts)


@settings(deadline=None, database=None)
@given(HISTOGRAMS)
def test_plan_assigns_each_piece_once_within_capacity(counts):
    plan = plan_sequences(counts, 30)
    assert Counter(itertools.chain.from_iterable(plan.elements())) == counts
    assert all(0 < sum(pattern) <= 30 for pattern in plan)


def test_exact_complements_use_fewer_sequences_than_best_fit():
    assert plan_sequences({5: 1, 4: 1, 3: 3, 2: 1}, 10) == {(5, 3, 2): 1, (4, 3, 3): 1}


def test_plan_for_billions_of_pieces_is_near_lower_bound(dice):
    lengths = Counter(
        min(1024, math.ceil(dice.lognormvariate(5, 1))) for _ in range(50_000)
    )
    counts = {
        length: count * 10**5 + dice.randrange(99) for length, count in lengths.items()
    }
    plan = plan_sequences(counts, 1024)
    assert len(plan) < 4 * 1024
    assert (
        plan.total()
        <= 1.001 * sum(length * count for length, count in counts.items()) / 1024
    )


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_token_ids_match_reference_tokenizer(spark, dice, vocabulary):
    texts = [" ".join(generate_words(dice, dice.randrange(40))) for _ in range(60)]
    texts += ["a third of all rows"] * 35 + [
        "a" + " a" * 62,
        "a" + " a" * 63,
        "It's 12,5%!\x85'll",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(vocabulary))
    expected = [
        (doc_id, piece_index, 64 * piece_index, len(piece), list(piece))
        for doc_id, text in rows
        for ids in [tokenizer.encode(text or "", add_special_tokens=False).ids]
        for piece_index, piece in enumerate(itertools.batched([*ids, 1], 64))
    ]

    pieces_df = packing.tokenize_and_split(
        make_documents_df(spark, rows), read_tokenizer_file(vocabulary), 1, 64
    )
    packed_df = packing.pack(pieces_df.selectExpr("*", "0 AS rank", "0 AS offset"), 64)
    sequences = packing.assemble_sequences(packed_df).collect()
    ids = {row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequences}
    packed_rows = packed_df.collect()
    actual = [
        (*row[:4], ids[row.sequence_id][row.offset :][: row.length])
        for row in packed_rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert max(map(len, ids.values())) == 64
    assert len(ids) <= sum(map(len, ids.values())) / 64 + 2


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack(spark.sql("SELECT explode(array(0, 8, 9, NULL)) AS length"), 8)


def test_empty_input_returns_no_rows(spark):
    assert packing.pack(spark.range(0).toDF("length"), 8).collect() == []
