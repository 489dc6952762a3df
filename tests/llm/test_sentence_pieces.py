import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from platewatch.llm import sentence_pieces
from platewatch.llm.merge_agenda import MergeAgenda
from platewatch.llm.vocabularies import read_tokenizer_file
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, to_sorted_tuples

MODEL = read_tokenizer_file("piece_bpe_32k.model")
REFERENCE_PROCESSOR = SentencePieceProcessor(model_proto=MODEL)
CODEC = sentence_pieces.PieceCodec(MODEL)

TEXTS = st.one_of(
    st.text(),
    st.text("the  ing\n\r▁=é🍕", max_size=80),
    st.text("ae=", min_size=45, max_size=120),
)


@settings(deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=6), st.booleans(), st.booleans())
def test_encode_matches_sentencepiece(texts, add_bos, add_eos):
    ids = CODEC.encode(pa.array(texts), add_bos, add_eos).to_pylist()
    assert ids == REFERENCE_PROCESSOR.encode(texts, add_bos=add_bos, add_eos=add_eos)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31_999)), min_size=1, max_size=4
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(id_lists):
    texts = CODEC.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    assert texts == [REFERENCE_PROCESSOR.decode(ids) if ids else "" for ids in id_lists]


def test_control_token_splits_multibyte_character():
    split_accent_ids = [3 + 0xC3, REFERENCE_PROCESSOR.eos_id(), 3 + 0xA9]
    decoded = CODEC.decode(pa.array([[], split_accent_ids], pa.list_(pa.int32())))
    assert decoded[1].as_py() == REFERENCE_PROCESSOR.decode(split_accent_ids)


def test_merges_highest_score_first_with_leftmost_tiebreak():
    scores = {"a": 0, "b": 0, "aa": -2, "ab": -1}
    agenda = MergeAgenda(
        {piece: (piece_id, scores[piece]) for piece_id, piece in enumerate(scores)}
    )
    assert agenda.merge("aaaab") == ["aa", "a", "ab"]


def test_encode_raises_on_sentencepiece_mismatch(monkeypatch):
    monkeypatch.setattr(MergeAgenda, "merge_rows", lambda agenda, grid: None)
    with pytest.raises(ValueError, match="differs from sentencepiece"):
        sentence_pieces.PieceCodec(MODEL).encode(
            pa.array(["", "unmerged"]), False, False
        )


def test_edge_case_rows_round_trip(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    encoded_df = sentence_pieces.encode(docs_df, MODEL, add_eos=True, with_decoded=True)
    expected_ids = [
        (doc_id, REFERENCE_PROCESSOR.encode(text or "", add_eos=True))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, token_ids, REFERENCE_PROCESSOR.decode(token_ids))
        for doc_id, token_ids in expected_ids
    ]
    assert to_sorted_tuples(encoded_df.collect()) == to_sorted_tuples(expected)
    with_null_df = encoded_df.unionByName(
        spark.sql("SELECT 0L AS doc_id"), allowMissingColumns=True
    )
    decoded = sentence_pieces.decode(with_null_df, MODEL).collect()
    assert to_sorted_tuples(decoded) == to_sorted_tuples(
        [(0, ""), *(row[::2] for row in expected)]
    )


def test_empty_input_returns_no_rows(spark):
    encoded_df = sentence_pieces.encode(make_documents_df(spark, []), MODEL)
    assert sentence_pieces.decode(encoded_df, MODEL).collect() == []
