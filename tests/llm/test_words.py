import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from platewatch.llm import words
from platewatch.llm.batches import chunk_ranges
from tests.llm.corpora import split_words

TEXTS = st.lists(st.text() | st.text("a \t\n\x0b\x0c\r\x1c\x85\xa0"), max_size=5)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    token_lists = words.word_lists(pa.array(texts, pa.string())).to_pylist()
    assert [tokens or [] for tokens in token_lists] == [
        split_words(text) for text in texts
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_code_points_round_trip(texts):
    code_points, offsets = words.code_points(pa.array(texts, pa.string()))
    assert words.from_code_points(code_points, offsets).to_pylist() == texts


def test_full_cache_evicts_entries_and_returns_correct_results(dice, monkeypatch):
    monkeypatch.setattr(words, "_MEMO_BYTES", 600)
    computed = []
    cache = words.WordCache(
        lambda misses: computed.extend(misses.to_pylist()) or pc.utf8_upper(misses)
    )
    for _ in range(30):
        batch = ["common", *(f"w{number}" for number in dice.sample(range(200), 15))]
        assert cache(pa.array(batch)).to_pylist() == [word.upper() for word in batch]
    assert computed.count("common") == 1 and len(computed) > len(set(computed))


def test_chunks_cover_all_rows_and_split_after_oversized_row():
    texts = pa.array(["ab", "", "c", "x" * 50, "de", "f"])
    assert [texts[chunk].to_pylist()[-1] for chunk in chunk_ranges(texts, 8)] == [
        "x" * 50,
        "f",
    ]
