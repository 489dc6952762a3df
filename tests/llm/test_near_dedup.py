import numpy as np
import pyarrow as pa
import pytest

from platewatch.llm import minhash, near_dedup
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    to_sorted_tuples,
    generate_words,
)


@pytest.fixture
def rows(dice) -> corpora.Rows:
    """Near-duplicate clusters, chains and boilerplate, with many pairs around the threshold."""
    texts = [generate_words(dice, dice.randint(1, 60)) for _ in range(20)]
    for size, edits in ((120, 1), (120, 2), (150, 3), (3000, 50)):
        original = generate_words(dice, size)
        texts += [
            replace_random_words(dice, original, dice.randint(edits - 1, edits + 1))
            for _ in range(12)
        ]
    chain_words = generate_words(dice, 400)
    texts += [chain_words[start : start + 80] for start in range(0, 300, 10)]
    boilerplate = generate_words(dice, 94)
    texts += [
        boilerplate + generate_words(dice, dice.randint(10, 40)) for _ in range(40)
    ]
    texts += [texts[25]] * 30 + [
        [word.upper() for word in texts[0]],
        ["É"],
        ["é"],
        [],
        [],
    ]
    # Sharing 6 of 8 shingles is exactly at the Jaccard threshold; 5 of 7 is below it.
    texts += [
        list("abcdefghijkl"),
        list("abcdefghij"),
        list("mnopqrstuvw"),
        list("mnopqrstu"),
    ]
    ids = dice.sample(range(10_000), len(texts))
    return [
        *zip(ids, map(" ".join, texts)),
        *EDGE_CASE_ROWS,
        (None, " ".join(texts[30])),
    ]


def test_connected_components_match_brute_force(spark, rows):
    result_df = near_dedup.find_near_duplicates(make_documents_df(spark, rows))
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        corpora.near_copies(rows)
    )


@pytest.mark.usefixtures("as_if_huge")
def test_drops_near_duplicates_without_star_edges_and_preserves_columns(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_SPOKES", 0)
    docs_df = make_documents_df(spark, rows)
    deduped_df = near_dedup.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [
        row for row, reference in zip(rows, corpora.near_copies(rows)) if reference[-1]
    ]
    assert to_sorted_tuples(
        deduped_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark):
    assert near_dedup.find_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("length", [12, 60, 2000])
def test_minhash_signatures_estimate_jaccard_similarity(dice, length):
    estimates, similarities = [], []
    for _ in range(40):
        words = generate_words(dice, length)
        texts = [" ".join(words), " ".join(words[: length * 5 // 6])]
        full_sig, prefix_sig = minhash.minhash_signatures(
            *minhash.shingle_sets(pa.array(texts), 5), bins=200
        )
        assert full_sig.all() and prefix_sig.all()
        estimates.append((full_sig == prefix_sig).mean())
        full_shingles, prefix_shingles = map(corpora.shingles_of, texts)
        similarities.append(len(prefix_shingles) / len(full_shingles))
    assert np.mean(estimates) == pytest.approx(np.mean(similarities), abs=0.02)
