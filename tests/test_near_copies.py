"""Test near-duplicate detection on synthetic names that share trigrams with many other names."""

import itertools
import random

import pytest

from platewatch.algorithms import near_copies
from platewatch.settings import MAX_GROUP_ROWS
from tests.support import configured, make_df, collect_by_key


@pytest.mark.parametrize("group_rows", [MAX_GROUP_ROWS.default, 20])
def test_finds_all_near_duplicates_with_few_candidate_pairs(
    spark, monkeypatch, group_rows
):
    rng = random.Random(3)
    lengths = [*(rng.randint(3, 30) for _ in range(500)), *[200] * 20]
    names = ["".join(rng.choices("ABCDEÉ𠮷", k=length)) for length in lengths]
    names += [name[:-1] + "A" for name in names[::5]] + ["MNOPQRSTUVWX", "MNOPQRSTU"]
    trigrams = {name: {name[i : i + 3] for i in range(len(name) - 2)} for name in names}
    expected_pairs = {
        (a, b): similarity
        for a, b in itertools.permutations(trigrams, 2)
        if (
            similarity := len(trigrams[a] & trigrams[b])
            / len(trigrams[a] | trigrams[b])
        )
        >= 0.7
    }
    original_similar = near_copies._similar
    candidate_counts = []

    def spy_similar(pairs, threshold):
        candidate_counts.append(pairs.distinct().count())
        return original_similar(pairs, threshold)

    monkeypatch.setattr(near_copies, "_similar", spy_similar)
    # With one bucket per name, the sorting pass resolves almost no matches.
    monkeypatch.setattr(near_copies, "_BUCKET_HASHES", 1000)
    with configured(spark, {MAX_GROUP_ROWS.key: group_rows}):
        names_df = make_df(spark, [{"name": name} for name in trigrams], "name string")
        matches = collect_by_key(near_copies.near_copies(names_df, 0.7), "name")
    assert set(matches) == {name for name, _ in expected_pairs}
    assert all(
        row["similarity"] == expected_pairs[a, row["similar_name"]]
        for a, row in matches.items()
    )
    assert matches["MNOPQRSTU"]["similarity"] == 0.7
    assert sum(candidate_counts) < 2 * len(expected_pairs)
