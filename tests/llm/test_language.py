import itertools
import random

import numpy as np
import pytest

from platewatch.llm import language
from platewatch.llm.crf import Posterior
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_words

# Three synthetic languages that share the word "ok".
SYLLABLES = {"aa": "ba de ki lo mu", "bb": "sch ung ei ö st", "cc": "ция по на ст ов"}


def generate_text(rng: random.Random, lang: str, num_words: int) -> str:
    return " ".join(generate_words(rng, num_words, SYLLABLES[lang]))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, " ok ".join(generate_text(rng, lang, 8) for _ in range(4)), lang)
        for doc_id, lang in enumerate(["aa"] * 300 + ["bb"] * 30 + ["cc"] * 30)
    ]
    rows += [(-1, None, "aa"), (-2, "", "bb"), (None, "baba", "aa"), (-3, "baba", None)]
    return language.fit_language_model(
        make_documents_df(spark, rows, "lang"), max_documents=120
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 2, 2, 7, 8])
    emissions = rng.random((8, 3))
    transitions = rng.random((3, 3))
    marginals = np.zeros((8, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in itertools.pairwise(offsets):
        positions = np.arange(start, end)
        paths = [
            np.array(path, int)
            for path in itertools.product(range(3), repeat=end - start)
        ]
        weights = [
            emissions[positions, p].prod() * transitions[p[:-1], p[1:]].prod()
            for p in paths
        ]
        for path, weight in zip(paths, weights):
            marginals[positions, path] += weight / sum(weights)
            np.add.at(transition_counts, (path[:-1], path[1:]), weight / sum(weights))
    posterior = Posterior(emissions, offsets, transitions)
    assert posterior.marginals() == pytest.approx(marginals)
    assert posterior.expected_transitions() == pytest.approx(transition_counts)


def test_labels_code_switched_words_using_context(spark, model, dice):
    parts = [
        generate_text(dice, "aa", 3),
        "ok 42",
        generate_text(dice, "aa", 3),
        generate_text(dice, "bb", 2),
        "ok",
    ]
    text = " ".join(
        [*parts, generate_text(dice, "bb", 2), generate_text(dice, "cc", 4)]
    )
    spans = language.language_spans(
        make_documents_df(spark, [(1, text), (2, None)]), model
    ).collect()
    assert sorted(map(tuple, spans)) == [
        (1, 0, 8, "aa"),
        (1, 8, 13, "bb"),
        (1, 13, 17, "cc"),
    ]


def test_prediction_uses_full_text_and_is_undetermined_only_without_letters(
    spark, model, dice
):
    rows = [
        (1, f"{generate_text(dice, 'aa', 5000)}\n{generate_text(dice, 'bb', 15_000)}"),
        *EDGE_CASE_ROWS,
    ]
    predictions = language.identify_language(
        make_documents_df(spark, rows), model
    ).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert [row[1:] for row in predictions if row.doc_id == 1] == [
        ("bb", pytest.approx(0.75, abs=0.01))
    ]
    undetermined = {
        row.doc_id: row.score for row in predictions if row.lang_pred == "und"
    }
    assert undetermined == {-1: 0, -2: 0, -3: 0, -4: 0}


def test_filter_drops_low_confidence_texts_and_excluded_languages(spark, model, dice):
    texts = [generate_text(dice, lang, 20) for lang in SYLLABLES]
    rows = [
        *enumerate([*texts, " ".join(texts), " ".join(texts[1:])]),
        *EDGE_CASE_ROWS[:4],
    ]
    docs_df = make_documents_df(spark, rows)
    assert language.filter_by_language(docs_df, model).columns == docs_df.columns
    assert {
        row.doc_id for row in language.filter_by_language(docs_df, model).collect()
    } == {0, 1, 2, 4}
    assert [
        row[0]
        for row in language.filter_by_language(docs_df, model, wanted=["aa"]).collect()
    ] == [0]


def test_untrained_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    untrained_model = language.fit_language_model(make_documents_df(spark, [], "lang"))
    assert (
        language.identify_language(
            make_documents_df(spark, []), untrained_model
        ).collect()
        == []
    )
    docs_df = make_documents_df(spark, [(1, "baba"), (2, "42")])
    assert {
        row.lang_pred
        for row in language.identify_language(docs_df, untrained_model).collect()
    } == {"und"}
    assert [
        row.doc_id
        for row in language.filter_by_language(docs_df, untrained_model).collect()
    ] == [1]
