import itertools
import math
import random
import re
import string
from collections import Counter

import pyarrow as pa
import pytest

from platewatch.llm import deobfuscation, toxicity
from platewatch.llm.words import code_points
from tests.llm.corpora import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_tuples,
    generate_words,
)

# The insults in this file and their obfuscated variants are synthetic test data.
INSULTS = ("idiot", "loser", "stupid", "worthless")
OBFUSCATED_INSULTS = (
    "1d10t",
    "l o s e r",
    "stuuuupid",
    "w.o.r.t.h.l.e.s.s",
    "ID!OT",
    "st*pid",
    "l 0 5 3 r",
)


def generate_toxicity_rows() -> list[tuple[int, str]]:
    """Generate 300 document rows, with insults in every fourth one."""
    rng = random.Random(1)
    rows = []
    for doc_id in range(300):
        words = generate_words(rng, 60) + ["you", "a", "good", "well", "known"]
        words += rng.choices(INSULTS, k=rng.randint(1, 3)) if doc_id % 4 == 0 else []
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
    return rows


def generate_rare_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.sample(string.ascii_lowercase, 9)) for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_toxicity_rows()
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)]
    labels = spark.createDataFrame(
        [*labels, (0, 0), (None, 1), (-1, None)], LABELS_SCHEMA
    )
    return toxicity.fit_toxicity_model(
        make_documents_df(spark, rows + EDGE_CASE_ROWS), labels
    )


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("you 1d10t!", "you idiot!"),
        ("a l o s e r, you", "a loser, you"),
        ("i d i o t", "idiot"),
        ("STUUUUPIIID\nl-o-s-e-r", "stupid\nloser"),
        ("worthle$$ $tup1d l0000ser", "worthless stupid loser"),
        (
            "a good well-known  you\t2024 3.14 !!!",
            "a good well-known  you\t2024 3.14 !!!",
        ),
        (" \n you \n\n", " \n you \n\n"),
        ("", ""),
    ],
)
def test_restores_obfuscated_text(model, written, meant):
    decoder = deobfuscation.Deobfuscator(model.character_counts)
    assert decoder.restore(pa.array([written])).to_pylist() == [meant]


@pytest.mark.parametrize("token", ["l05e.r", "ba*d3", "kk1lo0", "s-i7e"])
def test_viterbi_finds_minimum_cost_path(model, token):
    decoder = deobfuscation.Deobfuscator(model.character_counts)
    codes, offsets = code_points(pa.array([token]))
    candidates = [[] for _ in token]
    for position, code_point, cost in zip(*deobfuscation.build_lattice(codes, offsets)):
        candidates[position].append((chr(code_point) if code_point >= 0 else "", cost))

    def compute_path_cost(path) -> float:
        words = re.findall("[a-z]+", "".join(char for char, _ in path))
        ngrams = deobfuscation.word_ngrams(pa.array(words))[0]
        return sum(cost for _, cost in path) + decoder.surprise(ngrams).sum()

    best_path = min(itertools.product(*candidates), key=compute_path_cost)
    assert decoder.restore(pa.array([token]))[0].as_py() == "".join(
        char for char, _ in best_path
    )


def test_ngram_surprisal_uses_exact_counts(spark, dice):
    def extract_ngrams(words: list[str]) -> list[str]:
        return [
            f"    {word} "[i : i + 5] for word in words for i in range(len(word) + 1)
        ]

    corpus = generate_rare_words(dice, 20_000)
    ngram_counts = Counter(
        ngram[-order:] for ngram in extract_ngrams(corpus) for order in range(1, 6)
    )
    context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())

    def compute_surprisal(ngram: str) -> float:
        prob = 1 / deobfuscation._ALPHABET_SIZE
        for order in range(1, 6):
            total = context_counts[ngram[-order:-1]]
            prob += (
                deobfuscation._INTERPOLATION_WEIGHT
                * (ngram_counts[ngram[-order:]] - total * prob)
                / (total + 1)
            )
        return -math.log(prob)

    docs_df = make_documents_df(
        spark, [(doc_id, " ".join(corpus[doc_id::10])) for doc_id in range(10)]
    )
    decoder = deobfuscation.Deobfuscator(deobfuscation.count_character_ngrams(docs_df))
    query_words = corpus[:100] + generate_rare_words(dice, 100) + ["ωωωωω"]
    actual = decoder.surprise(deobfuscation.word_ngrams(pa.array(query_words))[0])
    assert actual.tolist() == pytest.approx(
        [compute_surprisal(ngram) for ngram in extract_ngrams(query_words)]
    )


def test_detects_obfuscated_insults_at_any_position(spark, model, dice):
    def make_text(num_words: int) -> str:
        return " ".join(generate_words(dice, num_words))

    toxic_texts = [
        f"{make_text(30)} {insult} {make_text(30)}" for insult in OBFUSCATED_INSULTS
    ]
    toxic_texts.append(f"{make_text(30_000)} {' you '.join(OBFUSCATED_INSULTS)}")
    rows = [
        *enumerate(toxic_texts),
        (100, make_text(60)),
        (101, make_text(30_000)),
        *EDGE_CASE_ROWS,
    ]
    scored = toxicity.score_toxicity(make_documents_df(spark, rows), model).collect()
    expected = [(doc_id, int(text in toxic_texts)) for doc_id, text in rows]
    assert to_sorted_tuples(
        (row.doc_id, row.predicted) for row in scored
    ) == to_sorted_tuples(expected)
    assert all(0 <= row.score <= 1 for row in scored)
    restored_df = toxicity.deobfuscate_texts(
        make_documents_df(spark, [(1, "You 1D10T"), (2, None)]), model
    )
    assert dict(restored_df.collect()) == {1: "you idiot", 2: ""}


@pytest.mark.parametrize("ending", ["", " {}"], ids=["copies", "near_copies"])
def test_duplicates_of_long_toxic_text_do_not_mask_other_insults(spark, dice, ending):
    rows = generate_toxicity_rows()
    benign_text = " ".join(generate_rare_words(dice, 1000))
    duplicates = [
        (doc_id, f"{benign_text} idiot{ending.format(doc_id)}")
        for doc_id in range(300, 450)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0 or doc_id >= 300)) for doc_id in range(450)]
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    skewed_model = toxicity.fit_toxicity_model(
        make_documents_df(spark, rows + duplicates), labels
    )
    scored = toxicity.score_toxicity(
        make_documents_df(spark, [*rows, (999, benign_text)]), skewed_model
    ).collect()
    flagged_ids = {row.doc_id for row in scored if row.predicted}
    assert flagged_ids - {999} == set(range(0, 300, 4))
    # Near-duplicates count as separate examples, so their shared words can be learned as toxic.
    if not ending:
        assert 999 not in flagged_ids


def test_exact_duplicates_count_as_one_training_example(spark):
    rows = generate_toxicity_rows() + [
        (doc_id, "idiot in a wheelbarrow") for doc_id in range(300, 450)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0 or doc_id >= 300)) for doc_id in range(450)]
    baseline_model, duplicates_model = (
        toxicity.fit_toxicity_model(
            make_documents_df(spark, rows),
            spark.createDataFrame(label_rows, LABELS_SCHEMA),
        )
        for label_rows in (labels[:301], labels)
    )
    assert duplicates_model.cues.tolist() == baseline_model.cues.tolist()
    assert duplicates_model.potencies == pytest.approx(baseline_model.potencies)
    assert duplicates_model.calibration == pytest.approx(baseline_model.calibration)


def test_fits_all_candidate_cues_without_truncation(spark, dice):
    words = generate_rare_words(dice, 7000)
    rows = [(True, " ".join(words))] * 3 + [(False, "a")] * 20
    sample_df = spark.createDataFrame(rows, "label boolean, text string")
    cues = toxicity._select_candidate_cues(sample_df)
    assert set(cues) == set(toxicity._cues(pa.array(words))[0])
    assert len(cues) > 2**15
    assert (toxicity._fit_noisy_or(sample_df, cues, len(rows)) > 0).all()


def test_model_without_training_data_predicts_non_toxic(spark):
    empty_df = make_documents_df(spark, [])
    empty_model = toxicity.fit_toxicity_model(
        empty_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert toxicity.score_toxicity(empty_df, empty_model).collect() == []
    scored = toxicity.score_toxicity(
        make_documents_df(spark, EDGE_CASE_ROWS), empty_model
    ).collect()
    assert [row.predicted for row in scored] == [0] * len(EDGE_CASE_ROWS)
