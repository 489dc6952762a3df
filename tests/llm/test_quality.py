import pyarrow as pa
import pytest

from platewatch.llm import quality
from tests.llm.corpora import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_tuples,
    generate_words,
)

# Synthetic corruptions used to generate low-quality test documents.
TEXT_CORRUPTIONS = (
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(words[:3] * 20),
)


@pytest.fixture
def rows(dice):
    """Document rows in which every fourth text is corrupted."""
    texts = [generate_words(dice, dice.randint(20, 200)) for _ in range(200)]
    return [
        (
            doc_id,
            " ".join(words) if doc_id % 4 else dice.choice(TEXT_CORRUPTIONS)(words),
        )
        for doc_id, words in enumerate(texts)
    ]


def test_threshold_adapts_to_low_quality_fraction(spark, rows):
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(100)] + [
        (None, 1),
        (150, None),
    ]
    model = quality.fit_on_labels(
        make_documents_df(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    for holdout_rows in (rows[100:], rows[101::2], rows[100::2]):
        scored = quality.score_quality(
            make_documents_df(spark, holdout_rows), model, pass_mark=0.7
        ).collect()
        predictions = {row.doc_id: (row.predicted, row.score >= 0.7) for row in scored}
        assert predictions == {
            doc_id: (doc_id % 4 > 0,) * 2 for doc_id, _ in holdout_rows
        }


def test_preference_model_ranks_by_noise_and_drops_bottom_quantile(spark, dice):
    def make_noisy_text(num_symbols: int) -> str:
        return " ".join(generate_words(dice, 100 - num_symbols) + ["#%"] * num_symbols)

    docs_df = make_documents_df(
        spark, [(doc_id, make_noisy_text(doc_id // 10 * 8)) for doc_id in range(100)]
    )
    pairs = [sorted(dice.sample(range(0, 100, 2), 2)) for _ in range(300)] + [
        (1, None),
        (1, 999),
    ]
    model = quality.fit_on_preferences(
        docs_df, spark.createDataFrame(pairs, "better int, worse int")
    )
    dropped = (
        quality.score_quality(docs_df, model, drop_share=0.3)
        .filter("predicted = 0")
        .collect()
    )
    assert len(dropped) == 30 and min(row.doc_id for row in dropped) >= 60
    with pytest.raises(ValueError, match="drop_share"):
        quality.score_quality(docs_df, model)


def test_text_features_are_independent_of_batching(rows):
    texts = [text or "" for _, text in EDGE_CASE_ROWS + rows[:8]]
    unbatched_features = [
        quality.text_features(pa.array([text]))[0].tolist() for text in texts
    ]
    assert quality.text_features(pa.array(texts)).tolist() == unbatched_features


def test_model_without_labels_scores_all_rows_equally(spark):
    empty_df = make_documents_df(spark, [])
    model = quality.fit_on_labels(empty_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert quality.score_quality(empty_df, model).collect() == []
    scored = quality.score_quality(
        make_documents_df(spark, EDGE_CASE_ROWS), model
    ).collect()
    assert to_sorted_tuples(row[:1] for row in scored) == to_sorted_tuples(
        row[:1] for row in EDGE_CASE_ROWS
    )
    assert len({row.score for row in scored}) == 1 and scored[0].predicted == 1
