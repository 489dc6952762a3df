"""Document quality scoring with a Bradley-Terry ranking model.

A document's strength is a weighted sum of its text features, and the probability that one document
is preferred to another is the logistic function of the difference in strength. The weights are
learned from preference pairs. Strengths only rank documents, so the filtering threshold is set at
a quantile of the strengths across the whole corpus.
"""

import math
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp

from platewatch.llm.arrays import (
    to_list_array,
    lengths_to_bounds,
    run_start_mask,
    mix64,
    parent_indices,
    segment_sums,
)
from platewatch.llm.batches import map_chunks, select_texts
from platewatch.llm.training import (
    as_matrix,
    fit_logistic,
    hash_sample,
    labelled_texts,
    sigmoid,
)
from platewatch.llm.words import Words, split_words
from platewatch.sources.scratch import materialize

# Byte classes whose ratios are features. All other bytes, mostly lowercase letters, are class 0.
_PROSE_MARKS = ".,;:'\"()-?"
_BYTE_KINDS = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    _PROSE_MARKS,
    "".join(char for char in string.punctuation if char not in _PROSE_MARKS),
)
_KIND_OF_BYTE = bytes(
    sum(kind for kind, chars in enumerate(_BYTE_KINDS, 1) if chr(byte) in chars)
    for byte in range(256)
)
_NUM_FEATURES = len(_BYTE_KINDS) + 7

# Each feature is piecewise linear between these quantiles, so both extremes can be penalized.
_KNOT_QUANTILES = (0, 0.02, 0.1, 0.3, 0.5, 0.7, 0.9, 0.98, 1)
_NUM_TRAINING_PAIRS = 40_000
_RIDGE = 1.0

# Quantiles are exact on strengths rounded to this step.
_STRENGTH_STEP = 1 / 256


def _repetition_ratios(
    items: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sequence's fraction of repeats of any item, and of its most frequent item."""
    keys = np.sort(parent_indices(bounds) << 32 | items)
    run_starts = np.flatnonzero(run_start_mask(keys))
    parents = keys[run_starts] >> 32
    repeats = np.diff(run_starts, append=len(keys)) - 1
    max_repeats = np.zeros(len(bounds) - 1, np.int64)
    np.maximum.at(max_repeats, parents, repeats)
    lengths = np.maximum(np.diff(bounds), 1)
    return np.bincount(parents, repeats, len(lengths)) / lengths, max_repeats / lengths


def text_features(texts: pa.StringArray) -> np.ndarray:
    """Extract language-agnostic style features, one row per text."""
    encoded = texts.cast(pa.binary()).to_pylist()
    byte_kinds = [data.translate(_KIND_OF_BYTE) for data in encoded]
    byte_ratios = [
        [
            data.count(kind) / max(len(data), 1)
            for kind in range(1, len(_BYTE_KINDS) + 1)
        ]
        for data in byte_kinds
    ]
    words = split_words(texts)
    lines = Words.of_lists(pc.split_pattern(texts, "\n"))
    lengths = pc.utf8_length(words.vocabulary).to_numpy().astype(np.int64)[words.codes]
    codes = words.codes.astype(np.int64)
    trigrams = mix64(codes ^ np.roll(codes, 1) << 21 ^ np.roll(codes, 2) << 42) >> 32
    within_doc = np.arange(len(codes)) - np.repeat(words.bounds[:-1], words.counts) >= 2
    trigram_bounds = lengths_to_bounds(np.maximum(words.counts - 2, 0))
    counts = np.maximum(words.counts, 1)
    return np.column_stack(
        [
            byte_ratios,
            np.log1p(words.counts),
            np.log1p(segment_sums(lengths, words.bounds) / counts),
            segment_sums((lengths <= 3).astype(np.int64), words.bounds) / counts,
            *_repetition_ratios(codes, words.bounds),
            _repetition_ratios(trigrams[within_doc].astype(np.int64), trigram_bounds)[
                0
            ],
            _repetition_ratios(lines.codes, lines.bounds)[0],
        ]
    )


def _piecewise_linear_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Scale each feature within each interval between its ``knots``, clipped to [0, 1]."""
    scaled = (features[:, None, :] - knots[:-1]) / np.maximum(
        np.diff(knots, axis=0), 0.02
    )
    return scaled.clip(0, 1).reshape(len(features), knots[1:].size)


class QualityModel(NamedTuple):
    """A fitted ranking model.

    ``calibration`` is the slope and intercept that map strength to the log-odds of good quality.
    """

    knots: np.ndarray
    weights: np.ndarray
    calibration: np.ndarray | None = None

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return _piecewise_linear_basis(features, self.knots) @ self.weights


def _fit_ranking(
    features: np.ndarray, better: np.ndarray, worse: np.ndarray
) -> QualityModel:
    """Fit a model by maximizing the likelihood that rows ``better`` outrank rows ``worse``."""
    knots = np.quantile(
        features if len(features) else np.zeros((1, _NUM_FEATURES)),
        _KNOT_QUANTILES,
        axis=0,
    )
    basis = _piecewise_linear_basis(features, knots)
    differences = basis[better] - basis[worse]
    return QualityModel(
        knots, fit_logistic(differences, np.ones(len(better), bool), _RIDGE)
    )


def _sample_features(
    texts: DataFrame, key: str, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the ``key`` column and feature matrix for a sample of at most ``max_rows`` texts."""

    def extract_features(chunk: pa.RecordBatch) -> dict:
        features = text_features(chunk["text"]).reshape(-1)
        bounds = np.arange(0, len(features) + 1, _NUM_FEATURES)
        return {key: chunk[key], "features": to_list_array(features, bounds)}

    schema = f"{key} {dict(texts.dtypes)[key]}, features array<double>"
    sample = hash_sample(
        map_chunks(texts, extract_features, schema), max_rows
    ).toArrow()
    return sample[key].to_numpy(), as_matrix(sample["features"], _NUM_FEATURES)


def fit_on_preferences(
    docs: DataFrame, pairs: DataFrame, max_pairs: int = _NUM_TRAINING_PAIRS
) -> QualityModel:
    """Fit a model on at most ``max_pairs`` pairs of ``better`` and ``worse`` document ids.

    Pairs with a null or unknown id are ignored.
    """
    sample = materialize(
        hash_sample(pairs.select("better", "worse").dropna(), max_pairs)
    )
    sampled_ids = broadcast(
        sample.selectExpr("explode(array(better, worse)) AS doc_id")
    )
    texts = select_texts(docs).join(sampled_ids, "doc_id", "semi")
    ids, features = _sample_features(texts, "doc_id", 2 * max_pairs)
    id_to_row = {doc_id: row for row, doc_id in enumerate(ids.tolist())}
    row_pairs = [
        (id_to_row[a], id_to_row[b])
        for a, b in sample.collect()
        if a in id_to_row and b in id_to_row
    ]
    return _fit_ranking(features, *np.array(row_pairs, int).reshape(-1, 2).T)


def fit_on_labels(
    docs: DataFrame, labels: DataFrame, max_labels: int = 30_000
) -> QualityModel:
    """Fit a model on at most ``max_labels`` rows of ``doc_id`` and ``label`` (1 means good).

    Preference pairs are built by randomly pairing good documents with bad ones. If either class is
    missing, all documents get the same strength.
    """
    is_good, features = _sample_features(
        labelled_texts(docs, labels, max_labels), "label", max_labels
    )
    rng = np.random.default_rng(0)
    num_pairs = _NUM_TRAINING_PAIRS if 0 < is_good.sum() < len(is_good) else 0
    better, worse = (
        rng.choice(np.flatnonzero(mask), num_pairs) for mask in (is_good, ~is_good)
    )
    model = _fit_ranking(features, better, worse)
    inputs = np.column_stack([model.strengths(features), np.ones(len(is_good))])
    return model._replace(calibration=fit_logistic(inputs, is_good, 1e-3))


def _quantile_threshold(
    strengths: DataFrame, model: QualityModel, drop_share: float | None
) -> float:
    """Return the strength threshold that drops the fraction of rows closest to ``drop_share``."""
    # Basis values lie in [0, 1], so the weights bound the number of bins collected to the driver.
    histogram = (
        strengths.groupBy(F.round(col("strength") / _STRENGTH_STEP)).count().collect()
    )
    if not histogram:
        return 0.0
    levels, counts = np.array(sorted(histogram)).T
    levels *= _STRENGTH_STEP
    if drop_share is None:
        slope, intercept = model.calibration
        drop_share = counts @ sigmoid(-slope * levels - intercept) / counts.sum()
    cutoff = np.abs(lengths_to_bounds(counts) - drop_share * counts.sum()).argmin()
    return float(np.mean([levels[0] - 1, *levels, levels[-1] + 1][cutoff : cutoff + 2]))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    drop_share: float | None = None,
    pass_mark: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1], ``predicted`` and the raw ``strength`` per row.

    The lowest-ranked ``drop_share`` of rows score below ``pass_mark`` and are predicted 0. For a
    model fitted on labels, it defaults to the expected fraction of bad documents in ``docs``. Tied
    strengths always get the same prediction. Null texts are scored as empty strings, null and
    duplicate ids are passed through, and empty input produces an empty result.
    """
    if drop_share is None and model.calibration is None:
        raise ValueError("a model fitted on preferences needs a drop_share")

    def score_chunk(chunk: pa.RecordBatch) -> dict:
        strength = model.strengths(text_features(chunk["text"]))
        return {"doc_id": chunk["doc_id"], "strength": strength}

    strengths = materialize(
        map_chunks(select_texts(docs), score_chunk, "doc_id bigint, strength double")
    )
    shift = math.log(pass_mark / (1 - pass_mark)) - _quantile_threshold(
        strengths, model, drop_share
    )
    score = 1 / (1 + exp(-col("strength") - shift))
    predicted = (score >= pass_mark).cast("int").alias("predicted")
    return strengths.select("doc_id", score.alias("score"), predicted, "strength")
