"""Document-level toxicity scoring on deobfuscated text.

Labels apply to whole documents, but toxicity comes from a few words. A noisy-OR model therefore
learns which cues (whole words and word prefixes) explain the toxic documents. A small logistic
regression model converts the count and density of cues in a text into a probability.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from platewatch.algorithms.joins import broadcast_if_small
from platewatch.llm.arrays import (
    SpanHashes,
    to_list_array,
    lengths_to_bounds,
    run_start_mask,
    list_bounds,
    mix64,
    parent_indices,
    segment_sums,
)
from platewatch.llm.batches import WorkerSingleton, map_chunks, select_texts
from platewatch.llm.deobfuscation import (
    Deobfuscator,
    NgramCounts,
    count_character_ngrams,
)
from platewatch.llm.training import (
    as_matrix,
    fit_logistic,
    hash_sample,
    labelled_texts,
    sigmoid,
)
from platewatch.llm.words import WordCache, Words, code_points, is_letter, split_words
from platewatch.sources.scratch import materialize, release

_STEM_LENGTHS = range(3, 9)

# A candidate cue must occur in this many toxic texts and be this many times rarer in clean ones.
_MIN_SUPPORT = 3
_MIN_LIFT = 4

# A cue's feature value is its count per hundred words, capped at a maximum. The penalty is a
# pseudocount added to each cue's total in clean texts, which favors one stem over its many words.
_MAX_FEATURE_VALUE = 3.0
_CUE_PENALTY = 2.0
_FITTING_STEPS = 200
_MIN_CUE_WEIGHT = 0.05


class ToxicityModel(NamedTuple):
    """Character n-gram counts, cue hashes, cue weights (``potencies``) and calibration weights."""

    character_counts: NgramCounts
    cues: np.ndarray
    potencies: np.ndarray
    calibration: np.ndarray


def _cues(tokens: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each run of letters and its prefixes, and the token index of each."""
    codepoints, bounds = code_points(tokens)
    token_ids = parent_indices(bounds)
    letter_mask = is_letter(codepoints)
    run_bounds = np.append(
        np.flatnonzero(run_start_mask(token_ids, letter_mask)), len(codepoints)
    )
    is_word = letter_mask[run_bounds[:-1]]
    starts = run_bounds[:-1][is_word]
    ends = run_bounds[1:][is_word]
    hashes = SpanHashes(mix64(codepoints))
    parts = [(~hashes.of(starts, ends), starts)]
    for length in _STEM_LENGTHS:
        prefix_starts = starts[ends - starts > length]
        parts.append((hashes.of(prefix_starts, prefix_starts + length), prefix_starts))
    cues, positions = map(np.concatenate, zip(*parts))
    return cues.view(np.int64), token_ids[positions]


def _count_cue_occurrences(
    words: Words, cues: np.ndarray, token_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (text index, cue id, count) arrays, given the ids in ``cues`` and their token ids."""
    bounds = lengths_to_bounds(np.bincount(token_ids, minlength=len(words.vocabulary)))
    text_cues = words.expand(
        to_list_array(cues[np.argsort(token_ids, kind="stable")], bounds)
    )
    pairs = np.sort(
        parent_indices(list_bounds(text_cues)) << 32 | text_cues.flatten().to_numpy()
    )
    run_starts = np.flatnonzero(run_start_mask(pairs))
    return (
        pairs[run_starts] >> 32,
        pairs[run_starts] & 0xFFFFFFFF,
        np.diff(run_starts, append=len(pairs)),
    )


def _select_candidate_cues(sample: DataFrame) -> np.ndarray:
    """Return the sorted hashes of cues that are far more common in toxic than clean documents."""

    def count_cues(chunk: pa.RecordBatch) -> dict:
        words = split_words(chunk["text"])
        hashes, token_ids = _cues(words.vocabulary)
        cue_ids, distinct_cues = pd.factorize(hashes)
        return {
            "cue": distinct_cues,
            "texts": np.bincount(_count_cue_occurrences(words, cue_ids, token_ids)[1]),
        }

    def count_cues_per_chunk(texts: DataFrame) -> DataFrame:
        return map_chunks(
            texts, count_cues, "cue bigint, texts bigint", chunk_bytes=1 << 20
        )

    toxic = sample.where("label")
    clean = sample.where("NOT label")
    toxic_counts = (
        count_cues_per_chunk(toxic).groupBy("cue").agg(F.sum("texts").alias("toxic"))
    )
    toxic_counts = materialize(toxic_counts.where(col("toxic") >= _MIN_SUPPORT))
    clean_counts = count_cues_per_chunk(clean).join(
        broadcast_if_small(toxic_counts), "cue", "semi"
    )
    clean_counts = clean_counts.groupBy("cue").agg(F.sum("texts").alias("clean"))
    class_ratio = (clean.count() + 1) / (toxic.count() + 1)
    lift = col("toxic") / (coalesce("clean", lit(0)) + 1) * class_ratio
    candidates = toxic_counts.join(clean_counts, "cue", "left").where(lift >= _MIN_LIFT)
    return np.sort(candidates.select("cue").toArrow()["cue"].to_numpy())


def _fit_noisy_or(sample: DataFrame, cues: np.ndarray, max_rows: int) -> np.ndarray:
    """Fit a weight for each cue under the model P(clean) = exp(-sum(weight * feature value))."""

    def extract_features(chunk: pa.RecordBatch) -> dict:
        words = split_words(chunk["text"])
        hashes, token_ids = _cues(words.vocabulary)
        indexer = pd.Index(cues).get_indexer(hashes)
        rows, cue_ids, counts = _count_cue_occurrences(
            words, indexer[indexer >= 0], token_ids[indexer >= 0]
        )
        values = np.minimum(100 * counts / words.counts[rows], _MAX_FEATURE_VALUE)
        bounds = lengths_to_bounds(np.bincount(rows, minlength=len(chunk)))
        return {
            "label": chunk["label"],
            "cues": to_list_array(cue_ids.astype(np.int32), bounds),
            "doses": to_list_array(values.astype(np.float32), bounds),
        }

    def to_csr_arrays(examples: pa.Table) -> tuple[np.ndarray, ...]:
        cue_ids = examples["cues"].combine_chunks()
        values = examples["doses"].combine_chunks()
        return (
            cue_ids.flatten().to_numpy(),
            values.flatten().to_numpy(),
            list_bounds(cue_ids),
        )

    schema = "label boolean, cues array<int>, doses array<float>"
    table = hash_sample(
        map_chunks(sample, extract_features, schema), max_rows
    ).toArrow()
    cue_ids, values, bounds = to_csr_arrays(table.filter(pc.invert(table["label"])))
    clean_totals = np.bincount(cue_ids, values, len(cues)) + _CUE_PENALTY
    num_clean = len(bounds)
    cue_ids, values, bounds = to_csr_arrays(table.filter(table["label"]))

    # Maximize the likelihood with damped multiplicative updates. The leak term models unseen cues.
    weights, leak = np.full(len(cues), 0.1), 0.01
    for _ in range(_FITTING_STEPS):
        hazards = leak + segment_sums(weights[cue_ids] * values, bounds)
        hazard_grads = 1 / np.expm1(hazards.clip(1e-9, 50))
        toxic_grads = np.bincount(
            cue_ids, np.repeat(hazard_grads, np.diff(bounds)) * values, len(cues)
        )
        weights *= (toxic_grads / clean_totals) ** 0.25
        leak *= (hazard_grads.sum() / num_clean) ** 0.25
    return weights


class _CueScorer:
    """Computes weighted count and density features for ``cues`` in deobfuscated text."""

    def __init__(self, cues: np.ndarray, weights: np.ndarray):
        self._cues = pd.Index(cues)
        self._potencies = np.append(weights, 0)
        self._memo = WordCache(self._weigh)

    def _weigh(self, vocabulary: pa.StringArray) -> pa.Array:
        hashes, token_ids = _cues(vocabulary)
        weights = self._potencies[self._cues.get_indexer(hashes)]
        return pa.array(-np.expm1(-np.bincount(token_ids, weights, len(vocabulary))))

    def __call__(self, texts: pa.StringArray) -> np.ndarray:
        """Return the features of each text: intercept, cue presence, log count and density."""
        words = split_words(texts)
        hits = segment_sums(
            self._memo(words.vocabulary).to_numpy()[words.codes], words.bounds
        )
        density = np.sqrt(hits / np.maximum(words.counts, 1))
        return np.column_stack(
            [np.ones(len(hits)), hits.clip(0, 1), np.log1p(hits), 10 * density]
        )


def _deobfuscate(
    texts: DataFrame, key_col: str, character_counts: NgramCounts
) -> DataFrame:
    deobfuscator = WorkerSingleton(
        texts.sparkSession, lambda: Deobfuscator(character_counts)
    )
    return map_chunks(
        texts,
        lambda chunk: {
            key_col: chunk[key_col],
            "text": deobfuscator.get().restore(chunk["text"]),
        },
        f"{key_col} {dict(texts.dtypes)[key_col]}, text string",
    )


def deobfuscate_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and the lowercased, deobfuscated ``text`` used for scoring."""
    return _deobfuscate(select_texts(docs), "doc_id", model.character_counts)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_labels: int = 25_000
) -> ToxicityModel:
    """Train on at most ``max_labels`` rows with a ``doc_id`` and a ``label`` (1 for toxic).

    Texts are deduplicated after deobfuscation and labelled toxic if any duplicate is, so duplicates
    cannot make benign words look like cues. The character model is unsupervised and is fitted on
    all ``docs``. Without toxic examples, nothing is predicted to be toxic.
    """
    character_counts = count_character_ngrams(docs)
    labelled = _deobfuscate(
        labelled_texts(docs, labels, max_labels), "label", character_counts
    )
    sample = materialize(labelled.groupBy("text").agg(F.max("label").alias("label")))
    cues = _select_candidate_cues(sample)
    weights = _fit_noisy_or(sample, cues, max_labels)
    cues, weights = (
        cues[weights >= _MIN_CUE_WEIGHT],
        weights[weights >= _MIN_CUE_WEIGHT],
    )

    def extract_features(chunk: pa.RecordBatch) -> dict:
        chunk_features = _CueScorer(cues, weights)(chunk["text"])
        return {"label": chunk["label"], "evidence": chunk_features.tolist()}

    features_df = map_chunks(
        sample, extract_features, "label boolean, evidence array<double>"
    )
    table = hash_sample(features_df, max_labels).toArrow()
    release(sample)
    # Add the empty string as an extra clean example.
    empty_features = _CueScorer(cues, weights)(pa.array([""]))
    features = np.vstack(
        [as_matrix(table["evidence"], empty_features.size), empty_features]
    )
    calibration = fit_logistic(
        features, np.append(table["label"].to_numpy(), False), 0.3
    )
    return ToxicityModel(character_counts, cues, weights, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity probability (``score``) and ``predicted`` label.

    ``predicted`` is 1 for scores of at least 0.5. Null text is treated as empty. Null and duplicate
    ids are passed through, and empty input produces an empty result.
    """
    components = WorkerSingleton(
        docs.sparkSession,
        lambda: (
            Deobfuscator(model.character_counts),
            _CueScorer(model.cues, model.potencies),
        ),
    )
    calibration = model.calibration

    def score_chunk(chunk: pa.RecordBatch) -> dict:
        deobfuscator, cue_scorer = components.get()
        scores = sigmoid(cue_scorer(deobfuscator.restore(chunk["text"])) @ calibration)
        return {"doc_id": chunk["doc_id"], "score": scores}

    scored = map_chunks(select_texts(docs), score_chunk, "doc_id bigint, score double")
    return scored.selectExpr("*", "int(score >= 0.5) AS predicted")
