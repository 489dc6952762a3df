"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its affixes, its character n-grams, the word itself and its membership in each
language's lexicon of common words. Learned transition weights penalize language switches. Training
needs only monolingual documents: runs of their words are concatenated into synthetic code-switched
sequences. A document's language is the one with the largest expected fraction of words.
"""

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col

from platewatch.algorithms.joins import lookup_join
from platewatch.llm.arrays import (
    SpanHashes,
    lengths_to_bounds,
    run_start_mask,
    mix64,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from platewatch.llm.batches import (
    WorkerSingleton,
    chunk_ranges,
    doc_id,
    limit_arrow_batch_size,
    map_chunks,
    text,
    select_texts,
)
from platewatch.llm.crf import Posterior
from platewatch.llm.training import hash_sample, uniform_hash
from platewatch.llm.words import (
    WordCache,
    Words,
    code_points,
    is_letter,
    split_words,
    word_lists,
)
from platewatch.sources.scratch import materialize

UNDETERMINED = "und"

_HASH_BUCKETS = 1 << 18
_NGRAM_LENGTHS = (1, 2, 3)
_AFFIX_LENGTHS = (3, 4)
_LEXICON_WORDS = 100

_RUNS_PER_DOCUMENT = 3
_MAX_RUN_WORDS = 24
_RUNS_PER_CHAIN = 3
_RUNS_PER_STEP = 300
_MIN_STEPS = 60
_EPOCHS = 1.5
_LEARNING_RATE = 0.15
_TRANSITION_LEARNING_RATE = 0.6

# Maximum penalty, in nats, that a single word can contribute against a language.
_MAX_EVIDENCE = 25


class LanguageModel(NamedTuple):
    """Log-potentials for hashed word features and transitions, with one column per language."""

    languages: list[str]
    lexicons: list[pa.StringArray]
    weights: np.ndarray
    transitions: np.ndarray


def _normalize_words(words: pa.StringArray) -> pa.StringArray:
    return pc.utf8_trim(pc.utf8_lower(words), ".,;:!?\"'()[]")


def _extract_features(
    words: pa.StringArray, lexicons: list[pa.StringArray]
) -> tuple[np.ndarray, ...]:
    """Return feature ids (weight rows) and per-word bounds. Words without letters have none."""
    normalized = _normalize_words(words)
    chars, bounds = code_points(pc.binary_join_element_wise(" ", normalized, " ", ""))
    letter_mask = is_letter(chars)
    word_indices = parent_indices(bounds)
    letters_before = lengths_to_bounds(letter_mask)
    hashes = SpanHashes(mix64(np.where(letter_mask, chars, ord(" "))))
    starts = bounds[:-1]
    ends = bounds[1:]
    positions = np.arange(len(chars))
    spans = [(starts, ends)]
    for length in _AFFIX_LENGTHS:
        spans.append((starts, np.minimum(starts + length + 1, ends)))
        spans.append((np.maximum(ends - length - 1, starts), ends))
    for length in _NGRAM_LENGTHS:
        span_starts = positions[positions + length <= ends[word_indices]]
        spans.append((span_starts, span_starts + length))

    features = []
    for span_starts, span_ends in spans:
        has_letter = letters_before[span_ends] > letters_before[span_starts]
        span_starts = span_starts[has_letter]
        span_ends = span_ends[has_letter]
        features.append(
            word_indices[span_starts] << 32
            | (hashes.of(span_starts, span_ends) % _HASH_BUCKETS).astype(np.int64)
        )
    for language_index, lexicon in enumerate(lexicons):
        features.append(
            np.flatnonzero(pc.is_in(normalized, lexicon)) << 32
            | _HASH_BUCKETS + language_index
        )
    features = np.sort(np.concatenate(features), kind="stable")
    return features & 0xFFFFFFFF, lengths_to_bounds(
        np.bincount(features >> 32, minlength=len(words))
    )


def _emissions(
    weights: np.ndarray, feature_ids: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    scores = np.column_stack(
        [segment_sums(column[feature_ids], bounds) for column in weights.T]
    )
    return np.exp(
        np.maximum(scores - scores.max(axis=1, keepdims=True), -_MAX_EVIDENCE)
    )


def _sample_training_runs(docs: DataFrame, max_documents: int) -> pa.Table:
    """Extract random runs of words from a document sample roughly balanced by language."""
    labelled = docs.select(doc_id(), col("lang").cast("string"), text())
    doc_labels = labelled.select("doc_id", "lang").dropna()
    with_counts = lookup_join(
        doc_labels, materialize(doc_labels.groupBy("lang").count()), ["lang"], "inner"
    )
    # Approximate each document's rank in a random ordering within its language.
    approx_rank = uniform_hash("doc_id") * col("count")
    sampled_ids = (
        with_counts.filter(approx_rank < max_documents)
        .orderBy(approx_rank)
        .limit(max_documents)
    )

    def extract_runs(chunk: pa.RecordBatch) -> dict:
        runs = {"lang": [], "text": []}
        for lang, doc_text, words in zip(
            chunk["lang"], chunk["text"], word_lists(chunk["text"])
        ):
            rng = np.random.default_rng(zlib.crc32(doc_text.as_buffer()))
            for length in rng.integers(
                1, _MAX_RUN_WORDS + 1, _RUNS_PER_DOCUMENT * words.is_valid
            ):
                start = rng.integers(max(len(words) - length, 0) + 1)
                runs["lang"].append(lang.as_py())
                runs["text"].append(
                    " ".join(words.values[start : start + length].to_pylist())
                )
        return runs

    sample = labelled.join(broadcast(sampled_ids), ["doc_id", "lang"], "semi")
    # In scripts without spaces a "word" can be any length, so runs are bounded in characters too.
    runs = map_chunks(sample, extract_runs, "lang string, text string").selectExpr(
        "lang", f"left(text, {20 * _MAX_RUN_WORDS}) AS text"
    )
    return hash_sample(runs, max_documents * _RUNS_PER_DOCUMENT).toArrow()


def _build_lexicon(words: pa.StringArray) -> pa.StringArray:
    word_counts = pc.value_counts(_normalize_words(words))
    word_counts = word_counts.filter(pc.utf8_is_alpha(word_counts.field("values")))
    return word_counts.sort("descending", by="counts").field("values")[:_LEXICON_WORDS]


def fit_language_model(docs: DataFrame, max_documents: int = 4000) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of at most ``max_documents`` documents.

    Rows with a null id, language or text are ignored. If no rows remain, the model's only language
    is `UNDETERMINED`.
    """
    runs = _sample_training_runs(docs, max_documents)
    languages, run_labels = np.unique(runs["lang"].to_numpy(), return_inverse=True)
    languages = languages.tolist() or [UNDETERMINED]
    words = split_words(runs["text"].combine_chunks())
    labels = np.repeat(run_labels, words.counts)
    tokens = words.vocabulary.take(words.codes)
    lexicons = [
        _build_lexicon(tokens.filter(labels == label))
        for label in range(len(languages))
    ]
    feature_ids, feature_bounds = _extract_features(words.vocabulary, lexicons)

    weights = np.zeros(
        (_HASH_BUCKETS + len(languages), len(languages)), np.float32, order="F"
    )
    transitions = np.zeros((len(languages), len(languages)), np.float32)
    weight_grad_sq = np.ones_like(weights)
    transition_grad_sq = np.ones_like(transitions)
    rng = np.random.default_rng(0)
    num_steps = max(_MIN_STEPS, int(_EPOCHS * len(runs) / _RUNS_PER_STEP))
    # AdaGrad on the log-likelihood, whose gradient is observed minus expected feature counts.
    for _ in range(num_steps if len(languages) > 1 else 0):
        batch_runs = rng.integers(len(runs), size=_RUNS_PER_STEP)
        positions = concat_ranges(words.bounds[batch_runs], words.counts[batch_runs])
        chain_bounds = lengths_to_bounds(words.counts[batch_runs])[::_RUNS_PER_CHAIN]
        feature_counts = np.diff(feature_bounds)[words.codes[positions]]
        active_features = feature_ids[
            concat_ranges(feature_bounds[words.codes[positions]], feature_counts)
        ]
        emissions = _emissions(
            weights, active_features, lengths_to_bounds(feature_counts)
        )
        posterior = Posterior(emissions, chain_bounds, np.exp(transitions))

        targets = np.eye(len(languages), dtype=np.float32)[labels[positions]]
        for language, errors in enumerate((targets - posterior.marginals()).T):
            gradient = np.bincount(
                active_features, np.repeat(errors, feature_counts), len(weights)
            )
            weight_grad_sq[:, language] += gradient**2
            weights[:, language] += (
                _LEARNING_RATE * gradient / np.sqrt(weight_grad_sq[:, language])
            )
        non_initial = np.flatnonzero(~run_start_mask(parent_indices(chain_bounds)))
        gradient = (
            targets[non_initial - 1].T @ targets[non_initial]
            - posterior.expected_transitions()
        )
        transition_grad_sq += gradient**2
        transitions += (
            _TRANSITION_LEARNING_RATE * gradient / np.sqrt(transition_grad_sq)
        )
    return LanguageModel(languages, lexicons, weights, transitions)


class _Tagger:
    def __init__(self, model: LanguageModel):
        self._model = model
        self._memo = WordCache(self._describe)

    def _describe(self, words: pa.StringArray) -> pa.FixedSizeListArray:
        """Return one row per word: a 0/1 has-letter flag followed by its emissions."""
        feature_ids, bounds = _extract_features(words, self._model.lexicons)
        emissions = _emissions(self._model.weights, feature_ids, bounds)
        rows = np.column_stack([np.diff(bounds) > 0, emissions])
        return pa.FixedSizeListArray.from_arrays(rows.reshape(-1), rows.shape[1])

    def tag(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word language probabilities and a column of 0/1 has-letter flags."""
        vocab_values = self._memo(words.vocabulary).flatten().to_numpy()
        rows = vocab_values.reshape(-1, len(self._model.languages) + 1).take(
            words.codes, axis=0
        )
        posterior = Posterior(
            rows[:, 1:], words.bounds, np.exp(self._model.transitions)
        )
        return posterior.marginals(), rows[:, :1]

    def identify(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its fraction of the words with letters."""
        words = split_words(texts)
        probabilities, has_letter = self.tag(words)
        totals = segment_sums(probabilities * has_letter, words.bounds).astype(
            np.float64
        )
        scores = totals.max(axis=1) / np.maximum(totals.sum(axis=1), 0.5)
        languages = np.array([*self._model.languages, UNDETERMINED], object)
        return languages[np.where(scores > 0, totals.argmax(axis=1), -1)], scores


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (that language's word fraction) for each row.

    Null texts and texts without letters are `UNDETERMINED` with score 0. Ties are broken
    alphabetically. Null and duplicate ids pass through. Empty input returns an empty result.
    """
    tagger = WorkerSingleton(docs.sparkSession, lambda: _Tagger(model))

    def identify(chunk: pa.RecordBatch) -> dict:
        languages, scores = tagger.get().identify(chunk["text"])
        return {"doc_id": chunk["doc_id"], "lang_pred": languages, "score": scores}

    return map_chunks(
        select_texts(docs), identify, "doc_id bigint, lang_pred string, score double"
    )


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return monolingual spans as ``doc_id``, word offsets ``start`` and ``end``, and ``lang``.

    Words without letters take the language of their neighbors. Texts without words have no spans.
    """
    tagger = WorkerSingleton(docs.sparkSession, lambda: _Tagger(model))
    languages = pa.array(model.languages)

    def find_spans(chunk: pa.RecordBatch) -> dict:
        words = split_words(chunk["text"])
        labels = tagger.get().tag(words)[0].argmax(axis=1)
        doc_indices = parent_indices(words.bounds)
        run_starts = np.flatnonzero(run_start_mask(doc_indices, labels))
        starts_in_doc = run_starts - words.bounds[doc_indices[run_starts]]
        return {
            "doc_id": chunk["doc_id"].take(doc_indices[run_starts]),
            "start": starts_in_doc,
            "end": starts_in_doc + np.diff(run_starts, append=len(labels)),
            "lang": languages.take(labels[run_starts]),
        }

    return map_chunks(
        select_texts(docs), find_spans, "doc_id bigint, start int, end int, lang string"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    wanted: list[str] | None = None,
) -> DataFrame:
    """Keep the rows whose dominant language covers at least ``min_score`` of the words.

    If ``wanted`` is given, it must include that language. Null texts and texts without letters are
    always dropped. The default threshold keeps bilingual texts and drops more heavily mixed ones.
    """
    tagger = WorkerSingleton(docs.sparkSession, lambda: _Tagger(model))

    @arrow_udf("boolean")
    def is_identified(texts: pa.Array) -> pa.Array:
        accepted = np.zeros(len(texts), bool)
        for row_slice in chunk_ranges(texts):
            languages, scores = tagger.get().identify(texts[row_slice])
            accepted[row_slice] = (scores > 0) & (scores >= min_score)
            if wanted is not None:
                accepted[row_slice] &= np.isin(languages, wanted)
        return pa.array(accepted)

    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(is_identified(text()))
