"""Training utilities for the model-based filters: folds, sampling and logistic regression."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, shiftrightunsigned, xxhash64

from platewatch.llm.batches import doc_id, select_texts
from platewatch.sources.scratch import materialize

_NEWTON_STEPS = 50


def held_out(folds: int, fold: int) -> Column:
    """Return whether a document is in ``fold``, by the CRC-32 of its id. False for null ids."""
    return (crc32(doc_id().cast("string")) % folds).eqNullSafe(fold).alias("held_out")


def uniform_hash(*columns: str) -> Column:
    """Hash ``columns`` to a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2**53


def hash_sample(df: DataFrame, max_rows: int, total_rows: int = 1) -> DataFrame:
    """Deterministically sample at most ``max_rows`` rows, selected and ordered by content hash.

    When ``total_rows`` is large, a pre-filter makes each task emit only its share of the sample
    instead of ``max_rows`` rows.
    """
    row_hash = uniform_hash(*df.columns)
    return (
        df.filter(row_hash * total_rows < 2 * max_rows)
        .orderBy(row_hash)
        .limit(max_rows)
    )


def labelled_texts(docs: DataFrame, labels: DataFrame, max_labels: int) -> DataFrame:
    """Return the ``text`` and boolean ``label`` for a sample of the labelled documents.

    Null ids and labels are ignored. Conflicting labels for a document resolve to true.
    """
    doc_labels = materialize(
        labels.select(doc_id(), col("label").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sample = broadcast(hash_sample(doc_labels, max_labels, doc_labels.count()))
    return select_texts(docs).join(sample, "doc_id").select("text", "label")


def as_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert lists of ``width`` numbers to a matrix with one row per list."""
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, width)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, ridge: float | np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights with an L2 penalty of ``ridge / 2`` times their squares."""
    weights = np.zeros(features.shape[1])
    signs = np.where(labels, 1.0, -1.0)

    def loss(w: np.ndarray) -> float:
        return (
            np.logaddexp(0, -signs * (features @ w)).sum() + (ridge * w * w).sum() / 2
        )

    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (probabilities - labels) + ridge * weights
        hessian = (features.T * (probabilities * (1 - probabilities))) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-6:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights
