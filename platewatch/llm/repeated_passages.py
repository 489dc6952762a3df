"""Find candidate duplicate passages in a corpus, and an earlier occurrence of each.

Comparing all pairs of documents would take quadratic time. Two fingerprinting passes avoid that
with no false negatives. The first selects one anchor per window, the half-window with the minimum
hash (winnowing; Schleimer et al., SIGMOD 2003). Equal windows have equal anchors, so only passages
around anchors shared by two documents can be duplicates. The second hashes every window of those
passages. Fingerprints only generate candidates; they never confirm a match.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    first,
    sort_array,
    spark_partition_id,
    struct,
)

from platewatch.algorithms.joins import id_join
from platewatch.llm.arrays import (
    SpanHashes,
    to_list_array,
    lengths_to_bounds,
    run_start_mask,
    list_bounds,
    mix64,
    concat_ranges,
)
from platewatch.llm.batches import SMALL_CHUNK_BYTES, map_chunks
from platewatch.llm.words import Words, split_words, word_lists
from platewatch.sources.scratch import materialize

# Passages are split so that all windows of a passage start within one block of this many words.
BLOCK_WORDS = 512


def _anchor_width(window_size: int) -> int:
    return (window_size + 1) // 2


def _window_starts(words: Words, width: int) -> np.ndarray:
    return concat_ranges(words.bounds[:-1], np.maximum(words.counts - width + 1, 0))


def _hash_windows(words: Words, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of every window."""
    starts = _window_starts(words, window_size)
    return starts, SpanHashes(words.hashes()).of(starts, starts + window_size)


def _select_anchors(words: Words, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of each anchor. Adjacent windows usually share an anchor."""
    width = _anchor_width(window_size)
    positions = np.arange(len(words.codes) - width + 1)
    min_hashes = hashes = SpanHashes(words.hashes()).of(positions, positions + width)
    covered = 1
    num_candidates = window_size - width + 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        positions = np.where(
            min_hashes[step:] < min_hashes[:-step], positions[step:], positions[:-step]
        )
        min_hashes = np.minimum(min_hashes[step:], min_hashes[:-step])
        covered += step
    positions = positions[_window_starts(words, window_size)]
    positions = positions[run_start_mask(positions)]
    return positions, hashes[positions]


def _find_repeated_fingerprints(
    texts: DataFrame, fingerprint_fn: Callable[[Words], tuple]
) -> DataFrame:
    """Return the ``doc_id``, ``place`` and an earlier ``source`` of each repeated fingerprint.

    Each row of ``texts`` begins at word offset ``start`` of its document. The source is in an
    earlier document if there is one. Any earlier occurrence is valid, so each chunk first resolves
    duplicates locally. This limits skew: however common a fingerprint is, only one document per
    chunk is shuffled by that fingerprint, while resolved rows are partitioned by their own block.
    """

    def fingerprint_chunk(chunk: pa.RecordBatch) -> dict:
        chunk = chunk.sort_by("doc_id")
        words = split_words(chunk["text"])
        positions, hashes = fingerprint_fn(words)
        rows = np.searchsorted(words.bounds, positions, side="right") - 1
        doc_ids = chunk["doc_id"].to_numpy()[rows]
        positions = positions + (chunk["start"].to_numpy() - words.bounds[:-1])[rows]

        hash_codes = pd.factorize(hashes)[0]
        first_indices = np.flatnonzero(
            run_start_mask(np.maximum.accumulate(hash_codes))
        )[hash_codes]
        is_resolved = doc_ids[first_indices] < doc_ids
        block_keys = mix64(
            mix64(doc_ids) + (positions // BLOCK_WORDS).astype(np.uint64)
        )
        return {
            "key": np.where(is_resolved, block_keys, hashes).view(np.int64),
            "doc_id": doc_ids,
            "place": positions,
            "source": pa.StructArray.from_arrays(
                [doc_ids[first_indices], positions[first_indices].astype(np.int32)],
                ["doc_id", "place"],
                mask=pa.array(~is_resolved),
            ),
        }

    schema = "key bigint, doc_id bigint, place int, source struct<doc_id: bigint, place: int>"
    window_spec = Window.partitionBy("key").orderBy("doc_id", "place")
    window_spec = window_spec.rowsBetween(Window.unboundedPreceding, 0)
    earliest = struct(
        *(first(name).over(window_spec).alias(name) for name in ("doc_id", "place"))
    )
    return (
        map_chunks(texts, fingerprint_chunk, schema, SMALL_CHUNK_BYTES)
        .select("doc_id", "place", coalesce("source", earliest).alias("source"))
        .where("source < struct(doc_id, place)")
    )


def find_candidate_passages(texts: DataFrame, window_size: int) -> DataFrame:
    """Materialize passages covering every window shared by two documents, plus false positives.

    ``texts`` has a non-null ``doc_id``, a ``text_hash`` and a ``text``. Each passage has the same
    columns, with its words joined by single spaces, plus its word offset ``start`` in the document.
    """
    repeated_anchors = _find_repeated_fingerprints(
        texts.selectExpr("doc_id", "0 AS start", "text"),
        lambda words: _select_anchors(words, window_size),
    )
    anchors_by_doc = materialize(
        repeated_anchors.selectExpr("inline(array(struct(doc_id, place), source))")
        .groupBy("doc_id")
        .agg(sort_array(collect_set("place")).alias("anchors"))
    )

    def extract_passages(chunk: pa.RecordBatch) -> dict:
        words = word_lists(chunk["text"])
        bounds = list_bounds(words)
        rows = pc.list_parent_indices(chunk["anchors"]).to_numpy()
        anchors = chunk["anchors"].flatten().to_numpy()
        min_starts = np.maximum(anchors - (window_size - _anchor_width(window_size)), 0)
        max_starts = np.minimum(anchors, np.diff(bounds)[rows] - window_size)
        is_candidate = np.zeros(bounds[-1], bool)
        is_candidate[
            concat_ranges(
                bounds[rows] + min_starts, np.maximum(max_starts - min_starts + 1, 0)
            )
        ] = True

        positions = np.flatnonzero(is_candidate)
        rows = np.searchsorted(bounds, positions, side="right") - 1
        starts = positions - bounds[rows]
        run_ids = positions - np.arange(len(positions))
        first_indices = np.flatnonzero(
            run_start_mask(rows, run_ids, starts // BLOCK_WORDS)
        )
        lengths = np.diff(first_indices, append=len(positions)) + window_size - 1
        passage_words = words.flatten().take(
            concat_ranges(positions[first_indices], lengths)
        )
        return {
            "doc_id": chunk["doc_id"].take(rows[first_indices]),
            "text_hash": chunk["text_hash"].take(rows[first_indices]),
            "start": starts[first_indices],
            "text": pc.binary_join(
                to_list_array(passage_words, lengths_to_bounds(lengths)), " "
            ),
        }

    texts_with_anchors = id_join(
        texts, anchors_by_doc, "doc_id", "inner", spark_partition_id()
    )
    schema = "doc_id bigint, text_hash bigint, start int, text string"
    return materialize(map_chunks(texts_with_anchors, extract_passages, schema))


def find_candidate_windows(passages: DataFrame, window_size: int) -> DataFrame:
    """Return the ``doc_id``, ``place`` and ``source`` of each candidate duplicate window."""
    windows = _find_repeated_fingerprints(
        passages.drop("text_hash"), lambda words: _hash_windows(words, window_size)
    )
    return windows.where("source.doc_id < doc_id")
