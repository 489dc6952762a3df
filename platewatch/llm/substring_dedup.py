"""Exact substring deduplication: remove long passages that appear in an earlier document.

The reference is the set of passages with candidate duplicates in later documents. It is split into
fixed-size shards, and a suffix automaton is built for each shard. Documents are streamed through
the automata that hold their candidate sources to compute matching statistics, and maximal matches
of at least the minimum length are removed.

The hottest shards are broadcast, up to a fixed number of words, so boilerplate is matched without
a shuffle. The reference grows with the corpus, so the other shards cannot be collected on one
machine. They are cogrouped with their documents instead, salted and replicated in proportion to
their lookup count (``demand``) to limit skew. The ``lane`` column holds the salt.
"""

import functools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    expr,
    lit,
    octet_length,
    spark_partition_id,
    when,
)

from platewatch.algorithms.joins import broadcast_if_small, lookup_join
from platewatch.llm.arrays import concat_ranges
from platewatch.llm.batches import WorkerSingleton, arrow_schema, map_chunks
from platewatch.llm.repeated_passages import (
    BLOCK_WORDS,
    find_candidate_windows,
    find_candidate_passages,
)
from platewatch.llm.rows import ROW_KEY, keyed_texts, join_on_row_key
from platewatch.llm.suffix_automaton import SuffixAutomaton
from platewatch.llm.words import word_lists
from platewatch.settings import get_shuffle_parallelism
from platewatch.sources.scratch import materialize, stored

_SHARD_BLOCKS = 128
_LANE_BLOCKS = 2048

# Only shards with at most this much text are broadcast. Automaton size is linear in text size.
_BROADCAST_SHARD_BYTES = 256 << 10
BROADCAST_SHARDS = 4

_MATCHES_SCHEMA = "doc_id bigint, text_hash bigint, start int, end int"

REPEATED_WINDOWS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words
    FROM split
), windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) AS phrase
    FROM words
), repeats AS (
    SELECT *, place + 50 <= n_words AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS repeated
    FROM windows
), verdicts AS (
    SELECT doc_id, word, place, bool_or(repeated) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN verdicts USING (doc_id)
GROUP BY doc_id
"""


def _block(place: str) -> Column:
    return expr(f"int({place} DIV {BLOCK_WORDS})")


def _build_automaton(reference: pa.Table) -> SuffixAutomaton:
    passage_words = (text.split(" ") for text in reference["text"].to_pylist())
    return SuffixAutomaton(zip(reference["doc_id"].to_pylist(), passage_words))


def _match_passages(
    candidates: pa.Table, get_automaton: Callable[[int], SuffixAutomaton]
) -> dict:
    """Match each candidate's words in ``[first, end)`` against its shard; see `_MATCHES_SCHEMA`."""
    matches = {"doc_id": [], "text_hash": [], "start": [], "end": []}
    for row in candidates.to_pylist():
        offset = max(row["first"], row["start"])
        words = row["text"].split(" ")[
            offset - row["start"] : row["end"] - row["start"]
        ]
        automaton = get_automaton(row["shard"])
        for start, end in automaton.maximal_spans(
            words, row["doc_id"], row["min_words"]
        ):
            matches["doc_id"].append(row["doc_id"])
            matches["text_hash"].append(row["text_hash"])
            matches["start"].append(offset + start)
            matches["end"].append(offset + end)
    return matches


def _match_by_broadcast(candidates: DataFrame, reference: DataFrame) -> DataFrame:
    """Build a few shards' automata on executors and broadcast them to match without a shuffle."""

    def build_pickled_automaton(shard: pa.Table) -> pa.Table:
        automaton = cloudpickle.dumps(_build_automaton(shard))
        return pa.table({"shard": shard["shard"][:1], "automaton": [automaton]})

    automata_df = reference.groupBy("shard").applyInArrow(
        build_pickled_automaton, "shard bigint, automaton binary"
    )
    pickled_automata = dict(automata_df.collect())
    automata = WorkerSingleton(
        candidates.sparkSession,
        lambda: functools.cache(
            lambda shard: cloudpickle.loads(pickled_automata[shard])
        ),
    )
    return map_chunks(
        candidates,
        lambda chunk: _match_passages(chunk, automata.get()),
        _MATCHES_SCHEMA,
    )


def _match_by_shuffle(
    candidates: DataFrame, reference: DataFrame, shard_stats: DataFrame
) -> DataFrame:
    """Match ``candidates`` by cogrouping them with their shard, salted to bound the group size."""
    schema = arrow_schema(_MATCHES_SCHEMA)

    def match_group(group_candidates: pa.Table, shard: pa.Table) -> pa.Table:
        automaton = _build_automaton(shard)
        return pa.Table.from_pydict(
            _match_passages(group_candidates, lambda _: automaton), schema
        )

    def group_by_salted_shard(df: DataFrame, salt_expr: str):
        salt_counts = shard_stats.selectExpr(
            "shard", f"int(demand DIV {_LANE_BLOCKS}) + 1 AS lanes"
        )
        salted = df.join(broadcast_if_small(salt_counts), "shard").withColumn(
            "lane", expr(salt_expr)
        )
        # Automata are CPU-heavy per byte, so Spark must not coalesce these partitions by size.
        salted = salted.repartition(
            get_shuffle_parallelism(df.sparkSession), "shard", "lane"
        )
        return salted.groupBy("shard", "lane")

    salted_candidates = group_by_salted_shard(
        candidates, "pmod(hash(doc_id, start), lanes)"
    )
    replicated_shards = group_by_salted_shard(
        reference, "explode(sequence(0, lanes - 1))"
    )
    return salted_candidates.cogroup(replicated_shards).applyInArrow(
        match_group, _MATCHES_SCHEMA
    )


@stored
def find_repeated_spans(
    docs: DataFrame, min_words: int = 50, broadcast_shards: int = BROADCAST_SHARDS
) -> DataFrame:
    """Materialize the `ROW_KEY` and ``spans`` of rows that repeat text from earlier documents.

    A span holds the ``start`` and ``end`` word offsets of at least ``min_words`` consecutive words
    that also appear in a document with a smaller id. Spans are sorted and may overlap.
    """
    passages = find_candidate_passages(
        keyed_texts(docs).filter("doc_id IS NOT NULL"), min_words
    )
    block_pairs = materialize(
        find_candidate_windows(passages, min_words)
        .groupBy(
            "doc_id",
            _block("place").alias("block"),
            col("source.doc_id").alias("source_id"),
            _block("source.place").alias("source_block"),
        )
        .agg(F.min("place").alias("first"), (F.max("place") + min_words).alias("end"))
    )
    source_blocks = materialize(
        block_pairs.groupBy("source_id", "source_block").count()
    )
    shard_count = source_blocks.count() // _SHARD_BLOCKS + 1
    shard = expr(f"pmod(xxhash64(source_id, source_block), {shard_count}) AS shard")

    block_passages = passages.withColumn("block", _block("start"))
    shard_lookup = source_blocks.select("source_id", "source_block", shard, "count")
    shard_lookup = broadcast_if_small(
        shard_lookup.toDF("doc_id", "block", "shard", "demand")
    )
    reference = materialize(
        block_passages.join(shard_lookup, ["doc_id", "block"])
        .groupBy("shard", "text")
        .agg(F.min("doc_id").alias("doc_id"), F.sum("demand").alias("demand"))
    )
    shard_stats = materialize(
        reference.groupBy("shard").agg(
            F.sum("demand").alias("demand"), F.sum(octet_length("text")).alias("bytes")
        )
    )
    candidate_ranges = block_pairs.groupBy("doc_id", "block", shard).agg(
        F.min("first").alias("first"), F.max("end").alias("end")
    )
    candidates = (
        block_passages.join(
            broadcast_if_small(materialize(candidate_ranges)), ["doc_id", "block"]
        )
        .withColumn("min_words", lit(min_words))
        .filter("start + min_words <= end")
    )

    small_shards = shard_stats.filter(col("bytes") <= _BROADCAST_SHARD_BYTES)
    hot_shards = (
        small_shards.orderBy(desc("demand"), "shard").limit(broadcast_shards).collect()
    )
    is_hot = col("shard").isin([row.shard for row in hot_shards])
    matches = _match_by_broadcast(
        candidates.filter(is_hot), reference.filter(is_hot)
    ).union(
        _match_by_shuffle(
            candidates.filter(~is_hot), reference.filter(~is_hot), shard_stats
        )
    )
    spans = expr("sort_array(collect_set(struct(start, end))) AS spans")
    return matches.groupBy(*ROW_KEY).agg(spans)


def _remove_spans(text: str, spans: list[dict] | None) -> tuple[str, int]:
    """Remove the words in ``spans`` along with the whitespace that follows each.

    Return the remaining text and the number of words removed.
    """
    if not spans:
        return text, 0
    data = np.frombuffer(text.encode(), np.uint8)
    is_whitespace = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.flatnonzero(~is_whitespace & np.append(True, is_whitespace[:-1]))
    keep_mask = np.ones(len(starts), bool)
    for span in spans:
        keep_mask[span["start"] : span["end"]] = False
    remaining = data[
        concat_ranges(starts[keep_mask], np.diff(starts, append=len(data))[keep_mask])
    ].tobytes()
    remaining = data[: starts[0] * keep_mask[0]].tobytes() + remaining
    return (remaining if keep_mask[-1] else remaining.rstrip()).decode(), int(
        (~keep_mask).sum()
    )


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 50, broadcast_shards: int = BROADCAST_SHARDS
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_words``, ``n_removed`` and ``spans`` per row.

    Words are split on ASCII whitespace and compared without normalization. All spans are found in
    the original input before any removal, and the remaining words keep their spacing. Null text is
    treated as empty. Repeats within the same id are ignored, so duplicate rows get the same result.
    Rows with a null id are neither modified nor used as a match source. Empty input produces an
    empty result.
    """
    repeated_spans = find_repeated_spans(docs, min_words, broadcast_shards)

    def deduplicate_chunk(chunk: pa.RecordBatch) -> dict:
        texts = chunk["text"].to_pylist()
        spans = chunk["spans"].to_pylist()
        deduplicated_texts, removed_counts = zip(*map(_remove_spans, texts, spans))
        return {
            "doc_id": chunk["doc_id"],
            "text": deduplicated_texts,
            "n_words": word_lists(chunk["text"]).value_lengths().fill_null(0),
            "n_removed": removed_counts,
            "spans": chunk["spans"].fill_null([]),
        }

    texts_with_spans = lookup_join(
        keyed_texts(docs), repeated_spans, ROW_KEY, "left", spark_partition_id()
    )
    schema = (
        "doc_id bigint, text string, n_words bigint, n_removed bigint,"
        " spans array<struct<start: int, end: int>>"
    )
    return map_chunks(texts_with_spans, deduplicate_chunk, schema)


def strip_repeated_spans(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Deduplicate ``text`` as in `remove_repeated_spans`, preserving all other columns.

    Rows that have all their words removed are dropped. Rows without spans are passed through
    unchanged, including those with null text.
    """

    @arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = map(_remove_spans, texts.to_pylist(), spans.to_pylist())
        return pa.array([text for text, _ in results], pa.string())

    affected_text = when(col("spans").isNotNull(), col("row.text"))
    return (
        join_on_row_key(docs, find_repeated_spans(docs, min_words), "left")
        # Marked nondeterministic only to stop Spark from re-evaluating the UDF for the filter.
        .withColumn(
            "left", remove_spans_udf.asNondeterministic()(affected_text, "spans")
        )
        .filter("NOT left <=> ''")
        .select(col("row").withField("text", coalesce("left", "row.text")).alias("row"))
        .select("row.*")
    )
