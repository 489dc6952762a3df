"""Near-duplicate detection with MinHash LSH, based on the Jaccard similarity of word shingles.

1. Group documents with identical shingle sets into equivalence classes, compute their MinHash
   signatures and assign each class to one LSH bucket per band.
2. Link each bucket's members to its most representative member in a star, which yields one
   candidate per member rather than all pairs. Verify each class's top few edges on the full sets.
3. A star can miss an edge between two of its leaves, so buckets that still span multiple components
   get an exact prefix-filter join (Xiao et al., WWW 2008) across components.

The result is the connected components of all similar pairs that share a bucket. With the default
banding, the probability that a pair shares no bucket is 1 in 50,000 at a similarity of 0.75, and
1 in 8 million at 0.8.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    row_number,
    size,
    spark_partition_id,
    struct,
)

from platewatch.algorithms.components import connected_components, relabel
from platewatch.algorithms.joins import broadcast_if_small, id_join, lookup_join
from platewatch.llm import minhash
from platewatch.llm.arrays import to_list_array
from platewatch.llm.batches import SMALL_CHUNK_BYTES, map_chunks
from platewatch.llm.groups import materialize_with_node_ids, with_component_id
from platewatch.llm.rows import ROW_KEY, keyed_texts, join_on_row_key
from platewatch.sources.scratch import materialize, stored

_SPOKES = 2


class SimilarityConfig(NamedTuple):
    """Jaccard threshold, shingle size and LSH banding parameters."""

    percent: int = 75
    shingle_words: int = 5
    bands: int = 40
    band_rows: int = 5


def _compute_sketches(docs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Compute the ``size``, ``digest`` and LSH ``buckets`` of each row's shingle set."""

    def sketch_chunk(chunk: pa.RecordBatch) -> dict:
        shingles, bounds = minhash.shingle_sets(chunk["text"], rule.shingle_words)
        signatures = minhash.minhash_signatures(
            shingles, bounds, rule.bands * rule.band_rows
        )
        buckets = minhash.band_buckets(signatures, rule.bands).reshape(-1)
        return {
            **{name: chunk[name] for name in ROW_KEY},
            "size": np.diff(bounds),
            "digest": minhash.set_digests(shingles, bounds),
            "buckets": to_list_array(buckets, np.arange(len(bounds)) * rule.bands),
        }

    schema = "doc_id bigint, text_hash bigint, size bigint, digest binary, buckets array<bigint>"
    return materialize(
        map_chunks(keyed_texts(docs), sketch_chunk, schema, SMALL_CHUNK_BYTES)
    )


def _group_identical_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct set, with its ``least_id`` and a representative row key."""
    grouped = (
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("least_id"),
            count("*").alias("copies"),
            F.min(struct(*ROW_KEY, "buckets")).alias("example"),
        )
    )
    return materialize_with_node_ids(
        grouped.select("digest", "least_id", "copies", "example.*")
    )


@stored
def _bucket_memberships(classes: DataFrame) -> DataFrame:
    """Return (``node``, ``bucket``) rows for buckets with more than one member.

    ``company`` is the node's total number of collisions across all its buckets.
    """
    exploded = classes.selectExpr("node", "explode(buckets) AS bucket")
    shared_buckets = materialize(exploded.groupBy("bucket").count().filter("count > 1"))
    collisions = (
        F.sum(col("count") - 1).over(Window.partitionBy("node")).alias("company")
    )
    return id_join(exploded, shared_buckets, "bucket", "inner").select(
        "node", "bucket", collisions
    )


@stored
def _star_edges(members: DataFrame) -> DataFrame:
    """Link each node ``a`` to the few star centers ``b`` with which it shares the most buckets.

    A bucket's center is the member with the most collisions, which in a cluster of edited copies is
    the original document.
    """
    centers = members.groupBy("bucket").agg(
        expr("max_by(node, struct(company, node)) AS b")
    )
    edges = id_join(members, materialize(centers), "bucket", "inner").filter(
        "node <> b"
    )
    rank = row_number().over(Window.partitionBy("a").orderBy(desc("count"), "b"))
    ranked = (
        edges.groupBy(col("node").alias("a"), "b").count().withColumn("choice", rank)
    )
    return ranked.filter(col("choice") <= _SPOKES).select("a", "b")


@stored
def _candidate_shingle_sets(
    docs: DataFrame, classes: DataFrame, members: DataFrame, width: int
) -> DataFrame:
    """Compute ``shingles`` for each ``node`` in a shared bucket. No other sets are materialized."""
    candidates = classes.join(members.select("node").distinct(), "node", "semi")
    candidates = materialize(candidates.select(*ROW_KEY, "node"))

    def shingle_chunk(chunk: pa.RecordBatch) -> dict:
        shingles, bounds = minhash.shingle_sets(chunk["text"], width)
        return {
            "node": chunk["node"],
            "shingles": to_list_array(shingles.view(np.int64), bounds),
        }

    texts = lookup_join(
        keyed_texts(docs), candidates, ROW_KEY, "inner", spark_partition_id()
    )
    texts = texts.select("node", "text").dropDuplicates(["node"])
    return map_chunks(
        texts, shingle_chunk, "node bigint, shingles array<bigint>", SMALL_CHUNK_BYTES
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Filter the materialized ``pairs`` (``a``, ``b``) by exact Jaccard similarity."""

    def get_shingle_sets(side: str, alias: str) -> DataFrame:
        nodes = broadcast_if_small(pairs.select(side).distinct())
        return sets.toDF(side, alias).join(nodes, side, "semi")

    joined = pairs
    for side, alias, other in (("a", "ours", "b"), ("b", "theirs", "a")):
        degrees = pairs.groupBy(side).count()
        joined = id_join(
            joined, get_shingle_sets(side, alias), side, "inner", col(other), degrees
        )
    overlap = size(array_intersect("ours", "theirs"))
    total = size("ours") + size("theirs")
    is_similar = (
        overlap.cast("bigint") * (100 + percent) >= total.cast("bigint") * percent
    )
    return joined.filter(is_similar).select("a", "b")


@stored
def _find_unresolved_nodes(
    members: DataFrame, spokes: DataFrame, components: DataFrame
) -> DataFrame:
    """Return each ``node``, with its ``component``, that shares a bucket with another component.

    Two-member buckets are skipped if the pair was already compared as a star edge in ``spokes``.
    """
    labelled = relabel(
        members.withColumn("component", col("node")), "component", components
    )
    buckets = labelled.groupBy("bucket").agg(
        expr("min(component) < max(component) AS mixed"),
        expr("array(min(node), max(node), count(*)) AS span"),
    )
    compared = spokes.selectExpr("array(least(a, b), greatest(a, b), 2) AS span")
    unresolved = materialize(
        buckets.filter("mixed").join(compared, "span", "anti").select("bucket")
    )
    return (
        id_join(labelled, unresolved, "bucket", "semi")
        .select("node", "component")
        .distinct()
    )


@stored
def _build_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Build each set's prefix of rarest shingles for prefix filtering.

    A similar set in another component must contain at least one prefix shingle. Shingles found in
    only one component rank as the rarest and are omitted, so a document that shares only
    boilerplate has an empty prefix. ``rest`` counts the set's shingles from the current one onward,
    which is an upper bound on its overlap with any set whose first match is this shingle.
    """
    postings = sets.selectExpr(
        "node", "component", "size(shingles) AS size", "shingles"
    )
    postings = postings.withColumn("shingle", explode("shingles")).drop("shingles")
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"), expr("min(component) < max(component) AS crosses")
    )
    cross_component = materialize(shingle_stats.filter("crosses").drop("crosses"))
    remaining = row_number().over(
        Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    )
    ranked = id_join(postings, cross_component, "shingle", "inner").withColumn(
        "rest", remaining
    )
    return ranked.filter(f"100L * rest >= {percent}L * size").drop("holders")


@stored
def _prefix_candidate_pairs(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return the cross-component pairs (``a``, ``b``) that pass the prefix filter.

    For each shingle, the component that contains it most often is excluded from the probe side, so
    a large duplicate cluster is not joined with itself.
    """

    def overlap_condition(max_overlap: str, total_size: str) -> str:
        return f"{100 + percent}L * {max_overlap} >= {percent}L * ({total_size})"

    component_stats = prefixes.groupBy("shingle", "component").agg(
        count("*").alias("sets"), F.min("size").alias("size")
    )
    shared_shingles = component_stats.groupBy("shingle").agg(
        expr("max_by(component, struct(sets, component)) AS main"),
        F.min("size").alias("least_size"),
        count("*").alias("components"),
    )
    shared_shingles = materialize(shared_shingles.filter("components > 1"))
    candidates = id_join(prefixes, shared_shingles, "shingle", "inner")
    candidates = materialize(
        candidates.filter(overlap_condition("rest", "size + least_size"))
    )
    probes = candidates.filter("component <> main").selectExpr(
        "shingle",
        "node AS b",
        "component AS b_component",
        "size AS b_size",
        "rest AS b_rest",
    )
    return (
        id_join(candidates, probes, "shingle", "inner")
        .filter("component = main OR component < b_component")
        .filter(overlap_condition("least(rest, b_rest)", "size + b_size"))
        .selectExpr("least(node, b) AS a", "greatest(node, b) AS b")
        .distinct()
    )


def _merged(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Incrementally update the materialized ``components`` with new materialized ``edges``."""
    merges = connected_components(
        relabel(relabel(edges, "a", components), "b", components)
    )
    new_nodes = id_join(merges, components.select("node"), "node", "anti")
    return relabel(components, "component", merges).union(new_nodes)


@stored
def _find_components(
    docs: DataFrame, classes: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one edge."""
    members = _bucket_memberships(classes)
    sets = _candidate_shingle_sets(docs, classes, members, rule.shingle_words)
    edges = _star_edges(members)
    components = connected_components(_verify_pairs(edges, sets, rule.percent))

    unresolved = id_join(
        sets, _find_unresolved_nodes(members, edges, components), "node", "inner"
    )
    prefixes = _build_prefixes(unresolved, rule.percent)
    new_edges = _verify_pairs(
        _prefix_candidate_pairs(prefixes, rule.percent), sets, rule.percent
    )
    return _merged(components, materialize(new_edges))


def _flag_duplicates(docs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    sketches = _compute_sketches(docs, rule)
    classes = _group_identical_sets(sketches)
    components = _find_components(docs, classes, rule)
    similar = with_component_id(
        classes.select("node", "digest", "least_id"), components
    )
    identical = id_join(classes.filter("copies > 1"), components, "node", "anti")
    lookup = similar.select("digest", "component_id").union(
        identical.select("digest", "least_id")
    )
    return (
        lookup_join(sketches.drop("buckets"), materialize(lookup), ["digest"])
        .withColumn("component_id", coalesce("component_id", "doc_id"))
        .selectExpr(*ROW_KEY, "size AS n_shingles", "component_id")
        .withColumn("kept", expr("doc_id <=> component_id"))
    )


def find_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    The component id is the smallest id in a connected component of near duplicates, and only the
    document with that id is kept. Null texts and texts without words match nothing. A row with a
    null id is matched normally but never supplies the component id. Duplicate rows are all
    returned, with the same result. Empty input produces an empty result.
    """
    return _flag_duplicates(docs, rule).drop("text_hash")


@stored
def _duplicate_row_keys(docs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    return _flag_duplicates(docs, rule).filter("NOT kept").select(*ROW_KEY)


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, with all their columns."""
    return join_on_row_key(docs, _duplicate_row_keys(docs, rule), "anti").select(
        "row.*"
    )
