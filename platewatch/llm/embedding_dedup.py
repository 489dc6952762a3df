"""Near-duplicate detection for embeddings, using an inverted multi-index and exact verification.

Identical vectors form one equivalence class. Each class is assigned to its nearest index cell (as a
"resident") and probes nearby cells (as a "visitor"), nearest first, until the target recall is met.
A cell's visitors and residents are compared by matrix multiplication. Large cells are split into
tiles of bounded size, and each tile emits link counts and a spanning forest instead of all pairs.

A dense cluster of near-duplicates would still take quadratic time. However, by the triangle
inequality, all vectors within half the threshold angle of a pivot are linked. Members of such a
"core" are only counted, and are compared only with vectors outside the core.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, first

from platewatch.algorithms.components import connected_components
from platewatch.algorithms.hints import spread
from platewatch.algorithms.joins import lookup_join
from platewatch.llm.arrays import run_start_mask, list_bounds, parent_indices
from platewatch.llm.batches import WorkerSingleton, arrow_schema
from platewatch.llm.groups import materialize_with_node_ids, with_component_id
from platewatch.llm.multi_index import fit_multi_index
from platewatch.llm.training import hash_sample
from platewatch.settings import get_shuffle_parallelism
from platewatch.sources.scratch import materialize, release

_CLASSES_PER_CELL = 32
_ROWS_PER_CODEWORD = 8
TILE_ROWS = 1024

# A cluster gets a pivot if it has at least _MIN_CLUSTER_SIZE members in the sample.
_MIN_CLUSTER_SIZE = 8
_CLUSTER_SAMPLE_SIZE = 2048

# Vectors are compared only within a scope, i.e. the same label and dimension.
_CELL_KEYS = ("scope", "cell")
_TILE_KEYS = (*_CELL_KEYS, "resident_core", "resident_block", "visitor_block")
_LINKS_SCHEMA = "node bigint, links bigint, partner bigint"


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack same-dimension vectors, scaling each by a power of two so squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _sample_unit_vectors(classes: DataFrame, count: int, rows: int) -> np.ndarray:
    """Sample up to ``rows`` unit vectors of the most common dimension (a placeholder if empty)."""
    if count == 0:
        return np.ones((1, 1))
    sample = hash_sample(classes.select("digest", "vector"), rows, count).toArrow()
    vectors = sample["vector"].combine_chunks()
    dims = vectors.value_lengths().to_numpy()
    return _l2_normalize(
        _to_scaled_matrix(vectors.filter(dims == np.bincount(dims).argmax()))
    )


def _find_pivots(sample: np.ndarray, cosine: float) -> np.ndarray:
    """Return the normalized centroid of each dense cluster in ``sample``."""
    adjacency = sample @ sample.T >= cosine
    pivots = []
    while (
        members := np.flatnonzero(adjacency[adjacency.sum(axis=1).argmax()])
    ).size >= _MIN_CLUSTER_SIZE:
        pivots.append(sample[members].mean(axis=0))
        adjacency[:, members] = False
    return _l2_normalize(np.reshape(pivots, (-1, sample.shape[1])))


def _assign_cores(vectors: np.ndarray, pivots: np.ndarray, cosine: float) -> np.ndarray:
    """Map each unit vector to a pivot strictly within half the threshold angle, or -1 if none."""
    if not len(pivots) or vectors.shape[1] != pivots.shape[1]:
        return np.full(len(vectors), -1)
    in_core = vectors @ pivots.T >= math.sqrt((1 + cosine) / 2) + 1e-9
    return np.where(in_core.any(axis=1), in_core.argmax(axis=1), -1)


def _build_index(
    classes: DataFrame, cosine: float, recall: float, sample_rows: int
) -> DataFrame:
    """Materialize each class with its ``core`` and the ``cells`` it probes, home cell first."""
    count = classes.count()
    sample = _sample_unit_vectors(classes, count, sample_rows)
    num_codewords = (
        min(math.isqrt(count // _CLASSES_PER_CELL), len(sample) // _ROWS_PER_CODEWORD)
        + 1
    )
    index_and_pivots = (
        fit_multi_index(sample, num_codewords, cosine, recall),
        _find_pivots(sample[:_CLUSTER_SAMPLE_SIZE], cosine),
    )
    worker_state = WorkerSingleton(classes.sparkSession, lambda: index_and_pivots)

    @arrow_udf("core bigint, cells array<bigint>")
    def assign_core_and_cells(vectors: pa.Array) -> pa.Array:
        index, pivots = worker_state.get()
        dims = vectors.value_lengths().to_numpy()
        cores = []
        cells = []
        for dim in np.unique(dims):
            unit_vectors = _l2_normalize(_to_scaled_matrix(vectors.filter(dims == dim)))
            cores += _assign_cores(unit_vectors, pivots, cosine).tolist()
            cells += index.traverse(unit_vectors)
        assignments = pa.StructArray.from_arrays([cores, cells], ["core", "cells"])
        return assignments.take(np.argsort(np.argsort(dims, kind="stable")))

    rows = spread(classes.select("node", "scope", "copies", "vector"), "node")
    return materialize(
        rows.withColumn("place", assign_core_and_cells("vector")).select(
            *rows.columns, "place.*"
        )
    )


def _find_core_links(indexed: DataFrame) -> DataFrame:
    """Count the links within each core, returning `_LINKS_SCHEMA` rows."""
    members = indexed.filter("core >= 0").select("scope", "core", "node", "copies")
    core_stats = members.groupBy("scope", "core").agg(
        F.sum("copies").alias("vectors"), F.min("node").alias("partner")
    )
    joined = lookup_join(members, materialize(core_stats), ["scope", "core"], "inner")
    return joined.selectExpr("node", "vectors - copies AS links", "partner").filter(
        "links > 0"
    )


def _tiles(indexed: DataFrame, tile_rows: int) -> DataFrame:
    """Assign classes to tiles, with one row per class, tile and role (``visitor`` or resident)."""
    probes = indexed.selectExpr("*", "posexplode(cells) AS (stop, cell)")
    probes_per_cell = F.sum("visits").over(Window.partitionBy(*_CELL_KEYS))
    layout = materialize(
        probes.groupBy(*_CELL_KEYS, "core")
        .agg(expr("count_if(stop = 0) AS residents"), F.count("*").alias("visits"))
        .withColumn("visitors", probes_per_cell - expr("IF(core >= 0, visits, 0)"))
        .filter("residents > 0 AND visitors > int(core < 0)")
        .selectExpr(
            *_CELL_KEYS,
            "core AS resident_core",
            f"int(ceil(residents / {tile_rows})) AS resident_blocks",
            f"int(ceil(visitors / {tile_rows})) AS visitor_blocks",
        )
    )
    probes = lookup_join(probes, layout, _CELL_KEYS, "inner", col("node"))

    def assign_blocks(rows: DataFrame, role: str, other_role: str) -> DataFrame:
        return rows.selectExpr(
            *_CELL_KEYS,
            "resident_core",
            "node",
            "copies",
            "vector",
            "cells",
            f"{role == 'visitor'} AS visitor",
            f"pmod(hash(node), {role}_blocks) AS {role}_block",
            f"explode(sequence(0, {other_role}_blocks - 1)) AS {other_role}_block",
        )

    residents = assign_blocks(
        probes.filter("stop = 0 AND core = resident_core"), "resident", "visitor"
    )
    visitors = assign_blocks(
        probes.filter("core < 0 OR core <> resident_core"), "visitor", "resident"
    )
    return residents.unionByName(visitors)


def _bipartite_components(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column with the smallest column index in its connected component."""
    sentinel = adjacency.shape[1]
    column_labels = np.arange(sentinel)
    while True:
        row_labels = np.where(adjacency, column_labels, sentinel).min(axis=1)
        propagated = np.minimum(
            column_labels,
            np.where(adjacency, row_labels[:, None], sentinel).min(axis=0),
        )
        if (propagated == column_labels).all():
            return row_labels, column_labels
        column_labels = propagated[propagated]


def _run_bounds(rows: pa.RecordBatch, *keys: str) -> list[tuple[int, int]]:
    """Return the start and end offsets of each run of ``rows`` with equal ``keys``."""
    is_run_start = run_start_mask(
        *(rows[key].dictionary_encode().indices.to_numpy() for key in keys)
    )
    return list(pairwise([*np.flatnonzero(is_run_start).tolist(), len(rows)]))


def _verify_tiles(rows: pa.RecordBatch, cosine: float) -> Iterator[np.ndarray]:
    """Compute exact cosine similarities per tile and yield arrays of `_LINKS_SCHEMA` rows.

    ``rows`` must hold complete tiles from a single scope, with residents first in each tile.
    """
    vectors = _to_scaled_matrix(rows["vector"])
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    nodes = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    cells = rows["cells"].flatten().to_numpy()
    cell_bounds = list_bounds(rows["cells"])
    is_visitor = np.asarray(rows["visitor"])
    for start, end in _run_bounds(rows, *_TILE_KEYS):
        visitor_start = end - is_visitor[start:end].sum()
        residents = slice(start, visitor_start)
        visitors = slice(visitor_start, end)
        similarities = vectors[visitors] @ vectors[residents].T
        similarities /= np.outer(norms[visitors], norms[residents])
        adjacency = (similarities >= cosine) & (
            nodes[visitors, None] != nodes[residents]
        )
        if not adjacency.any():
            continue
        # Classes that probe each other's home cells are compared twice. Count the pair only when
        # the visitor has the smaller node id.
        home_cells, home_indices = np.unique(
            cells[cell_bounds[visitors]], return_inverse=True
        )
        probed_cells = cells[cell_bounds[start] : cell_bounds[visitor_start]]
        is_home = np.isin(probed_cells, home_cells)
        reverse_probes = np.zeros((len(home_cells), visitor_start - start), bool)
        resident_indices = parent_indices(cell_bounds[start : visitor_start + 1])
        reverse_probes[
            np.searchsorted(home_cells, probed_cells[is_home]),
            resident_indices[is_home],
        ] = True
        adjacency &= ~reverse_probes[home_indices] | (
            nodes[visitors, None] < nodes[residents]
        )

        visitor_labels, resident_labels = _bipartite_components(adjacency)
        links = np.concatenate(
            [copies[visitors] @ adjacency, adjacency @ copies[residents]]
        )
        partners = nodes[
            start + np.concatenate([resident_labels, visitor_labels])[links > 0]
        ]
        yield np.column_stack([nodes[start:end][links > 0], links[links > 0], partners])


def _find_tile_links(tiles: DataFrame, cosine: float) -> DataFrame:
    """Return, per tile and ``node``, its link count and a ``partner`` in the same component."""
    schema = arrow_schema(_LINKS_SCHEMA)

    def verify_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        links = [
            tile_links
            for start, end in _run_bounds(rows, "scope")
            for tile_links in _verify_tiles(rows[start:end], cosine)
        ]
        return pa.record_batch(
            list(np.vstack([np.zeros((0, 3), np.int64), *links]).T), schema
        )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            rows = pa.concat_batches([*carryover, batch])
            last_tile_start, _ = _run_bounds(rows, *_TILE_KEYS)[-1]
            carryover = [rows[last_tile_start:]]
            yield verify_batch(rows[:last_tile_start])
        yield from map(verify_batch, carryover)

    partitioned = tiles.repartition(
        get_shuffle_parallelism(tiles.sparkSession), *_TILE_KEYS
    )
    sorted_tiles = partitioned.sortWithinPartitions(*_TILE_KEYS, "visitor")
    return sorted_tiles.mapInArrow(verify_partition, _LINKS_SCHEMA)


def find_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    recall: float = 0.98,
    sample_rows: int = 20_000,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the link count and component of each (``vec_id``, ``embedding``, ``label``) row.

    Two vectors are linked if they share a label and their double-precision cosine similarity is at
    least ``min_cosine``. ``n_links`` counts the other directly linked rows, ``component_id`` is the
    smallest id in the connected component, and only the row with that id is ``kept``. There are no
    false positives, and recall for pairs at the threshold is roughly ``recall`` or better. The
    codebooks are fitted on at most ``sample_rows`` vectors; every vector is indexed.

    A row has no links if its label is null, or if its vector is null, empty, all zeros or contains
    a null or non-finite value. Vectors of different dimensions are never linked. Duplicate rows are
    linked to each other and get the same result. Null ids are ignored when choosing a component id.
    Empty input returns an empty result.
    """
    is_valid = (
        "label IS NOT NULL AND exists(embedding, x -> x <> 0)"
        " AND forall(embedding, x -> (abs(x) < double('inf')) <=> true)"
    )
    rows = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        "concat(size(embedding), ':', string(label)) AS scope",
        "embedding AS vector",
        f"IF({is_valid}, unhex(sha2(string(struct(embedding, label)), 256)), NULL) AS digest",
    )
    rows = materialize(rows)
    classes = materialize_with_node_ids(
        rows.filter("digest IS NOT NULL")
        .groupBy("digest", "scope")
        .agg(
            F.min("vec_id").alias("least_id"),
            F.count("*").alias("copies"),
            first("vector").alias("vector"),
        )
    )
    indexed = _build_index(classes, min_cosine, recall, sample_rows)
    tile_links = _find_tile_links(_tiles(indexed, tile_rows), min_cosine)
    links = materialize(tile_links.union(_find_core_links(indexed)))
    release(indexed)

    components = connected_components(links.selectExpr("node AS a", "partner AS b"))
    component_ids = with_component_id(
        classes.select("node", "least_id"), components
    ).drop("least_id")
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    duplicate_classes = materialize(
        classes.join(link_counts.join(component_ids, "node"), "node", "left")
        .filter("copies > 1 OR links > 0")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component_id, least_id) AS component_id",
        )
    )
    return (
        lookup_join(rows.select("vec_id", "digest"), duplicate_classes, ["digest"])
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )
