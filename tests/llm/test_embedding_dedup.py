import math

import numpy as np
import pyarrow as pa
import pytest

from platewatch.llm import embedding_dedup
from platewatch.llm.multi_index import fit_multi_index
from tests.llm.corpora import to_sorted_tuples, min_component_ids

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def collect_similar_vectors(spark, rows, **options) -> list[tuple]:
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    conflicting_df = spark.createDataFrame(table).selectExpr(
        "*", "0 AS node", "0 AS vector", "0 AS kept"
    )
    return to_sorted_tuples(
        embedding_dedup.find_similar_vectors(conflicting_df, **options).collect()
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_similar_vectors(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    min_ids = min_component_ids(
        list(range(len(labels))), np.argwhere(np.triu(adjacency)).tolist()
    )
    neighbor_counts = adjacency.sum(axis=1).tolist()
    return to_sorted_tuples(
        (i, neighbor_counts[i], min_ids[i], i == min_ids[i])
        for i in range(len(min_ids))
    )


def test_traversal_returns_cells_within_search_radius_sorted_by_distance():
    vectors = l2_normalize(np.random.default_rng(1).normal(size=(400, 16)))
    index = fit_multi_index(vectors, codewords=12, cosine=0.9, recall=0.95)
    centroids = np.array(
        [[*front, *back] for front in index.front for back in index.back]
    )
    for vector, cells in zip(vectors, index.traverse(vectors), strict=True):
        distances = ((centroids - vector) ** 2).sum(axis=1)
        num_probes = (distances <= distances.min() + index.reach).sum()
        assert cells.tolist() == distances.argsort()[:num_probes].tolist()


def test_recall_against_brute_force_near_similarity_threshold(spark):
    rng = np.random.default_rng(2)
    originals = l2_normalize(rng.normal(size=(3000, 64)))
    vectors = np.vstack(
        [originals, originals + 0.2 * l2_normalize(rng.normal(size=originals.shape))]
    )
    labels = np.arange(len(vectors)) % 3
    actual = collect_similar_vectors(spark, zip(range(len(vectors)), vectors, labels))
    expected = brute_force_similar_vectors(vectors, labels)
    assert all(
        row[1] <= expected_row[1]
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert (
        sum(row[1] for row in actual) >= 0.97 * sum(row[1] for row in expected) > 3000
    )


@pytest.mark.usefixtures("as_if_huge")
def test_tiled_dense_cluster_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    cluster = l2_normalize(rng.normal(size=(1, 8))) + 0.06 * rng.normal(size=(250, 8))
    vectors = np.vstack(
        [cluster, cluster[:5].repeat(20, axis=0), rng.normal(size=(400, 8))]
    )
    labels = rng.integers(2, size=len(vectors))
    rows = zip(range(len(vectors)), vectors, labels)
    assert collect_similar_vectors(
        spark, rows, recall=1.0, tile_rows=16
    ) == brute_force_similar_vectors(vectors, labels)


def test_tight_cluster_is_counted_without_pairwise_comparisons(spark, monkeypatch):
    original_tiles = embedding_dedup._tiles
    tile_row_counts = []

    def tiles_spy(*args):
        tiles_df = original_tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(embedding_dedup, "_tiles", tiles_spy)
    cluster = 1 + 0.02 * np.random.default_rng(4).normal(size=(5000, 16))
    actual = collect_similar_vectors(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(cluster)]
    )
    assert actual == to_sorted_tuples(
        (vec_id, 4999, 0, vec_id == 0) for vec_id in range(5000)
    )
    assert tile_row_counts == [0]


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 2)]
    rows += [(23, [1.0, 2.0, 0.0], 1), (24, [5.0], 1)]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(30, [1.0, 2.0], 1), (30, [1.0, 2.0], 1), (31, [1e300, 2e300], 1)]
    rows += [(None, [1e-300, 2e-300], 1)]
    expected_duplicates = [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
    assert collect_similar_vectors(spark, rows) == to_sorted_tuples(
        expected_singletons + expected_duplicates
    )


def test_handles_empty_input(spark):
    assert collect_similar_vectors(spark, []) == []
