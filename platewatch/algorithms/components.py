"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the lowest-hash node known to be reachable from it, until no
edges remain. This shrinks the graph by a constant factor regardless of topology, so even a long
chain converges in O(log n) iterations. As in a partial aggregation, each task first resolves
components locally within each record batch, which often eliminates most of those iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from platewatch.algorithms.joins import id_join
from platewatch.sources.scratch import materialize, release, stored


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate undirected edges and materialize the result."""
    canonical = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical.distinct())


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the leader it merges into, as its provisional ``component``."""

    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.concatenate([batch["hash_a"], batch["hash_b"]])
            _, first_idx, ranks = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            nodes = np.concatenate([batch["a"], batch["b"]])[first_idx]
            leaders = np.arange(len(nodes))
            endpoints = ranks.reshape(2, -1)
            while (endpoints[0] != endpoints[1]).any():
                np.minimum.at(leaders, endpoints.max(axis=0), endpoints.min(axis=0))
                while (leaders[leaders] != leaders).any():
                    leaders = leaders[leaders]
                endpoints = leaders[endpoints]
            yield pa.record_batch({"node": nodes, "leader": nodes[leaders]})

    return materialize(
        edges.selectExpr(
            "*", f"xxhash64({seed}, a) AS hash_a", f"xxhash64({seed}, b) AS hash_b"
        )
        .mapInArrow(find_local_leaders, "node bigint, leader bigint")
        .groupBy("node")
        .agg(expr(f"min_by(leader, xxhash64({seed}, leader)) AS component"))
    )


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each labeled node in ``column`` with its component from materialized ``labels``."""
    return (
        id_join(df, labels.toDF(column, "_label"), column)
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )


@stored
def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` linked to another by ``edges`` (``a``, ``b``).

    Each component is identified by its smallest node id. The result is materialized.
    """
    edges = _simplify_edges(edges.selectExpr("bigint(a) AS a", "bigint(b) AS b"))
    mappings = []
    while not edges.isEmpty():
        # Two iterations with the same hash seed contract a star graph of any size.
        mappings.append(_choose_leaders(edges, seed=len(mappings) // 2))
        contracted = _simplify_edges(
            relabel(relabel(edges, "a", mappings[-1]), "b", mappings[-1])
        )
        release(edges)
        edges = contracted
    if not mappings:
        return edges.toDF("node", "component")

    labels = mappings.pop()
    for leaders in reversed(mappings):
        propagated = materialize(relabel(leaders, "component", labels))
        release(leaders, labels)
        labels = propagated
    return relabel(labels, "component", labels.groupBy("component").agg(F.min("node")))


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each node in ``node_col``; isolated nodes use their own id."""
    labeled = df.withColumn("component", col(node_col))
    return relabel(labeled, "component", connected_components(edges))
