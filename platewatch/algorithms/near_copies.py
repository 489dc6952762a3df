"""Near-duplicate name matching without an all-pairs comparison.

Each name's trigrams are hashed and the hashes sorted. Two names with Jaccard similarity *s* share
their first *d* hashes with probability of about *s* ** *d*, so sorting by these lists tends to
make near-duplicates adjacent (as in LSH Forest; Bawa, Condie and Ganesan, WWW 2005). Each hash
function gives a different sort order, at a cost of one comparison per name. This matches nearly
all names in large duplicate clusters, where a join would be quadratic. Names still unmatched are
then searched against all names by prefix filtering on their rarest trigrams, with full recall.

The trigram vocabulary is limited, so among a million names even a rare trigram occurs thousands of
times. Pairs are therefore pruned before they become rows. Each name has a 256-bit sketch in which
every trigram flips one bit. The Hamming distance between two sketches, even when XOR-folded into
one word, is a lower bound on the number of differing trigrams, so a popcount prunes nearly all
pairs with no false negatives. The remaining candidates are verified exactly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, greatest, lag, least, lit

from platewatch.algorithms.hints import spread, where_computed
from platewatch.algorithms.joins import lookup_join
from platewatch.algorithms.ordered import SLICE, with_slice_id
from platewatch.algorithms.prefixes import rare_pieces
from platewatch.functions.text import jaccard, trigrams
from platewatch.settings import MAX_GROUP_ROWS, get_shuffle_parallelism
from platewatch.sources.scratch import materialize

_ORDERS = 8
# Names are bucketed by this many leading hashes, then sorted within each bucket.
_BUCKET_HASHES = 2

_SKETCH_WORDS = 4
_QUERY_BATCH_SIZE = 32
_TILE_KEYS = ("piece", "low_block", "high_block")


def _similar(pairs: DataFrame, threshold: float) -> DataFrame:
    """Return distinct (``a``, ``b``) pairs with exact Jaccard similarity ``s`` >= ``threshold``."""
    return (
        pairs.distinct()
        .withColumns({f"in_{side}": trigrams(col(side)) for side in ("a", "b")})
        .select("a", "b", jaccard("in_a", "in_b").alias("s"))
        .transform(where_computed, f"s >= {threshold}D")
    )


def _sorted_neighborhood_pairs(names: DataFrame, threshold: float) -> DataFrame:
    """Return pairs of similar names that are adjacent in any sort order, in both directions."""
    bucketed = (
        names.selectExpr("*", f"explode(sequence(1, {_ORDERS})) AS seed")
        .selectExpr(
            "name",
            "sort_array(transform(pieces, piece -> hash(seed, piece))) AS hashes",
        )
        .selectExpr("*", f"xxhash64(slice(hashes, 1, {_BUCKET_HASHES})) AS bucket")
    )
    order = ["hashes", "name"]
    bucket_window = Window.partitionBy("bucket", SLICE).orderBy(*order)
    return (
        with_slice_id(bucketed, ["bucket"], order)
        .select(
            "*",
            lag("name").over(bucket_window).alias("other"),
            lag("hashes").over(bucket_window).alias("other_hashes"),
        )
        .filter(
            col("other").isNotNull() & (jaccard("hashes", "other_hashes") >= threshold)
        )
        .selectExpr("least(name, other) AS a", "greatest(name, other) AS b")
        # Hashes can collide, so compute the reported similarity from the trigrams.
        .transform(_similar, threshold)
        .selectExpr("stack(2, a, b, s, b, a, s) AS (name, similar_name, similarity)")
    )


def _tiles(prefixes: DataFrame) -> DataFrame:
    """Group the names sharing each queried trigram into bounded-size tiles that cover all pairs.

    Groups too large for one task are hashed into blocks. Each pair of blocks forms one tile,
    identified by `_TILE_KEYS`.
    """
    spark = prefixes.sparkSession
    block_counts = materialize(
        prefixes.groupBy("piece")
        .agg(expr("count(*) AS holders"), expr("bool_or(seeks) AS sought"))
        .filter("sought AND holders > 1")
        .selectExpr(
            "piece", f"int(ceil(holders / {MAX_GROUP_ROWS.of(spark)})) AS blocks"
        )
    )
    return (
        lookup_join(prefixes, block_counts, ["piece"], "inner", col("name"))
        .selectExpr(
            "*",
            "pmod(hash(name), blocks) AS own",
            "explode(sequence(0, blocks - 1)) met",
        )
        .withColumns(
            {"low_block": least("own", "met"), "high_block": greatest("own", "met")}
        )
        .drop("blocks", "own", "met")
        .repartition(get_shuffle_parallelism(spark), *_TILE_KEYS)
    )


def _candidate_pairs(tiles: DataFrame, threshold: float) -> DataFrame:
    """Pair each query name ``a`` (flagged by ``seeks``) with candidates ``b`` from its tiles."""
    # Minimum overlap as a fraction of the two set sizes combined, with a rounding tolerance.
    min_overlap_ratio = threshold / (1 + threshold) - 1e-9

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tile = pa.concat_batches(list(batches))
        names = tile["name"]
        size = np.asarray(tile["size"])
        suffix_len = np.asarray(tile["rest"])
        sketch = (
            np.asarray(tile["sketch"].flatten())
            .view(np.uint64)
            .reshape(-1, _SKETCH_WORDS)
        )
        folded = np.bitwise_xor.reduce(sketch, axis=1)
        query_idx = np.flatnonzero(np.asarray(tile["seeks"]))
        query_idx = query_idx[np.lexsort((suffix_len[query_idx], size[query_idx]))]
        for start in range(0, len(query_idx), _QUERY_BATCH_SIZE):
            # Batch queries of similar size and prefilter with the loosest bounds in the batch.
            batch_idx = query_idx[start : start + _QUERY_BATCH_SIZE]
            max_overlap = np.minimum(suffix_len, suffix_len[batch_idx].max())
            candidate_idx = np.flatnonzero(
                max_overlap >= min_overlap_ratio * (size + size[batch_idx[0]])
            )
            max_hamming = (1 - 2 * min_overlap_ratio) * (
                size[candidate_idx] + size[batch_idx[-1]]
            )
            hamming = np.bitwise_count(folded[batch_idx, None] ^ folded[candidate_idx])
            pair_idx = np.flatnonzero(
                hamming <= max_hamming.clip(0, 64).astype(np.uint8)
            )
            a = batch_idx[pair_idx // len(candidate_idx)]
            b = candidate_idx[pair_idx % len(candidate_idx)]
            size_sum = size[a] + size[b]
            hamming = np.bitwise_count(sketch[a] ^ sketch[b]).sum(
                axis=1, dtype=np.int32
            )
            max_overlap = np.minimum(
                np.minimum(suffix_len[a], suffix_len[b]), (size_sum - hamming) // 2
            )
            mask = (max_overlap >= min_overlap_ratio * size_sum) & (a != b)
            if mask.any():
                yield pa.record_batch(
                    {"a": names.take(a[mask]), "b": names.take(b[mask])}
                )

    return tiles.groupBy(*_TILE_KEYS).applyInArrow(
        generate_candidates, "a string, b string"
    )


def _match_by_rare_trigrams(
    names: DataFrame, matched: DataFrame, threshold: float
) -> DataFrame:
    """Find all near-duplicates for each name that is not already in ``matched``."""
    words_sql = ", ".join(
        f"aggregate(bits, 0L, (word, bit) -> word ^ shiftleft(bigint(bit DIV 64 = {i}), bit % 64))"
        for i in range(_SKETCH_WORDS)
    )
    bits_sql = f"transform(pieces, piece -> pmod(hash(piece), {64 * _SKETCH_WORDS}))"
    sketches = (
        names.join(matched.withColumn("matched", lit(True)), "name", "left")
        .withColumn("bits", expr(bits_sql))
        .selectExpr(
            "name",
            "pieces",
            "matched IS NULL AS seeks",
            f"array({words_sql}) AS sketch",
        )
    )
    prefixes = rare_pieces(materialize(sketches), "name", threshold)
    pairs = _candidate_pairs(_tiles(prefixes), threshold)
    return _similar(pairs, threshold).toDF("name", "similar_name", "similarity")


def _select_best_matches(pairs: DataFrame) -> DataFrame:
    return materialize(
        pairs.groupBy("name")
        .agg(expr("max(struct(similarity, similar_name)) AS best"))
        .select("name", "best.similar_name", "best.similarity")
    )


def near_copies(names: DataFrame, threshold: float) -> DataFrame:
    """Match distinct ``name`` values to a ``similar_name`` with ``similarity`` >= ``threshold``.

    Every name that has a near-duplicate gets one match, though not necessarily the closest.
    """
    names = spread(names.select("name"), "name").withColumn(
        "pieces", trigrams(col("name"))
    )
    names = materialize(names)
    matched = _select_best_matches(_sorted_neighborhood_pairs(names, threshold))
    return matched.union(
        _select_best_matches(
            _match_by_rare_trigrams(names, matched.select("name"), threshold)
        )
    )
