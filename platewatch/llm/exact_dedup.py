"""Exact deduplication with a two-pass Bloom filter, using only DataFrame functions.

The first pass inserts the text hashes into a blocked Bloom filter (Putze et al., WEA 2007), which
scales with the table and stays distributed across tasks. Only bits set more than once are kept and
broadcast; these cover every bit of a duplicated hash. The second pass probes those bits. The few
duplicate candidates are grouped by SHA-256, and all other rows pass through without a shuffle. A
false positive costs one shuffled row and never changes the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    col,
    count,
    expr,
    sha2,
)

from platewatch.algorithms.joins import lookup_join
from platewatch.llm.batches import doc_id, text
from platewatch.llm.rows import wrap_rows_in_struct, text_hash
from platewatch.sources.scratch import materialize

# The filter is a table of 64-bit blocks. A hash sets one bit in each quarter of one block.
_BITS_PER_KEY = 4
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, {16 * quarter} + int(shiftrightunsigned(text_hash, {48 + 4 * quarter}) & 15))"
    for quarter in range(_BITS_PER_KEY)
)
_BLOCKS_PER_ROW = 2

# The filter is folded into at most this many blocks before it is broadcast. This fits about
# 40 million distinct duplicated texts; beyond that, the false positive rate rises.
MAX_BLOCKS = 1 << 23

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def _text_sha256() -> Column:
    return sha2(text(), 256).alias("text_sha256")


def _find_repeated_bits(bloom_entries: DataFrame) -> DataFrame:
    """Return each ``block`` where a ``mask`` may repeat, with ``bits`` covering all such masks.

    Three mergeable aggregates per block suffice: OR, XOR and count. If the count shows that no bit
    was set more than twice, the repeated bits are those with even parity; otherwise all set bits
    are kept.
    """
    block_stats = bloom_entries.groupBy("block").agg(
        bit_or("mask").alias("seen"),
        bit_xor("mask").alias("odd"),
        count("*").alias("masks"),
    )
    at_most_twice = f"{_BITS_PER_KEY} * masks = 2 * bit_count(seen) - bit_count(odd)"
    repeated_bits = block_stats.selectExpr(
        "block", f"IF({at_most_twice}, seen ^ odd, seen) AS bits"
    )
    return repeated_bits.filter(bit_count("bits") >= _BITS_PER_KEY)


def _split_duplicate_candidates(
    df: DataFrame, max_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a definitely unique ``text_hash`` and duplicate candidates."""
    num_blocks = _BLOCKS_PER_ROW * df.count() + 1
    bloom_entries = df.selectExpr(
        "*", f"pmod(text_hash, {num_blocks}) AS block", f"{_BLOOM_MASK_SQL} AS mask"
    )
    folded_block = (col("block") % max_blocks).alias("fold")
    bloom_filter = materialize(
        _find_repeated_bits(bloom_entries)
        .groupBy(folded_block)
        .agg(bit_or("bits").alias("bits"))
    )
    probed = bloom_entries.select("*", folded_block).join(
        broadcast(bloom_filter), "fold", "left"
    )
    is_candidate = expr("(bits & mask = mask) IS TRUE")
    return probed.filter(~is_candidate), probed.filter(is_candidate)


def find_exact_duplicates(docs: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Among identical texts, the row with the largest id is kept. Null text is treated as empty, and
    null ids rank lowest. Duplicate rows are each counted and returned with the same result. Empty
    input returns an empty result. Texts are read once and never shuffled.
    """
    digests = materialize(docs.select(doc_id(), text_hash(), _text_sha256()))
    unique, candidates = _split_duplicate_candidates(digests, max_blocks)
    groups = materialize(
        candidates.groupBy("text_sha256").agg(
            F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
    )
    grouped = lookup_join(
        candidates.select("doc_id", "text_sha256"), groups, ["text_sha256"]
    )
    singletons = unique.selectExpr(
        "doc_id", "text_sha256", "doc_id AS keep_id", "1L AS group_size"
    )
    return singletons.unionByName(grouped).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Return one row per text, as chosen by `find_exact_duplicates`, with all its columns.

    Partial aggregation deduplicates within each task before the shuffle.
    """
    unique, candidates = _split_duplicate_candidates(
        wrap_rows_in_struct(docs, doc_id(), text_hash(), text()), max_blocks
    )
    deduplicated = candidates.groupBy(_text_sha256()).agg(
        expr("max_by(row, struct(doc_id)) AS row")
    )
    return unique.select("row.*").union(deduplicated.select("row.*"))
