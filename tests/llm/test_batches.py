from platewatch.llm import batches
from tests.support import configured

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def get_max_batch_size(spark) -> int:
    texts_df = spark.range(100, numPartitions=1).selectExpr(
        "repeat('x', 100000) AS text"
    )
    sizes_df = batches.map_chunks(
        texts_df, lambda batch: {"size": [batch.nbytes]}, "size int", 1 << 30
    )
    return max(row.size for row in sizes_df.collect())


def test_arrow_batch_size_defaults_to_about_one_chunk(spark):
    assert get_max_batch_size(spark) < 1.1 * batches.CHUNK_BYTES


def test_respects_session_batch_size_limit(spark):
    with configured(spark, {MAX_BATCH_BYTES_KEY: "64m"}):
        assert get_max_batch_size(spark) > 10_000_000
