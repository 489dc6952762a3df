"""Apply Python functions to documents in size-limited Arrow batches."""

import pickle
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Approximate bytes of text a task processes at a time. Larger documents are not split.
CHUNK_BYTES = 4 << 20
# Chunk size for operations that store many numbers per word, using about 30x the text's memory.
SMALL_CHUNK_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to ``bigint``."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select the normalized `doc_id` and `text` columns."""
    return docs.select(doc_id(), text())


def chunk_ranges(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices that split ``texts`` into chunks of about ``chunk_bytes``."""
    sizes = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at `CHUNK_BYTES`, unless the session already sets a limit.

    Spark's default is many times larger, and the JVM and Python each hold several copies per batch.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of rows to output columns with ``func``. Input ``text`` must be non-null."""
    output_schema = arrow_schema(schema)
    limit_arrow_batch_size(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Share NumPy's allocator so both libraries reuse freed memory and one call releases it.
        pa.set_memory_pool(pa.system_memory_pool())
        for batch in batches:
            for row_slice in chunk_ranges(batch["text"], chunk_bytes):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), output_schema)
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


class WorkerSingleton[T]:
    """An object built once per Python worker from a broadcast factory and cached across tasks."""

    def __init__(self, spark: SparkSession, build: Callable[[], T]):
        self._shared = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> T:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["build"])()
        return cache["built"]
