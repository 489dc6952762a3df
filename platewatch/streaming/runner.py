"""Streaming query execution with exactly-once output."""

import contextlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from platewatch.schema import INPUT_SCHEMAS
from platewatch.sources.keyed_table import KeyedTable
from platewatch.sources.tables import table_path

FILES_PER_BATCH = 5000

_STREAM_DEFAULTS = {
    # Cap file listing parallelism, or Spark would launch one listing task per file in a batch.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Late and duplicate rows are handled without a watermark, so state must be able to exceed
    # executor memory, and each batch should checkpoint only its changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextlib.contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the streaming defaults for keys that the session has not set."""
    unset_keys = [key for key in _STREAM_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STREAM_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class StreamRunner:
    """Runs streaming queries, storing their tables and checkpoints in the ``target`` folder.

    A query restarted with the same target resumes from its checkpoint. It stops after processing
    all available input, unless a trigger ``interval`` such as ``"1 minute"`` keeps it running.
    """

    spark: SparkSession
    target: str
    files_per_batch: int = FILES_PER_BATCH
    interval: str | None = None

    def reader(self) -> DataStreamReader:
        """Return a stream reader limited to ``files_per_batch`` files per trigger."""
        return self.spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)

    def read_input(self, source: str, name: str) -> DataFrame:
        """Read an input table as a file stream, using its declared schema."""
        # Use a glob so that the path can be either a folder or a single file.
        return (
            self.reader()
            .schema(INPUT_SCHEMAS[name])
            .parquet(table_path(source, f"{{{name}}}"))
        )

    def run(self, writer: DataStreamWriter, name: str) -> None:
        """Start ``writer`` with the checkpoint called ``name`` and await termination."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{self.target}/checkpoints/{name}"
        )
        with _apply_stream_defaults(self.spark):
            query = writer.trigger(**trigger).start()
            try:
                query.awaitTermination()
            finally:
                query.stop()

    def append(
        self, stream: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append the stream's rows to the table ``name``, and return that table."""
        path = table_path(self.target, name)
        writer = stream.writeStream.format("parquet").option("path", path)
        self.run(writer.partitionBy(*partition_by), name)
        return (
            self.spark.read.schema(stream.schema).parquet(path).select(*stream.columns)
        )

    def upsert(self, stream: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
        """Upsert a streaming aggregate into the table ``name`` by ``keys`` and return the table."""
        table = KeyedTable(self.spark, f"{self.target}/{name}", keys, stream.schema)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if str(batch_id) in table.batches():
                # A replayed batch is already written, but must still run to update the state store.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.upsert(batch_df, str(batch_id))

        self.run(
            stream.writeStream.outputMode("update").foreachBatch(upsert_batch), name
        )
        return table.read()
