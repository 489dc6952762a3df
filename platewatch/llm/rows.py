"""Helpers for joining operator results back to document rows with arbitrary extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id, struct, xxhash64

from platewatch.algorithms.joins import lookup_join
from platewatch.llm.batches import doc_id, text

# Composite join key that distinguishes rows even when ids are null or duplicated.
ROW_KEY = ("doc_id", "text_hash")


def text_hash() -> Column:
    """Return a fast 64-bit hash of the text."""
    return xxhash64(text()).alias("text_hash")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `ROW_KEY` columns and the text."""
    return docs.select(doc_id(), text_hash(), text())


def wrap_rows_in_struct(docs: DataFrame, *columns: Column) -> DataFrame:
    """Wrap each row in a ``row`` struct to avoid name collisions, and append ``columns``."""
    return docs.select(struct("*").alias("row"), *columns)


def join_on_row_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Wrap ``docs`` with `wrap_rows_in_struct` and join materialized ``results`` on `ROW_KEY`."""
    wrapped_docs = wrap_rows_in_struct(docs, doc_id(), text_hash())
    return lookup_join(
        wrapped_docs, results, ROW_KEY, how, spread_by=spark_partition_id()
    )
