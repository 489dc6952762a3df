"""Corpus preparation pipeline from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Results are written to Parquet and read back, so completed stages are never recomputed, even after
an executor failure. Every stage except the last preserves its input columns, and every stage
returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from platewatch.llm import exact_dedup, language, near_dedup, packing, substring_dedup
from platewatch.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, SEQUENCE_TOKENS
from platewatch.llm.vocabularies import read_tokenizer_file
from platewatch.sources import files
from platewatch.sources.scratch import release, stored
from platewatch.sources.tables import (
    get_completion_time,
    table_path,
    write_full_refresh,
)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not mainly in a corpus language.

    If there are no ``lang`` labels to train on, every document containing a letter is kept.
    """
    return language.filter_by_language(docs, language.fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster."""
    return near_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans that occur in an earlier document and drop documents left empty."""
    deduped = substring_dedup.strip_repeated_spans(docs)
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ``ids`` and position in a training sequence."""
    tokenizer = read_tokenizer_file(PACKING_TOKENIZER)
    chunks = packing.tokenize_and_split(
        docs, tokenizer, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    checksummed = chunks.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32", "ids")
    return packing.pack(checksummed, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        result = stored(stage)(spark, docs, sf_dir)
        release(docs)
        docs = result
    return docs


def run_resumably(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Run the pipeline, checkpointing each stage to a table of the same name under ``target``.

    A rerun skips any stage whose output table is complete and not older than its input.
    """
    path = table_path(source, "documents")
    for name, stage in STAGES:
        input_path, path = path, table_path(target, name)
        input_mtime = get_completion_time(
            spark, input_path
        ) or files.get_modification_time(spark, input_path)
        if not 0 < input_mtime <= get_completion_time(spark, path):
            write_full_refresh(
                stage(spark, spark.read.parquet(input_path), source), path
            )
    return spark.read.parquet(path)
