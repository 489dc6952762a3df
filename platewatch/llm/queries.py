"""The operators as jobs over a folder with ``documents``, ``labels`` and ``embeddings``.

Jobs that learn keep one fold of the documents out of training and mark it ``held_out``, so that
their result is its own evaluation. Bulky outputs are reported as digests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, regexp_replace, sha2, trim

from platewatch.llm import (
    embedding_dedup,
    exact_dedup,
    language,
    licenses,
    near_dedup,
    packing,
    quality,
    sentence_pieces,
    substring_dedup,
    toxicity,
)
from platewatch.llm.training import held_out
from platewatch.llm.vocabularies import read_tokenizer_file
from platewatch.sources.tables import table_path

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def _read_table(spark: SparkSession, source: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(source, name))


def packed_pieces(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Where each piece of each document goes in the training sequences, with its checksum."""
    tokenizer = read_tokenizer_file(PACKING_TOKENIZER, tokenizers)
    docs = _read_table(spark, source)
    pieces = packing.tokenize_and_split(
        docs, tokenizer, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def license_matches(spark: SparkSession, source: str) -> DataFrame:
    """The known licenses that each document is, or carries a notice of."""
    return licenses.scan_licenses(_read_table(spark, source))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Each document's quality, learned from ``labels.quality``. A score of 0.7 passes."""
    docs = _read_table(spark, source)
    fold = held_out(folds=4, fold=2)
    labels = (
        _read_table(spark, source, "labels")
        .filter(~fold)
        .selectExpr("doc_id", "quality AS label")
    )
    scored = quality.score_quality(
        docs, quality.fit_on_labels(docs, labels), pass_mark=0.7
    )
    return scored.select("doc_id", fold, "score", "predicted", "strength")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Each document's toxicity, learned from ``labels.toxic``."""
    docs = _read_table(spark, source)
    fold = held_out(folds=5, fold=0)
    labels = (
        _read_table(spark, source, "labels")
        .filter(~fold)
        .selectExpr("doc_id", "toxic AS label")
    )
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels))
    return scored.select("doc_id", fold, "score", "predicted")


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Each document's language, learned from the ``lang`` of the others."""
    docs = _read_table(spark, source)
    fold = held_out(folds=3, fold=1)
    identified = language.identify_language(
        docs, language.fit_language_model(docs.filter(~fold))
    )
    return identified.select("doc_id", fold, "lang_pred", "score")


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """For each document, the one with the same text that stays."""
    return exact_dedup.find_exact_duplicates(_read_table(spark, source))


def near_copies(spark: SparkSession, source: str) -> DataFrame:
    """For each document, its group of texts that share three quarters of their 5-word shingles."""
    return near_dedup.find_near_duplicates(_read_table(spark, source))


def similar_vectors(spark: SparkSession, source: str) -> DataFrame:
    """For each embedding, its group of vectors with the same label and a cosine of 0.98 or more."""
    return embedding_dedup.find_similar_vectors(
        _read_table(spark, source, "embeddings")
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """What is left of each document without the runs of 50 words that an earlier one has."""
    cut = substring_dedup.remove_repeated_spans(_read_table(spark, source))
    words = trim(regexp_replace("text", r"[\x09-\x0D]\s*| \s+", " "))
    return cut.select(
        "doc_id", "n_words", "n_removed", sha2(words, 256).alias("kept_sha256")
    )


def piece_round_trips(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text that they decode to."""
    model = read_tokenizer_file(PIECE_MODEL, tokenizers)
    encoded = sentence_pieces.encode(
        _read_table(spark, source), model, add_eos=True, with_decoded=True
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
