"""Tests for the corpus jobs and pipeline, using sample tables and synthetic cases."""

import hashlib
import runpy
import statistics
import sys
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from platewatch.llm import exact_dedup, queries, substring_dedup
from platewatch.llm.vocabularies import read_tokenizer_file
from platewatch.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    to_sorted_tuples,
    generate_words,
)
from tests.support import SimulatedCrash, assert_same_table, collect_by_key, run_sql


def table(folder: str, name: str) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.exact_copies, exact_dedup.EXACT_DUPLICATES_SQL),
        (queries.repeated_passages, substring_dedup.REPEATED_WINDOWS_SQL),
    ],
    ids=["exact_copies", "repeated_passages"],
)
def test_job_matches_reference_sql(spark, small_city, job, statement):
    view_sql = f"CREATE VIEW documents AS FROM '{small_city}/documents.parquet';"
    assert_same_table(job(spark, small_city), run_sql(small_city, view_sql + statement))


@pytest.mark.parametrize(
    ("job", "fold", "truth", "prediction", "accuracy"),
    [
        (queries.quality_scores, (4, 2), ("labels", "quality"), "predicted", 0.97),
        (queries.toxicity_scores, (5, 0), ("labels", "toxic"), "predicted", 0.92),
        (queries.document_languages, (3, 1), ("documents", "lang"), "lang_pred", 0.99),
    ],
)
def test_held_out_accuracy(spark, city, job, fold, truth, prediction, accuracy):
    rows = collect_by_key(job(spark, city), "doc_id")
    held_out_ids = {
        doc_id for doc_id in rows if zlib.crc32(b"%d" % doc_id) % fold[0] == fold[1]
    }
    assert rows.keys() == table(city, "documents").keys()
    assert {doc_id for doc_id, row in rows.items() if row["held_out"]} == held_out_ids
    labels = table(city, truth[0])
    is_correct = [
        rows[key][prediction] == labels[key][truth[1]]
        for key in held_out_ids & labels.keys()
    ]
    assert statistics.mean(is_correct) >= accuracy


def test_round_trip_digests_match_sentencepiece(spark, small_city):
    tokenizer = SentencePieceProcessor(
        model_proto=read_tokenizer_file(queries.PIECE_MODEL)
    )
    expected = []
    for doc_id, row in table(small_city, "documents").items():
        token_ids = tokenizer.encode(row["text"], add_eos=True)
        texts = " ".join(map(str, token_ids)), tokenizer.decode(token_ids)
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        expected.append((doc_id, len(token_ids), *digests))
    assert to_sorted_tuples(
        queries.piece_round_trips(spark, small_city).collect()
    ) == to_sorted_tuples(expected)


def test_each_stage_removes_only_expected_documents(spark, dice):
    unique, duplicated, original, passage = (
        generate_words(dice, 120) for _ in range(4)
    )
    texts = [
        unique,
        duplicated,
        duplicated,
        original,
        replace_random_words(dice, original, 1),
        passage,
    ]
    texts += [["kiki", *passage[:60], "lolo"], passage[60:]]
    rows = [
        (doc_id, " ".join(words)) for doc_id, words in enumerate(texts)
    ] + EDGE_CASE_ROWS
    docs_df = make_documents_df(spark, [(*row, "aa") for row in rows], "lang")
    docs_df = docs_df.withColumn("n_chars", length("text").cast("bigint"))

    remaining_ids = [doc_id for doc_id, _ in rows]
    removed_ids_by_stage = [[-1, -2, -3, -4], [1, -6], [4], [7]]
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        result_df = materialize(stage(spark, docs_df, ""))
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert result_df.dtypes == docs_df.dtypes
        assert to_sorted_tuples(
            result_df.select("doc_id").collect()
        ) == to_sorted_tuples(zip(remaining_ids))
        docs_df = result_df
    assert docs_df.filter("doc_id = 6").select("text", "n_chars").first() == (
        "kiki lolo",
        9,
    )
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, "")
    assert to_sorted_tuples(
        packed_df.filter("piece = 0").select("doc_id").collect()
    ) == to_sorted_tuples(zip(remaining_ids))


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_documents_df(spark, [], "lang").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_pipeline_resumes_after_crash_and_restarts_on_new_documents(
    spark, tmp_path, monkeypatch
):
    input_counts = []

    def drop_first_document(spark, docs_df, source):
        input_counts.append(docs_df.count())
        if len(input_counts) == 2:
            raise SimulatedCrash
        return docs_df.sort("doc_id").offset(1)

    def run_pipeline() -> list[int]:
        result_df = corpus_pipeline.run_resumably(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return [row.doc_id for row in result_df.collect()]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, drop_first_document) for name in "ab"]
    )
    spark.range(3).toDF("doc_id").write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(SimulatedCrash):
        run_pipeline()
    assert (run_pipeline(), run_pipeline(), input_counts) == ([2], [2], [3, 2, 2])
    spark.range(3, 4).toDF("doc_id").write.parquet(
        f"{tmp_path}/documents.parquet", mode="append"
    )
    assert run_pipeline() == [2, 3]


def test_cli_runs_job(spark, small_city, tmp_path, monkeypatch):
    output_path = str(tmp_path / "copies.parquet")
    monkeypatch.setattr(
        sys, "argv", ["", "exact_copies", small_city, "--output", output_path]
    )
    runpy.run_module("platewatch.llm")
    assert (
        table(str(tmp_path), "copies").keys() == table(small_city, "documents").keys()
    )
