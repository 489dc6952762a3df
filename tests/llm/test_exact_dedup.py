import hashlib

import pytest

from platewatch.llm import exact_dedup
from platewatch.llm.rows import keyed_texts
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, to_sorted_tuples
from tests.support import physical_plan

ROWS = [
    *EDGE_CASE_ROWS,
    *((doc_id, "a third of all rows") for doc_id in range(0, 300, 3)),
    *((doc_id, f"text {doc_id // 4}") for doc_id in range(1, 300, 3)),
    *((doc_id, f"Text {doc_id} ") for doc_id in range(2, 300, 3)),
    (None, "one id"),
]


def expected_rows() -> list[tuple]:
    result = []
    for doc_id, text in ROWS:
        matching_ids = [
            other_id
            for other_id, other_text in ROWS
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in matching_ids if other_id is not None),
            default=None,
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        result.append((doc_id, keep_id, len(matching_ids), doc_id == keep_id, digest))
    return result


def test_assigns_canonical_id_to_every_row_without_python_udfs(spark):
    result_df = exact_dedup.find_exact_duplicates(make_documents_df(spark, ROWS))
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected_rows())
    assert "Arrow" not in physical_plan(result_df)


@pytest.mark.usefixtures("as_if_huge")
def test_saturated_filter_does_not_affect_results(spark):
    result_df = exact_dedup.find_exact_duplicates(
        make_documents_df(spark, ROWS), max_blocks=1
    )
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected_rows())


def test_filter_has_few_false_positives_and_unique_rows_skip_shuffle(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "string(greatest(id, 99)) AS text"
    )
    unique_df, candidates_df = exact_dedup._split_duplicate_candidates(
        keyed_texts(docs_df), exact_dedup.MAX_BLOCKS
    )
    assert 100 <= candidates_df.count() < 400
    assert "hashpartitioning" not in physical_plan(unique_df)


def test_unique_rows_do_not_saturate_small_filter(spark):
    # Texts 0 to 39 occur 1, 3, 5, ... times, and texts 40 to 79 occur twice.
    text_expr = "CASE WHEN id < 1600 THEN int(sqrt(id)) WHEN id < 1680 THEN id DIV 2 - 760 ELSE id END"
    docs_df = spark.range(100_000).selectExpr(
        "id AS doc_id", f"string({text_expr}) AS text"
    )
    _, candidates_df = exact_dedup._split_duplicate_candidates(
        keyed_texts(docs_df), max_blocks=512
    )
    candidate_ids = {row.doc_id for row in candidates_df.collect()}
    assert candidate_ids >= set(range(1, 1680)) and len(candidate_ids) < 2000


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    docs_df = make_documents_df(spark, ROWS)
    result_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    expected = {
        (*row, "bits")
        for row, expected_row in zip(ROWS, expected_rows())
        if expected_row[3]
    }
    assert to_sorted_tuples(
        result_df.select("doc_id", "text", "bits").collect()
    ) == to_sorted_tuples(expected)


def test_handles_empty_input(spark):
    assert (
        exact_dedup.find_exact_duplicates(make_documents_df(spark, [])).collect() == []
    )
