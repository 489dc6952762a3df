"""Tests for deduplication when most rows are unique."""

from platewatch.plans import audits
from platewatch.schema import COLUMNS
from tests.support import assert_matches_sql, make_inspection_row, write_tables


def test_only_candidate_duplicates_are_grouped_by_all_columns(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_inspection_row(camis, "10-03-2024", grade="A") for camis in range(1000)
    ]
    rows += [
        make_inspection_row(1, "10-03-2024", grade=grade) for grade in ("A", " a ", "B")
    ]
    rows += [
        make_inspection_row(None),
        make_inspection_row(None, "31-02-2024", violation_code="NaN"),
    ]
    source = write_tables(tmp_path, inspections=rows)
    df_class = type(spark.range(0))
    original_group_by = df_class.groupBy
    grouped_row_counts = []

    def spy_group_by(df, *keys):
        if len(keys) == len(COLUMNS):
            grouped_row_counts.append(df.count())
        return original_group_by(df, *keys)

    monkeypatch.setattr(df_class, "groupBy", spy_group_by)
    result = audits.dedupe_inspections(spark, source)
    assert_matches_sql(result, source, "dedupe_inspections")
    duplicates_df = result.filter("copies > 1").select("camis", "copies", "spellings")
    assert set(map(tuple, duplicates_df.collect())) == {(1, 3, 2), (None, 2, 2)}
    assert max(grouped_row_counts) < 50
