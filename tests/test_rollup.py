import datetime

import pyarrow.parquet as pq
import pytest

from platewatch.operators import history, rollup, search
from platewatch.plans import analytics, loading, searches, site, steps
from platewatch.plans.inputs import Inputs
from tests.support import (
    assert_same_rows,
    cleaned,
    configured,
    make_inspection_row,
    collect_by_key,
    physical_plan,
    restaurants,
    collect_rows,
    write_tables,
)

JANUARY = "10-01-2024"
MARCH = "10-03-2024"
JUNE = "10-06-2024"


@pytest.fixture(scope="module")
def records(spark):
    restaurants_df = restaurants(
        spark,
        make_inspection_row(
            1, JANUARY, phone="1005550100", grade="B", grade_date=JANUARY
        ),
        make_inspection_row(1, MARCH, score="7"),
        make_inspection_row(2, MARCH, grade="A"),
        make_inspection_row(2, JANUARY, grade="B", grade_date=JANUARY),
        make_inspection_row(3, MARCH, grade="A", grade_date=MARCH),
        make_inspection_row(3, MARCH, grade="B", grade_date=MARCH),
        make_inspection_row(4, None, grade="C", grade_date=JUNE, score="9"),
        make_inspection_row(5, MARCH, grade=" "),
        make_inspection_row(None, JANUARY, dba="Older"),
        make_inspection_row(None, MARCH, dba="Newer"),
    )
    return collect_by_key(rollup.overlay_latest_inspection(restaurants_df))


def test_null_in_latest_row_is_preserved(records):
    assert records[1]["phone"] is None


def test_grade_is_forward_filled_over_ungraded_visits(records):
    assert (records[1]["grade"], records[1]["score"]) == ("B", 7)


def test_grade_and_grade_date_are_selected_independently(records):
    assert (records[2]["grade"], records[2]["grade_date"]) == (
        "A",
        datetime.date(2024, 1, 10),
    )


def test_undated_grade_ranks_lowest_for_display(records):
    assert records[2]["shown_grade"] == "B"


def test_ties_are_broken_by_remaining_columns(records):
    assert (records[3]["grade"], records[3]["shown_grade"]) == ("B", "B")


def test_latest_inspection_excludes_undated_rows(records):
    assert (records[4]["grade"], records[4]["score"]) == ("C", None)


def test_blank_grade_is_kept_as_empty_string(records):
    assert (records[5]["grade"], records[5]["shown_grade"]) == ("", "")


def test_null_ids_are_grouped_into_one_restaurant(records):
    assert (records[None]["dba"], records[None]["history_size"]) == ("Newer", 2)


def test_rollup_is_independent_of_partitioning(spark, messy_city):
    cleaned_df = Inputs(spark, messy_city).cleaned
    assert_same_rows(
        collect_rows(rollup.roll_up(cleaned_df.repartition(7))),
        collect_rows(rollup.roll_up(cleaned_df)),
    )


@pytest.mark.parametrize("operator", [rollup.roll_up, history.nest_history])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_plan_has_one_shuffle_and_no_python_udfs(spark, small_city, operator, scale):
    plan = physical_plan(
        operator(Inputs(spark, small_city.replace("sf0.001", scale)).cleaned)
    )
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        (steps.latest_known_grade, "violation_description"),
        (analytics.grade_periods, "violation_code"),
        (searches.facet_counts, "latitude"),
    ],
)
def test_unused_columns_are_pruned(spark, small_city, job, unread):
    assert unread not in physical_plan(job(spark, small_city)).partition("FileScan")[2]


def test_id_filter_is_pushed_down(spark, small_city):
    plan = physical_plan(
        search.lookup_by_id(Inputs(spark, small_city).restaurants(), "42")
    )
    assert "EqualTo(camis,42)" in plan


@pytest.mark.usefixtures("as_if_huge")
def test_long_history_of_duplicate_rows_is_nested_in_bounded_chunks(spark, tmp_path):
    source = write_tables(
        tmp_path,
        inspections=[make_inspection_row(1, MARCH)] * 500 + [make_inspection_row(2)],
    )
    chunks_df = history.nest_history(Inputs(spark, source).cleaned, piece_entries=4)
    assert max(len(chunk["violations"]) for chunk in collect_rows(chunks_df)) == 4
    entries_df = history.explode_history(chunks_df).filter("camis = 1")
    assert sorted(collect_by_key(entries_df, "position")) == list(range(1, 501))


def test_empty_history_explodes_to_one_null_entry(spark):
    chunks_df = history.nest_history(cleaned(spark, make_inspection_row(1, MARCH)))
    empty_history_df = chunks_df.selectExpr(
        "camis", "first_position", "slice(violations, 1, 0) AS violations"
    )
    [entry] = collect_rows(history.explode_history(empty_history_df))
    assert {name for name, value in entry.items() if value is not None} == {"camis"}


def test_part_files_preserve_sort_order_when_read_by_filename(
    spark, messy_city, tmp_path
):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows_by_position = collect_by_key(
            loading.recency_sort(spark, messy_city, str(tmp_path)), "position"
        )
    part_files = sorted((tmp_path / "inspections_by_recency.parquet").glob("part-*"))
    written_rows = [
        row for path in part_files for row in pq.read_table(path).to_pylist()
    ]
    assert len(part_files) > 1
    for position, row in enumerate(written_rows, start=1):
        del row["part"], row["line"]
        assert rows_by_position[position] == row | {"position": position}


def test_report_from_saved_tables_matches_report_from_raw_rows(
    spark, messy_city, tmp_path
):
    site.build_restaurants(spark, messy_city, str(tmp_path))
    from_saved_df = site.restaurant_report(spark, str(tmp_path), camis="7")
    from_raw_df = site.restaurant_report(spark, messy_city).filter("camis = 7")
    assert from_saved_df.count() > history.ENTRIES_PER_CHUNK
    assert_same_rows(collect_rows(from_saved_df), collect_rows(from_raw_df))
