"""Check how jobs scale by inspecting their physical plans and intermediate tables."""

import re

import pytest

from platewatch.algorithms import ordered
from platewatch.operators import pages, search, search_log
from platewatch.plans import site
from platewatch.plans.inputs import Inputs
from tests.support import configured, make_inspection_row, physical_plan, write_tables


def test_facet_filters_are_pushed_down_and_tables_are_range_partitioned(
    spark, small_city, tmp_path
):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": False}
    with configured(
        spark, no_coalesce_conf | {"spark.sql.maxMetadataStringLength": 1000}
    ):
        site.build_restaurants(spark, small_city, str(tmp_path))
        filtered_df = search.filter_facets(
            Inputs(spark, str(tmp_path)).restaurants(), "x", "thai", "z"
        )
        pushed_filters = physical_plan(filtered_df).partition("PushedFilters")[2]
    for predicate in (
        "EqualTo(boro,X)",
        "EqualTo(cuisine,THAI)",
        "Or(IsNull(grade),EqualTo(grade,Z))",
    ):
        assert predicate in pushed_filters

    histories_df = spark.read.parquet(f"{tmp_path}/histories.parquet").filter(
        "camis IS NOT NULL"
    )
    files = [
        row[0]
        for row in histories_df.sort("camis").select("_metadata.file_name").collect()
    ]
    assert files == sorted(files) and len(set(files)) > 4


@pytest.mark.usefixtures("as_if_huge")
def test_report_shuffles_entries_once_and_splits_skewed_history(
    spark, messy_city, monkeypatch
):
    original_heavy_groups = ordered.heavy_groups
    sizes_provided = []

    def spy_heavy_groups(df, keys, sizes):
        sizes_provided.append(sizes is not None)
        return original_heavy_groups(df, keys, sizes)

    monkeypatch.setattr(ordered, "heavy_groups", spy_heavy_groups)
    inputs = Inputs(spark, messy_city)
    report_df = pages.report(inputs.restaurants(), inputs.cleaned)
    assert sizes_provided == [True]

    join_subplan = physical_plan(report_df).partition("SortMergeJoin")[2]
    entries_subplan = join_subplan.partition("Union")[0]
    [shuffle] = re.findall("Exchange .*", entries_subplan)
    assert ordered.SLICE in shuffle and "Window" in entries_subplan


def test_broad_search_term_matches_aggregated_cells_instead_of_restaurants(
    spark, tmp_path
):
    rows = [
        make_inspection_row(
            camis, dba=f"Place {camis}", boro="Marrowgate", grade="AB"[camis % 2]
        )
        for camis in range(500)
    ]
    requests = [{"request_id": 1, "search": "marrow"}]
    source = write_tables(
        tmp_path, inspections=rows, search_requests=requests, neighborhoods=[]
    )
    inputs = Inputs(spark, source)
    searches = search_log.parse_logged_searches(inputs.table("search_requests"))
    batch = search_log.SearchBatch(searches, inputs.restaurants(), inputs.neighborhoods)
    assert [cell.matches for cell in batch.matches.collect()] == [250, 250]
    assert [row.camis for row in batch.shown(5).sort("position").collect()] == [
        0,
        1,
        2,
        3,
        4,
    ]
