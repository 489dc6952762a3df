import json

import pytest

from platewatch.operators import search
from platewatch.plans import searches
from platewatch.plans.inputs import Inputs
from platewatch.schema import INPUT_SCHEMAS
from platewatch.sources.scratch import materialize
from tests.brute_force import edit_distance
from tests.support import (
    assert_same_rows,
    make_df,
    ids,
    make_inspection_row,
    collect_by_key,
    restaurants,
    collect_rows,
    collect_sql_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def town(spark):
    return materialize(
        restaurants(
            spark,
            make_inspection_row(1, "10-01-2024", boro="Queens", grade="N"),
            make_inspection_row(
                1, "10-03-2024", boro="Bronx", dba="Harlem Pizza", nta="as01"
            ),
            make_inspection_row(
                2, dba="100% Juice", zipcode="10003.0", nta="HA01", grade="NaN"
            ),
            make_inspection_row(
                3, street="Pizza Lane", zipcode="01234", nta="XX99", grade="z"
            ),
        )
    )


@pytest.fixture(scope="module")
def areas(spark):
    names = {
        "AS01": "Astoria",
        "ha01": "East Harlem",
        "ZZ01": "Astoria",
        "EM01": "Juiceless",
    }
    rows = [{"nta_code": code, "nta_name": name} for code, name in names.items()]
    return make_df(spark, rows, INPUT_SCHEMAS["neighborhoods"])


@pytest.mark.parametrize(
    ("arguments", "found"),
    [
        ({}, {1, 2, 3}),
        ({"borough": "", "search": ""}, {1, 2, 3}),
        ({"borough": "bronx"}, {1}),
        ({"borough": "Queens"}, set()),
        ({"borough": " Bronx"}, set()),
        ({"grade": "z"}, {2, 3}),
        ({"grade": "n"}, {1}),
        ({"search": "10003"}, {2}),
        ({"search": " 01234\t"}, {3}),
        ({"search": "100"}, set()),
        ({"search": "harlem"}, {2}),
        ({"search": "juice"}, set()),
        ({"search": " "}, {1, 2}),
        ({"search": "%"}, {2}),
        ({"search": "pizza"}, {1, 3}),
        ({"search": "pizza", "limit": 1}, {1}),
    ],
    ids=str,
)
def test_find_restaurants_returns_matching_ids(town, areas, arguments, found):
    assert ids(search.find_restaurants(town, areas, **arguments)) == found


def test_text_search_returns_matches_shadowed_by_neighborhood_name(town):
    assert ids(search.search_text(town, "harlem")) == {1}


def test_neighborhood_filter_applies_only_on_full_name_match(town, areas):
    assert ids(search.filter_neighborhood(town, areas, "ASTORIA")) == {1}
    assert ids(search.filter_neighborhood(town, areas, "Harlem")) == {1, 2, 3}


@pytest.mark.parametrize(
    ("camis", "found"), [(2, {2}), (" +02", {2}), ("abc", set()), (9, set())]
)
def test_lookup_by_id(town, camis, found):
    assert ids(search.lookup_by_id(town, camis)) == found


def test_search_filters_before_recomputing_grades(spark, tmp_path):
    rows = [
        make_inspection_row(
            1, "10-03-2024", grade="A", grade_date="10-03-2024", boro="Queens"
        ),
        make_inspection_row(1, "10-01-2024", grade="B", grade_date="10-06-2024"),
    ]
    source = write_tables(tmp_path, inspections=rows)
    (tmp_path / "neighborhoods.json").write_text(
        json.dumps({"AS01": "Astoria"}, indent=1)
    )
    [card] = collect_rows(
        searches.search_restaurants(spark, source, grade="A", search="queens")
    )
    assert (card["grade_label"], card["lat"], card["lng"]) == ("B", 40.7282, -73.7949)


def test_result_limit_keeps_lowest_ids_with_nulls_last(spark, tmp_path):
    rows = [make_inspection_row(camis, grade="A") for camis in (None, *range(199))]
    rows += [make_inspection_row(camis, grade="B") for camis in (500, 501)]
    requests = [{"request_id": 1}, {"request_id": 2, "grade": "a"}]
    source = write_tables(
        tmp_path, inspections=rows, search_requests=requests, neighborhoods=[]
    )
    results = collect_by_key(
        searches.answer_search_requests(spark, source), "request_id"
    )
    assert [results[1][name] for name in ("matches", "shown", "last_camis")] == [
        202,
        200,
        500,
    ]
    assert [results[2][name] for name in ("matches", "shown", "last_camis")] == [
        200,
        200,
        198,
    ]


def test_batch_search_results_match_individual_searches(spark, messy_city, tmp_path):
    searches.answer_search_requests(spark, messy_city, str(tmp_path), limit=3)
    ids_by_query = {}
    for row in (
        spark.read.parquet(f"{tmp_path}/search_lists.parquet")
        .sort("position")
        .collect()
    ):
        ids_by_query.setdefault(
            (row.boro, row.cuisine, row.grade, row.term), []
        ).append(row.camis)
    inputs = Inputs(spark, messy_city)
    restaurants_df = inputs.saved_restaurants()
    neighborhoods_df = inputs.neighborhoods
    for (*facets, term), batch_ids in sorted(ids_by_query.items(), key=str)[::8]:
        raw_term = None if term is None else f" {term}"
        result_df = search.find_restaurants(
            restaurants_df, neighborhoods_df, *facets, raw_term, limit=3
        )
        assert [row.camis for row in result_df.collect()] == batch_ids


@pytest.mark.parametrize("folder", ["small_city", "messy_city"])
def test_spelling_fixes_minimize_edit_distance(spark, request, folder):
    source = request.getfixturevalue(folder)
    word_counts = {
        row["word"]: row["restaurants"]
        for row in collect_sql_rows(source, "search_word_index")
    }
    matched_terms = {row["term"] for row in collect_sql_rows(source, "term_matches")}
    expected = []
    for row in collect_sql_rows(source, "terms"):
        term = row["term"]
        if (
            row.pop("route") == "text"
            and term.isalpha()
            and len(term) > 3
            and term not in matched_terms
        ):
            edits, _, word = min(
                (edit_distance(term, word), -n, word) for word, n in word_counts.items()
            )
            fix = {"suggestion": word, "edits": edits, "restaurants": word_counts[word]}
            expected.append(row | (fix if edits <= 2 else dict.fromkeys(fix)))
    assert any(row["suggestion"] for row in expected)
    assert_same_rows(
        collect_rows(searches.search_spelling_fixes(spark, source)), expected
    )
