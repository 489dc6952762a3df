import pytest

from platewatch.operators import maps, pages, places
from platewatch.plans import audits, site
from platewatch.sources.lookups import get_default_centroids
from tests.support import (
    make_inspection_row,
    collect_by_key,
    restaurants,
    collect_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def centroids(spark):
    return get_default_centroids(spark)


def test_cards_strip_double_asterisks_and_fill_nulls(spark):
    restaurants_df = restaurants(
        spark, make_inspection_row(1, dba="***Deli**", street="Main St", grade="N")
    )
    assert collect_rows(pages.list_cards(restaurants_df)) == [
        {
            "camis": 1,
            "name": "*Deli",
            "cuisine": "",
            "boro": "",
            "address": "Main St",
            "shown_grade": "N",
            "grade_label": "N",
            "badge": "pending.jpeg",
        }
    ]


def test_report_labels_violation_free_visits_zero_scores_and_missing_values(
    spark, tmp_path
):
    rows = [
        make_inspection_row(
            1, "10-03-2024", action="No violations were seen.", score="0", boro="Bronx"
        ),
        make_inspection_row(
            1, violation_code="xNaNx", action="no violations", critical_flag="Critical"
        ),
        make_inspection_row(2),
    ]
    source = write_tables(tmp_path, inspections=rows)
    report = collect_by_key(
        site.restaurant_report(spark, source, camis="1", placeholder="?"), "position"
    )
    display_cols = (
        "date_label",
        "code_label",
        "description_label",
        "score_label",
        "is_critical",
    )
    assert {
        position: [entry[name] for name in display_cols]
        for position, entry in report.items()
    } == {
        1: ["2024-03-10", "?", "No Violations Recorded", "0", False],
        2: ["?", "?", "?", "?", True],
    }
    assert (report[1]["address"], report[1]["grade_label"]) == (" , BRONX ", "N/A")
    assert site.restaurant_report(spark, source, camis="abc").isEmpty()


def test_pins_fall_back_to_centroid_only_for_missing_coordinates(spark, centroids):
    restaurants_df = restaurants(
        spark,
        make_inspection_row(1, boro="Queens", latitude="40.1"),
        make_inspection_row(2, boro="Queens", latitude="0", longitude="0"),
        make_inspection_row(3, boro="0", latitude="40.1"),
    )
    pins = collect_by_key(maps.build_map_pins(restaurants_df, centroids))
    assert {
        camis: (pin["lat"], pin["lng"], pin["drawn"]) for camis, pin in pins.items()
    } == {
        1: (40.7282, -73.7949, True),
        2: (0.0, 0.0, False),
    }


def test_map_bounds_are_padded_20_percent_and_empty_without_markers(spark, centroids):
    restaurants_df = restaurants(
        spark,
        make_inspection_row(1, latitude="40", longitude="-74"),
        make_inspection_row(2, latitude="41", longitude="-73"),
    )
    [bbox] = collect_rows(maps.compute_map_bounds(restaurants_df, centroids))
    bounds = [bbox[side] for side in ("south", "north", "west", "east")]
    assert bounds == pytest.approx([39.8, 41.2, -74.2, -72.8])
    assert maps.compute_map_bounds(
        restaurants_df.filter("camis = 3"), centroids
    ).isEmpty()


def test_coordinates_are_repaired_from_rows_with_same_address(spark, tmp_path):
    def make_row(camis, day, lat, lng, street="Main St"):
        return make_inspection_row(
            camis, day, boro="Queens", street=street, latitude=lat, longitude=lng
        )

    rows = [
        make_row(1, "01-01-2024", "-73.8", "40.7"),
        make_row(2, "01-01-2024", "40,7", "-73,8"),
        make_row(3, "01-01-2024", "0", "0"),
        make_row(3, "01-01-2023", "40.7", "-73.8"),
        make_row(4, "01-01-2024", None, None),
        make_row(4, "01-01-2023", "40.7", "-73.8", street="Old St"),
        make_row(5, "01-01-2024", "40.7", "-73.8"),
        make_row(6, "01-01-2024", "40.7", "-73.8") | {"boro": "0"},
        make_row(6, "01-01-2023", "40.7", "-73.8"),
    ]
    repairs = collect_by_key(
        audits.position_repairs(spark, write_tables(tmp_path, inspections=rows))
    )
    assert {
        camis: (row["lat"], row["lng"], row["swapped"])
        for camis, row in repairs.items()
    } == {
        1: (40.7, -73.8, True),
        2: (40.7, -73.8, False),
        3: (40.7, -73.8, False),
    }


def test_coordinate_columns_are_resolved_case_sensitively(spark, centroids):
    df = spark.sql(
        "SELECT 1L camis, double('NaN') Latitude, 40.5D LAT, 40.6D lat, '-73.5' longitude"
    )
    place = places.from_columns(df)
    assert places.coalesce_coordinates(place, centroids).first().lat == 40.5
    assert places.resolve_marker_coordinates(place).first().lat == 40.6


def test_markers_fall_back_to_rows_when_pins_are_empty(spark):
    rows_df = spark.sql("""SELECT 1L camis, 'Deli' DBA, 'b' GRADE, 0D lat,
                  named_struct('coordinates', array(-73.5D, 40.5D)) location""")
    pins_df = spark.sql("SELECT 2L camis, 1D lat, 2D lng")
    assert places.build_map_markers(pins_df, rows_df).first().camis == 2
    marker = places.build_map_markers(pins_df.limit(0), rows_df).first()
    assert tuple(marker) == (1, 40.5, -73.5, "Deli", "", "b", "#4B8B3B")
