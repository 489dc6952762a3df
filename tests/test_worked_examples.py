"""Edge-case tests for each job, using small inputs and hand-computed expected rows."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from platewatch.plans.catalog import jobs
from tests.support import (
    assert_same_rows,
    to_csv_bytes,
    make_inspection_row,
    collect_rows,
    write_tables,
)

CASES = {}
JAN, FEB, MAR, APR, MAY, JUN = (date(2024, month, 1) for month in range(1, 7))
LOOKUPS = {
    "neighborhoods": [
        {"nta_code": "aa", "nta_name": "Ashwick"},
        {"nta_code": "BB", "nta_name": "Birch"},
    ],
    "centroids": [{"boro": "X", "centroid_lat": 40.0, "centroid_lng": -74.0}],
}


def case(example):
    """Register a test case named after its job. It must return (tables, columns, expected rows)."""
    CASES[example.__name__] = example
    return example


def make_row(camis: int | None, day: date | None = JAN, **values) -> dict:
    string_values = {
        name: None if value is None else str(value) for name, value in values.items()
    }
    return make_inspection_row(camis, day and f"{day:%d-%m-%Y}", **string_values)


def make_violation_rows(camis: int, day: date, codes: str, **values) -> list[dict]:
    """Build one row per code, flagging uppercase codes as critical. Codes are stored uppercased."""
    flags = {True: "Critical", False: "Not Critical"}
    return [
        make_row(
            camis,
            day,
            violation_code=code.upper(),
            critical_flag=flags[code.isupper()],
            **values,
        )
        for code in codes
    ]


def make_requests(*request_params: dict) -> list[dict]:
    return [
        {"request_id": request_id, **params}
        for request_id, params in enumerate(request_params, 1)
    ]


@case
def closure_periods():
    actions = {
        JAN: "Shut by order",
        FEB: None,
        MAR: "Closed again",
        APR: "Reopened",
        MAY: "Shut",
    }
    rows = [make_row(1, day, action=action) for day, action in actions.items()] + [
        make_row(1, JUN)
    ]
    expected = [(JAN, APR, 91, 2), (MAY, None, None, 1)]
    return (
        {"inspections": rows},
        "closed_on reopened_on days_closed failed_visits",
        expected,
    )


@case
def position_repairs():
    rows = [
        make_row(
            1, JAN, boro="X", street="Main St", latitude="-74,01", longitude="40,01"
        ),
        make_row(1, FEB, boro="X", street="MAIN  ST"),
        make_row(2, JAN, boro="X", street="Main St", latitude=40.01, longitude=-74.01),
        make_row(2, FEB, boro="X", street="Side St"),
    ]
    return (
        {"inspections": rows},
        "camis seen_on lat lng swapped",
        [(1, JAN, 40.01, -74.01, True)],
    )


@case
def conflicting_inspections():
    rows = [
        make_row(1, score=5, grade="A"),
        make_row(1, score=20, grade="B"),
        make_row(1, FEB, score=7),
    ]
    rows += [make_row(2, score="12", grade="a"), make_row(2, score="12.0", grade="A ")]
    return (
        {"inspections": rows},
        "camis inspection_date fields",
        [(1, JAN, "score,grade")],
    )


@case
def export_changes():
    exports = {
        JAN: [
            make_row(1, dba="Old", grade="A"),
            make_row(2),
            make_row(3, grade="B"),
            make_row(None),
        ],
        FEB: [make_row(1, dba="New", grade="B"), make_row(2), make_row(4)],
    }
    files = [
        {"file_id": day.month, "export_date": day, "content": to_csv_bytes(rows)}
        for day, rows in exports.items()
    ]
    expected = [
        (1, "changed", "dba,grade", "A", "B"),
        (3, "removed", None, "B", None),
        (4, "added", None, None, None),
    ]
    return (
        {"export_files": files},
        "camis change changed_fields old_grade new_grade",
        expected,
    )


@case
def dedupe_inspections():
    rows = [make_row(1, dba="a", grade="A", score="12")] * 2 + [
        make_row(1, dba="A", grade="A", score="12")
    ]
    rows += [
        make_row(1, dba="a", grade=" a ", score="12.0"),
        make_row(None),
        make_row(None, dba="NaN"),
    ]
    expected = [(1, "a", 3, 2), (1, "A", 1, 1), (None, None, 2, 2)]
    return {"inspections": rows}, "camis dba copies spellings", expected


@case
def restaurant_versions():
    names = {date(1900, 1, 1): "Early", JAN: "One", FEB: "One", MAR: None, APR: "One"}
    rows = [make_row(1, day, dba=name) for day, name in names.items()]
    expected = [
        (1, JAN, MAR, "One", 2),
        (2, MAR, APR, None, 1),
        (3, APR, None, "One", 1),
    ]
    return {"inspections": rows}, "version valid_from valid_to dba visits", expected


@case
def grade_periods():
    rows = [
        make_row(1, day, grade=g)
        for day, g in {JAN: "A", FEB: None, MAR: "A", APR: "Z"}.items()
    ]
    expected = [("A", None, JAN, MAR, 2, 91), ("Z", "A", APR, APR, 1, None)]
    columns = "grade previous_grade valid_from last_confirmed visits days_held"
    return {"inspections": rows}, columns, expected


@case
def grade_transitions():
    rows = [
        make_row(1, day, grade=g) for day, g in zip((JAN, FEB, MAR, APR, MAY), "AZAAB")
    ]
    rows += [make_row(2, JAN, grade="A"), make_row(2, FEB, grade="A", boro="X")]
    expected = [(None, "A", 2, 1, 2 / 3, 45.5), (None, "B", 1, 1, 1 / 3, 30.0)]
    expected += [("X", "A", 1, 1, 1.0, 31.0)]
    return (
        {"inspections": rows},
        "boro to_grade transitions restaurants share mean_days",
        expected,
    )


@case
def month_end_grade_mix():
    month_ends = date(2024, 1, 31), date(2024, 2, 29), date(2024, 3, 31)
    rows = [
        make_row(1, month_ends[0], grade="A"),
        make_row(1, MAR),
        make_row(2, JAN),
        make_row(2, MAR, grade="A"),
    ]
    expected = [
        (month_end, grade, 1, 0.5)
        for month_end in month_ends[:2]
        for grade in ("A", None)
    ]
    expected += [(month_ends[2], "A", 2, 1.0)]
    return {"inspections": rows}, "month_end grade restaurants share", expected


@case
def monthly_inspection_trends():
    dec_2024 = date(2024, 12, 1)
    jan_2025 = date(2025, 1, 1)
    rows = [*make_violation_rows(1, JAN, "Ab", score=10), make_row(2, JAN, score=0)]
    rows += [make_row(1, dec_2024), *make_violation_rows(1, jan_2025, "b")]
    expected = [(JAN, 2, 1, 5.0, 0.5), (dec_2024, 1, 1, None, 1 / 3)]
    expected += [(jan_2025, 1, 0, None, 0.0)]
    columns = "month_start visits spotless_visits mean_score trailing_critical_rate"
    return {"inspections": rows}, columns, expected


@case
def overdue_restaurants():
    rows = [
        make_row(1, date(2024, 1, 2)),
        make_row(2, JAN),
        make_row(3, JAN),
        make_row(3, date(2025, 1, 2)),
    ]
    rows += [make_row(4, date(1900, 1, 1)), make_row(None, JAN)]
    expected = [(4, None, "never", 1), (2, 366, "overdue", 2), (3, 366, "overdue", 3)]
    return {"inspections": rows}, "camis days_since reason position", expected


@case
def grade_at_view_time():
    before, noon, after = (datetime(2025, 1, 5, hour) for hour in (11, 12, 13))
    feed = [{"update_id": 1, "sent_at": noon, **make_row(1, MAR, grade="C")}] * 2
    feed += [{"update_id": 2, "sent_at": after, **make_row(1, JAN, grade="B")}]
    views = [
        {"view_id": view_id, "requested_at": requested_at, "camis_text": camis_text}
        for view_id, (requested_at, camis_text) in enumerate(
            zip((before, noon, after, after), "111x")
        )
    ]
    tables = {"inspections": [make_row(1, FEB, grade="A")], "inspection_feed": feed}
    expected = [(0, "A", 0, False), (1, "C", 1, True), (2, "C", 2, True)]
    return (
        tables | {"detail_requests": views},
        "view_id known_grade updates_known stale",
        expected,
    )


@case
def repeat_violations():
    rows = [
        *make_violation_rows(1, JAN, "AAb"),
        *make_violation_rows(1, FEB, "a"),
        make_row(1, MAR),
    ]
    rows += [*make_violation_rows(1, APR, "a"), *make_violation_rows(1, MAY, "ab")]
    expected = [("A", JAN, FEB, 2, 1, False), ("A", APR, MAY, 2, 0, True)]
    columns = "violation_code first_date last_date visits critical_visits still_open"
    return {"inspections": rows}, columns, expected


@case
def reinspection_outcomes():
    day_120 = date(2024, 4, 30)
    reinspection = {"inspection_type": "Re-inspection", "score": 8}
    rows = [
        *make_violation_rows(1, JAN, "ABc", score=30),
        make_row(1, FEB),
        *make_violation_rows(1, day_120, "acd", **reinspection),
    ]
    rows += [
        *make_violation_rows(2, JAN, "A", **reinspection),
        make_row(2, MAY, **reinspection),
    ]
    expected = [(1, day_120, 1, 1, 1, -22), (2, None, None, None, None, None)]
    columns = "camis followup_date persisting resolved new_codes score_change"
    return {"inspections": rows}, columns, expected


@case
def violation_code_catalog():
    rows = make_violation_rows(1, JAN, "AAA", violation_description="mice")
    rows += make_violation_rows(2, MAR, "a", violation_description="Mice")
    rows += make_violation_rows(2, FEB, "b", violation_description="is NaN")
    expected = [("A", "Mice", 2, 2, 1, MAR), ("B", None, 0, 1, 0, FEB)]
    columns = (
        "violation_code description wordings citations critical_citations last_cited"
    )
    return {"inspections": rows}, columns, expected


@case
def top_violations_by_cuisine():
    rows = [
        *make_violation_rows(1, JAN, "abcdefghijk", cuisine="Pizza"),
        *make_violation_rows(1, FEB, "k", cuisine="Thai"),
    ]
    rows += [make_row(2, JAN), *make_violation_rows(2, FEB, "k")]
    expected = [("THAI", 1, "K", 1.0, 4 / 3)]
    expected += [
        ("THAI", rank, code, 0.5, 2.0) for rank, code in enumerate("ABCDEFGHI", 2)
    ]
    return {"inspections": rows}, "cuisine position violation_code rate lift", expected


@case
def neighborhood_scorecard():
    values = [("A", 1, "Thai"), ("B", 4, "Deli"), ("Z", 9, None), (None, 100, None)]
    rows = [
        make_row(camis, nta="Aa", grade=grade, score=score, cuisine=cuisine)
        for camis, (grade, score, cuisine) in enumerate(values)
    ]
    expected = [("aa", 4, 2, 0.5, 6.5, "DELI"), ("BB", 0, 0, None, None, None)]
    columns = "nta_code restaurants pending a_share median_score top_cuisine"
    return {"inspections": [*rows, make_row(None, nta="BB")]}, columns, expected


@case
def chain_scorecard():
    rows = [
        *make_violation_rows(3, JAN, "A", dba="Before", score=99),
        make_row(3, FEB, dba="**wok-in**", score=20),
    ]
    rows += [
        make_row(2, dba="Wok In", score=20, grade="A"),
        make_row(1, dba="WOK  IN!"),
    ]
    rows += [
        make_row(4, dba="Pair"),
        make_row(5, dba="Pair"),
        make_row(None, dba="Pair"),
    ]
    columns = "chain locations grade_a visits critical_rate worst_score worst_camis"
    return {"inspections": rows}, columns, [("WOK IN", 3, 1, 4, 0.25, 20, 2)]


@case
def cleanest_by_neighborhood():
    eligible = {"nta": "AA", "grade": "A"}
    rows = [
        make_row(2, day, score=n, **eligible)
        for day, n in {JAN: 90, FEB: 3, MAR: 4, APR: 5}.items()
    ]
    rows += [
        make_row(1, score=4, **eligible),
        make_row(3, score=-1, **eligible),
        make_row(4, score=0, nta="AA"),
    ]
    expected = [(1, 2, 4.0, 3), (2, 1, 4.0, 1)]
    return {"inspections": rows}, "position camis mean_score scored_visits", expected


@case
def score_peer_percentile():
    rows = [
        make_row(1, score=5),
        make_row(2, score=5),
        make_row(3, score=9),
        make_row(4, score=7, boro="X"),
        make_row(5),
    ]
    expected = [
        (1, 2, 0.5, 2 / 3),
        (2, 2, 0.5, 2 / 3),
        (3, 2, 0.0, 0.0),
        (4, 0, None, 1 / 3),
    ]
    return (
        {"inspections": rows},
        "camis peers cleaner_than_peers cleaner_than_city",
        expected,
    )


@case
def location_audit():
    # The center is at latitude 10.01, and 0.01 degrees of latitude is 1,111.95 m.
    status_by_lat = {9.99: "far", 10.0: "ok", 10.02: "ok", 10.04: "far"}
    status_by_lat |= {None: "half_missing", 0: "zero", 91: "out_of_range"}
    rows = [
        make_row(camis, nta="AA", latitude=lat, longitude=5)
        for camis, lat in enumerate(status_by_lat)
    ]
    rows += [make_row(7), make_row(8, latitude=1, longitude=1)]
    statuses = [*status_by_lat.values(), "missing", "unknown_nta"]
    expected = list(zip(range(9), statuses, [2224, 1112, 1112, 3336, *[None] * 5]))
    return {"inspections": rows}, "camis status distance_m", expected


@case
def hygiene_hotspots():
    grades_by_cell = {(1, 1): "AAAB", (2, 2): "C", (3, 3): "AAAAB", (4, 4): "BZ"}
    points = [
        (y, x, grade) for (y, x), grades in grades_by_cell.items() for grade in grades
    ]
    rows = [
        make_row(camis, latitude=y / 256, longitude=x / 256, grade=grade)
        for camis, (y, x, grade) in enumerate(points)
    ]
    expected = [(1, 4, 3, 2, 2), (2, 1, 3, 2, 2), (4, 1, 10, 1, 1)]
    return (
        {"inspections": rows},
        "cell_y graded hotspot_id hotspot_cells hotspot_poor",
        expected,
    )


@case
def map_tile_counts():
    rows = [
        make_row(1, latitude=-0.0001, longitude=-180, grade="A"),
        make_row(2, latitude=85, longitude=1),
    ]
    rows += [
        make_row(3, latitude=-0.0003, longitude=-180),
        make_row(4, latitude=1, longitude=180),
    ]
    expected = [(zoom, 0, 2 ** (zoom - 1), 1, 1, -0.0002) for zoom in range(12, 20)]
    return (
        {"inspections": rows},
        "zoom tile_x tile_y grade_a grade_other mean_lat",
        expected,
    )


@case
def facet_counts():
    rows = [make_row(1, boro="X", cuisine=" "), make_row(2, grade="Z")]
    expected = [(None, None, None, 2), (None, None, "Z", 2), ("X", None, None, 1)]
    return (
        {"inspections": rows},
        "boro cuisine grade restaurants",
        [*expected, ("X", None, "Z", 1)],
    )


@case
def facet_landing_pages():
    rows = [make_row(camis, grade="P", cuisine="Thai") for camis in range(1, 201)]
    rows += [make_row(None, grade="P", boro="X")]
    expected = [(None, None, camis, camis) for camis in range(1, 201)] + [
        ("X", None, 1, None)
    ]
    return {"inspections": rows}, "page_borough page_grade position camis", expected


@case
def filter_area_facets():
    rows = [
        make_row(1, nta="AA", zipcode="01.0"),
        make_row(2, nta="aa"),
        make_row(3, nta="BB", zipcode="01"),
    ]
    requests = make_requests(
        {"neighborhood": "ASHWICK"},
        {"neighborhood": "Ash", "zipcode": "01", "search": "birch"},
        {"zipcode": "01 "},
        {"neighborhood": ""},
    )
    expected = [(1, "AA", 3, 2, 1), (2, None, 1, 1, 3), (3, None, 3, 0, None)]
    columns = "request_id nta_code matches_before matches first_camis"
    return {"inspections": rows, "search_requests": requests}, columns, expected


@case
def hidden_text_matches():
    rows = [
        make_row(1, nta="BB", dba="Birch Bar"),
        make_row(2, dba="Birch 21", street="Birch St"),
    ]
    requests = make_requests(
        *({"search": text} for text in ("birch", " BIRCH", "21", "bar", " "))
    )
    expected = [("BIRCH", "neighborhood", 2, 1, 2, 1), ("21", "zip", 1, 0, 1, 1)]
    columns = "term route requests routed_matches text_matches hidden"
    return {"inspections": rows, "search_requests": requests}, columns, expected


@case
def search_map_views():
    rows = [
        make_row(1, latitude=30, longitude=-70),
        make_row(2, boro="X"),
        make_row(3, grade="A"),
    ]
    rows += [make_row(4, grade="A", latitude=0, longitude=1)]
    requests = make_requests({}, {"borough": "x"}, {"grade": "a"})
    expected = [
        (1, 4, 3, 2, 28.0, -69.2),
        (2, 1, 1, 1, 40.0, -74.0),
        (3, 2, 1, 0, None, None),
    ]
    columns = "request_id shown pins markers south east"
    return {"inspections": rows, "search_requests": requests}, columns, expected


@case
def search_suggestions():
    names = ["abf", "ABF!", "aba", "abb", "abc", "abd", "abe", "z", "**"]
    rows = [make_row(camis, dba=name) for camis, name in enumerate(names)]
    expected = [("AB", rank, f"AB{suffix}") for rank, suffix in enumerate("FABCD", 1)]
    expected += [(f"AB{suffix}", 1, f"AB{suffix}") for suffix in "ABCDEF"]
    return {"inspections": rows}, "prefix position name", expected


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Yield futures keyed by case name. Cases run concurrently because small jobs mostly wait."""

    def run_case(name: str, source_dir) -> None:
        tables, columns, expected = CASES[name]()
        result_df = jobs()[name](spark, write_tables(source_dir, **LOOKUPS, **tables))
        expected_rows = [
            dict(zip(columns.split(), values, strict=True)) for values in expected
        ]
        assert_same_rows(collect_rows(result_df.select(columns.split())), expected_rows)

    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_worked_example(outcomes, name):
    outcomes[name].result()
