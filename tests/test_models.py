"""Evaluate the models on held-out data and check that they handle very small datasets."""

import collections
import datetime
import itertools
import math
import random
import statistics

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from platewatch.plans import identity, learning
from tests.brute_force import area_under_roc, components, trigrams
from tests.support import (
    make_inspection_row,
    collect_by_key,
    collect_rows,
    collect_sql_rows,
    write_tables,
)


def _get_holdout_visits(source: str) -> dict:
    return {
        (visit["camis"], visit["inspection_date"]): visit
        for visit in collect_sql_rows(source, "inspection_visits")
        if visit["inspection_date"] >= learning.CUTOFF and visit["visit_number"] > 1
    }


def _collect_by_visit(df) -> dict:
    return {(row["camis"], row["inspection_date"]): row for row in collect_rows(df)}


def _read_quality_metrics(spark, folder, name: str):
    return spark.read.json(f"{folder}/{name}.json").first()


def test_critical_visit_model_meets_auc_and_calibration_thresholds(
    spark, city, tmp_path
):
    predictions = _collect_by_visit(
        learning.predict_critical_visit(spark, city, str(tmp_path))
    )
    assert {key: row["had_critical"] for key, row in predictions.items()} == {
        key: visit["critical_citations"] > 0
        for key, visit in _get_holdout_visits(city).items()
    }
    labels = [row["had_critical"] for row in predictions.values()]
    probabilities = [row["probability"] for row in predictions.values()]
    auc = area_under_roc(labels, probabilities)
    assert auc >= 0.62
    assert statistics.mean(probabilities) == pytest.approx(
        statistics.mean(labels), abs=0.08
    )
    assert _read_quality_metrics(
        spark, tmp_path, "risk_quality"
    ).area_under_roc == pytest.approx(auc, abs=1e-3)
    next_visit_risk = collect_by_key(
        spark.read.parquet(f"{tmp_path}/next_visit_risk.parquet")
    )
    assert set(next_visit_risk) == {
        visit["camis"] for visit in collect_sql_rows(city, "inspection_visits")
    }


def test_score_forecasts_beat_mean_baseline_and_meet_interval_coverage(spark, city):
    rows = _collect_by_visit(learning.forecast_visit_score(spark, city))
    scores = {
        key: v["score"]
        for key, v in _get_holdout_visits(city).items()
        if v["score"] is not None
    }
    assert {key: row["score"] for key, row in rows.items()} == scores
    train_mean = statistics.mean(
        visit["score"]
        for visit in collect_sql_rows(city, "inspection_visits")
        if visit["score"] is not None and visit["inspection_date"] < learning.CUTOFF
    )
    error = math.hypot(*[row["score"] - row["forecast"] for row in rows.values()])
    assert error <= 0.92 * math.hypot(
        *[score - train_mean for score in scores.values()]
    )
    assert all(row["low"] <= row["forecast"] <= row["high"] for row in rows.values())
    coverage = statistics.mean(
        row["low"] <= row["score"] <= row["high"] for row in rows.values()
    )
    assert 0.7 <= coverage <= 0.92


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (learning.predict_critical_visit, "probability"),
        (learning.forecast_visit_score, "forecast"),
    ],
)
def test_no_leakage_from_current_or_future_visits(
    spark, messy_city, tmp_path, job, column
):
    overrides = {"score": "99", "critical_flag": "Critical", "violation_code": "09Z"}
    rows = [
        (
            row | overrides
            if row["inspection_date"] in ("01-09-2024", "15-06-2025")
            else row
        )
        for row in pq.read_table(f"{messy_city}/inspections.parquet").to_pylist()
    ]
    before = _collect_by_visit(job(spark, messy_city))
    after = _collect_by_visit(job(spark, write_tables(tmp_path, inspections=rows)))
    unaffected = [key for key in before if key[1] <= datetime.date(2024, 9, 1)]
    assert unaffected
    assert [after[key][column] for key in unaffected] == [
        before[key][column] for key in unaffected
    ]


@pytest.mark.parametrize(
    ("job", "attribute", "least_accuracy"),
    [
        (learning.infer_cuisine_from_name, "cuisine", 0.55),
        (learning.infer_neighborhood, "nta", 0.72),
    ],
)
def test_attribute_inference_meets_holdout_accuracy(
    spark, city, job, attribute, least_accuracy
):
    rows = collect_by_key(job(spark, city)).values()
    held_out = [row for row in rows if row["role"] == "held_out"]
    assert {row["role"] for row in rows} == {"held_out", "missing"}
    assert {row["camis"] % 5 for row in held_out} == {0}
    assert all(row[f"predicted_{attribute}"] for row in rows)
    correct = [row[attribute] == row[f"predicted_{attribute}"] for row in held_out]
    assert statistics.mean(correct) >= least_accuracy


def test_cuisine_inference_uses_only_training_labels_and_handles_unusual_names(
    spark, tmp_path
):
    rows = [
        make_inspection_row(1, dba="Pizza One", cuisine="Pizza"),
        make_inspection_row(2, dba="Pizza Two", cuisine="Pizza"),
        make_inspection_row(3, dba="Sushi Bar", cuisine="Japanese"),
        make_inspection_row(4, dba="***", cuisine=" "),
        make_inspection_row(5, dba="sushi BAR", cuisine="Thai"),
        make_inspection_row(6, cuisine="Thai"),
    ]
    source = write_tables(tmp_path, inspections=rows)
    result = collect_by_key(learning.infer_cuisine_from_name(spark, source))
    assert {
        camis: (row["role"], row["predicted_cuisine"]) for camis, row in result.items()
    } == {
        4: ("missing", "PIZZA"),
        5: ("held_out", "JAPANESE"),
    }


def test_neighborhood_inference_uses_only_training_labels_and_handles_outliers(
    spark, tmp_path
):
    locations = {
        1: ("1", "aa"),
        2: ("1", "AA"),
        3: ("2", "BB"),
        4: ("-80", "XX"),
        5: ("2.001", "CC"),
    }
    rows = [
        make_inspection_row(n, latitude=lat, longitude="5", nta=nta)
        for n, (lat, nta) in locations.items()
    ]
    areas = [{"nta_code": code, "nta_name": code} for code in ("AA", "BB", "CC")]
    source = write_tables(
        tmp_path, inspections=[*rows, make_inspection_row(6)], neighborhoods=areas
    )
    result = collect_by_key(learning.infer_neighborhood(spark, source))
    assert {
        camis: (row["role"], row["predicted_nta"]) for camis, row in result.items()
    } == {
        4: ("missing", "AA"),
        5: ("held_out", "BB"),
    }


@pytest.mark.parametrize("folder", ["city", "messy_city"])
def test_segments_have_low_inertia_and_exact_centroid_distances(spark, request, folder):
    source = request.getfixturevalue(folder)
    citations = pd.DataFrame(collect_sql_rows(source, "cited"))
    counts = pd.crosstab(citations.camis, citations.violation_code)
    counts = counts[counts.sum(axis=1) >= 5]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = learning.violation_profile_segments(spark, source).toPandas()
    result = result.set_index("camis").sort_index()
    assert result.citations.to_dict() == counts.sum(axis=1).to_dict()

    centroids = profiles.groupby(result.segment).mean()
    assigned_dist = np.linalg.norm(
        profiles.values - centroids.loc[result.segment].values, axis=1
    )
    assert result.distance.tolist() == pytest.approx(assigned_dist, abs=1e-7)
    nearest_dist = np.linalg.norm(
        profiles.values[:, None] - centroids.values, axis=2
    ).min(axis=1)
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert np.mean(assigned_dist <= nearest_dist + 1e-12) >= 0.95
    assert np.sum(assigned_dist**2) <= 0.88 * np.sum(
        (profiles - profiles.mean()).values ** 2
    )


def test_topics_group_findings_and_ignore_boilerplate_notes(spark, tmp_path):
    themes = {
        "P": (
            ["Mice", "Rats", "Flies", "Ants"],
            ["seen near food", "nest in walls", "left marks"],
        ),
        "T": (
            ["Soup", "Rice", "Meat", "Milk"],
            ["held too warm", "cooled slowly", "not reheated"],
        ),
        "S": (
            ["Cook", "Waiter", "Porter", "Chef"],
            ["wore no cap", "skipped washing", "smoked"],
        ),
    }
    notes = [
        "",
        " Photographs were taken.",
        " The operator was told to correct this at once.",
    ]
    rows = [
        make_inspection_row(
            ord(theme),
            "10-03-2024",
            violation_code=f"{subject} {violation}",
            violation_description=f"{subject} {violation}.{note}",
        )
        for theme, (subjects, violations) in themes.items()
        for subject in subjects
        for violation in violations
        for note in notes
    ]
    rows.append(
        make_inspection_row(
            1, "10-03-2024", violation_description="Photographs were taken."
        )
    )
    source = write_tables(tmp_path, inspections=rows)
    result = collect_by_key(learning.violation_topics(spark, source, count=3))
    assert result.pop(1)["topic"] is None
    assert sorted(
        (row["topic"], row["findings"], row["share"]) for row in result.values()
    ) == [(topic, 36, 1.0) for topic in range(3)]
    assert not any("photographs" in row["keywords"] for row in result.values())


def test_descriptions_in_same_code_family_share_a_topic(spark, city, tmp_path):
    learning.violation_topics(spark, city, str(tmp_path))
    topics = collect_by_key(
        spark.read.parquet(f"{tmp_path}/description_topics.parquet"), "description"
    )
    topics_by_family = collections.defaultdict(set)
    for row in collect_sql_rows(city, "visit_rows"):
        if (
            row["violation_description"] in topics
            and (row["violation_code"] or "")[:2].isdigit()
        ):
            topics_by_family[row["violation_code"][:2]].add(
                topics[row["violation_description"]]["topic"]
            )
    assert {len(topic_ids) for topic_ids in topics_by_family.values()} == {1}
    assert set.union(*topics_by_family.values()) == set(range(5))


@pytest.mark.usefixtures("as_if_huge")
def test_reopened_renamed_and_relocated_permits_resolve_to_same_business(
    spark, tmp_path
):
    # The phone numbers are synthetic.
    permits = {
        1: ("Blue Heron Deli", "1", "1005550101", [2019]),
        2: ("New Blue Herron Deli II", "1", None, [2020]),
        3: ("Green Garden", "1", "1005550102", [2019, 2022]),
        4: ("Casa Verde", "1", "(100) 555-0102", [2023]),
        5: ("Casa Verde, Inc.", "2", "1005550102", [2024]),
        6: ("Wing Chain", "3", "1005550103", [2019, 2024]),
        7: ("Wing Chain", "4", "1005550103", [2020]),
        8: (None, None, None, [1900]),
    }
    vendor_names = "Tacos Ramen Bagels Curry Gelato Pierogi Falafel Oysters".split()
    permits |= {
        10 + i: (name, "9", None, [2019]) for i, name in enumerate(vendor_names)
    }
    permits[20] = ("The Tacos", "9", None, [2021])
    rows = [
        make_inspection_row(
            camis, f"01-01-{year}", dba=name, building=building, phone=phone
        )
        | {"street": "Main St", "zipcode": "21307"}
        for camis, (name, building, phone, years) in permits.items()
        for year in years
    ]
    source = write_tables(tmp_path, inspections=rows)
    result = collect_by_key(identity.resolve_same_business(spark, source, source))
    business_ids = {camis: row["business_id"] for camis, row in result.items()}
    assert business_ids == {camis: camis for camis in permits} | {
        2: 1,
        4: 3,
        5: 3,
        20: 10,
    }
    assert (result[3]["current_camis"], result[3]["permits"], result[3]["visits"]) == (
        5,
        3,
        4,
    )
    history_df = spark.read.parquet(f"{source}/business_histories.parquet").where(
        "business_id = 3"
    )
    assert [row.camis for row in history_df.sort("position").collect()] == [3, 3, 4, 5]


def test_rare_themes_get_separate_topics_with_large_vocabulary(spark, tmp_path):
    rng = random.Random(4)
    rows = [
        make_inspection_row(
            theme, "10-03-2024", violation_description=" ".join(rng.sample(words, 12))
        )
        for theme, (vocab_size, num_findings) in enumerate(
            [(560, 400), (560, 400), (30, 6), (30, 6)]
        )
        for words in [[f"theme{theme}word{i}" for i in range(vocab_size)]]
        for _ in range(num_findings)
    ]
    source = write_tables(tmp_path, inspections=rows)
    result = collect_by_key(learning.violation_topics(spark, source, count=4))
    assert sorted(row["topic"] for row in result.values()) == [0, 1, 2, 3]


def test_segmentation_handles_high_cardinality_codes(spark, tmp_path):
    rng = random.Random(4)
    rows = [
        make_inspection_row(camis, "10-03-2024", violation_code=f"{camis % 5}-{code}")
        for camis in range(250)
        for code in rng.sample(range(120), 30)
    ]
    source = write_tables(tmp_path, inspections=rows)
    result = collect_by_key(learning.violation_profile_segments(spark, source))
    pairs = {(camis % 5, row["segment"]) for camis, row in result.items()}
    assert sorted(segment for _, segment in pairs) == [0, 1, 2, 3, 4]


def test_entity_resolution_matches_brute_force_pairwise_scoring(spark, tmp_path):
    # The phone numbers are synthetic.
    rng = random.Random(6)
    name_tokens = (
        "BELLISSIMO BELLISSIMOS CASA VERDE BLUE HERON DELI GRILL WOK TACO PHO".split()
    )
    phones = (
        [None] * 40 + ["1005550100"] * 30 + [f"10055502{n % 14:02d}" for n in range(70)]
    )
    permits = {
        camis: {
            "dba": " ".join(rng.sample(name_tokens, rng.choice([0, 1, 1, 2, 2, 3]))),
            "building": str(rng.randrange(40)),
            "phone": rng.choice(phones),
            "cuisine": rng.choice(["THAI", "PIZZA", None]),
            "years": sorted(rng.choices(range(2019, 2025), k=rng.choice([0, 1, 2, 2]))),
        }
        for camis in range(200)
    }
    isolated_attrs = {"building": "99", "phone": None, "cuisine": None}
    for year, name in enumerate(["BELLISSIMOS", "WOK", "BELLISSIMO"], 2019):
        permits[year] = isolated_attrs | {"dba": name, "years": [year]}
    phone_counts = collections.Counter(permit["phone"] for permit in permits.values())

    def score_pair(left: dict, right: dict) -> float:
        matches = {
            key: bool(value) and value == right[key] for key, value in left.items()
        }
        left_grams = trigrams(left["dba"])
        right_grams = trigrams(right["dba"])
        earlier, later = sorted([left["years"], right["years"]])
        no_overlap = not earlier or earlier[-1] < later[0]
        return (
            4
            * (
                len(left_grams & right_grams) / len(left_grams | right_grams)
                if left["dba"] and right["dba"]
                else 0
            )
            + matches["building"] * (3 + 0.5 * matches["cuisine"])
            + 2 * matches["phone"] * min(1, 4 / phone_counts[left["phone"]])
            + (0.5 if no_overlap else -3 * (not matches["building"]))
        )

    pairs = itertools.combinations(permits, 2)
    expected = components(
        [(a, b) for a, b in pairs if score_pair(permits[a], permits[b]) >= 5]
    )
    rows = [
        make_inspection_row(
            camis, f"01-01-{year}", street="Main St", zipcode="21307", **permit
        )
        for camis, permit in permits.items()
        for year in permit["years"] or [1900]
    ]
    source = write_tables(
        tmp_path, inspections=rows[:150], new_permit_inspections=rows[150:]
    )
    result = collect_by_key(
        identity.resolve_same_business(spark, source, with_new_permits=True)
    )
    business_ids = {camis: row["business_id"] for camis, row in result.items()}
    assert business_ids == {camis: camis for camis in permits} | expected
    assert (business_ids[2020], business_ids[2021]) == (2020, 2019)
