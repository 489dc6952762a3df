"""Generate a small synthetic city dataset with a wide range of data quality issues.

All data, including the malformed text, is made up for tests. Values are sampled from short lists
so that ties, duplicates and shared keys are common.
"""

import datetime
import json
import random
from pathlib import Path

from platewatch.schema import COLUMNS, HEADERS
from tests.support import to_csv_bytes, write_tables

SKEWED_CAMIS = 7
MISSING_VALUES = [None, "", "NaN", "N/A", "#N/A N/A", "None"]
WRAPPED_NAN = '{"$numberDouble": "NaN"}'

DAYS = [
    f"{day}-0{month}-{year}"
    for year in (2022, 2024)
    for month in "139"
    for day in ("01", "31")
]
DAYS += [
    "29-02-2024",
    "31-12-2023",
    "15-06-2025",
    "01-01-1900",
    "01-01-0000",
    "5-3-2024",
    "soon",
]

ATTRIBUTE_VALUES = {
    "dba": [
        "Café Grill",
        "CAFÉ  GRILL!",
        "**café grill***",
        "Pizza 21307",
        "100% Pizza_Place",
        'The "Fold", Inc.',
        "Extraordinarilylongwindedname Grill and Pizza",
        "🍕 麺",
        "***",
        "X",
    ],
    "boro": [
        "Marrowgate",
        " marrowgate ",
        "MARROWGATE",
        "Marrowgate\t",
        "Tessick",
        "0",
        "  ",
    ],
    "building": ["1", "1 ", "12", "39-97", "64a", "64A"],
    "street": ["Grill  Lane", "GRILL LANE", "Pizza Row", "High Road", " "],
    "zipcode": ["21307", "21307.0", "21305", "00204", "21307.0.0", ".0"],
    "phone": [
        "0000000000",
        "555",
        *[f"(100) 555-01{number:02d}" for number in range(25)],
    ],
    "cuisine": ["American", "american ", "Italian", "Pizza", "Café/Tea", " "],
    "nta": ["MG01", "mg01", "MG02", "MG03", "TS01", "XX99", " MG01"],
    "latitude": [
        "36.4",
        "36.401",
        " 36.405 ",
        "3.6409e1",
        "+36.413",
        "0",
        "91",
        "36,4",
        "1e999",
    ],
    "longitude": [
        "-47.6",
        "-47.601",
        "-47.604",
        "-47.609",
        "-47.63",
        "-0",
        "180",
        "-47.6d",
    ],
}
VISIT_VALUES = {
    "inspection_date": DAYS,
    "grade_date": DAYS,
    "grade": ["A", "A", " a ", "B", "b", "C", "Z", "N", " ", "A\t"],
    "score": [
        "0",
        "7",
        "12.0",
        " +12 ",
        "30",
        "-1",
        "12.5",
        "2147483647",
        "-2147483648",
        "9" * 11,
    ],
    "action": [
        "Violations noted.",
        "No violations.",
        "no violations.",
        "Shut by order.",
    ],
    "inspection_type": ["Initial", "Re-inspection", "Re-inspection", "re-inspection"],
}
FINDING_VALUES = {
    "violation_code": ["01A", "01A", "02B", "02B", "02b", "03C", "04D", WRAPPED_NAN],
    "violation_description": [
        "Mice.",
        "mice.",
        'Said "no",\nthen left.',
        "Año\r\n",
        WRAPPED_NAN,
    ],
    "critical_flag": ["Critical", "Critical", "Not Critical", "critical", "Critical "],
}

NEIGHBORHOODS = {
    "MG01": "Myravfold",
    "mg01": "Old Fold's End",
    "MG02": "Inner Marrowgate-Éastwick",
    "mg03": "Myravfold",
    "TS01": 'Nether "Thorpe" 21307\\',
    "TS02": "Emptythorpe",
}
SEARCH_TERMS = [
    None,
    "",
    " ",
    "\N{NO-BREAK SPACE}grill\t",
    "Grill",
    "GRILL L",
    "fold",
    "éast",
    "east",
]
SEARCH_TERMS += [
    "21307",
    " 00204",
    "213",
    "%",
    "_",
    "e",
    "x",
    "🍕",
    "pizza",
    "marrowgate",
    "tessick",
]
SEARCH_TERMS += ["Café  Grill!", "gril", "grlil", "cafe", "pizzza", "zzzzzz", "١"]
SEARCH_TERMS += [
    "extraordinarilylongwindedname grill and pizza",
    "xtraordinarilylongwinddname",
]


def _sample_column_values(
    rng: random.Random, choices: dict[str, list], missing_rate: float = 0.08
) -> dict:
    return {
        name: rng.choice(MISSING_VALUES if rng.random() < missing_rate else values)
        for name, values in choices.items()
    }


def generate_inspection_rows(
    rng: random.Random, num_visits: int, ids: range = range(-2, 70)
) -> list[dict]:
    """Generate raw rows with exact duplicates, skewing a third of visits to one restaurant."""
    rows = []
    for _ in range(num_visits):
        camis = SKEWED_CAMIS if rng.random() < 1 / 3 else rng.choice([None, None, *ids])
        defaults = _sample_column_values(random.Random(str(camis)), ATTRIBUTE_VALUES)
        attributes = (
            _sample_column_values(rng, ATTRIBUTE_VALUES)
            if rng.random() < 0.15
            else defaults
        )
        visit = {
            "camis": camis,
            **attributes,
            **_sample_column_values(rng, VISIT_VALUES),
        }
        for _ in range(rng.randint(1, 4)):
            row = visit | _sample_column_values(rng, FINDING_VALUES)
            rows += [row] * rng.choice([1, 1, 1, 1, 2, 9])
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng: random.Random) -> datetime.datetime:
    return datetime.datetime(2025, 1, 30) + datetime.timedelta(
        hours=12 * rng.randint(0, 9)
    )


def generate_feed_rows(rng: random.Random, existing_rows: list[dict]) -> list[dict]:
    """Generate new rows and corrections to ``existing_rows``, with some duplicate deliveries."""
    rows = generate_inspection_rows(rng, 40, range(-2, 80))
    rows += [
        row | {"score": "3", "grade": "C"} for row in rng.sample(existing_rows, 30)
    ]
    rows += [
        row | {"inspection_date": "20-07-2025"} for row in rng.sample(existing_rows, 60)
    ]
    updates = [
        row | {"update_id": i, "sent_at": _random_timestamp(rng)}
        for i, row in enumerate(rows)
    ]
    updates += rng.sample(updates, 30)
    rng.shuffle(updates)
    return updates


def generate_export_rows(rng: random.Random) -> list[dict]:
    """Generate one row per CSV file for four exports, the third of which has no records."""
    contents = []
    for month in (1, 1, 2, 2, 4, 4):
        columns = (
            [*COLUMNS[:-1], "Ward"] if month == 2 else rng.sample(COLUMNS, len(COLUMNS))
        )
        rows = generate_inspection_rows(rng, 14, range(12))
        rows[0] = rows[0] | {"camis": "T-1"}
        rows[1] = rows[1] | {"camis": " 5.0"}
        contents.append(
            (month, to_csv_bytes(rows, columns, "\r\n" if month == 2 else "\n"))
        )
    contents += [
        (1, b'\n"CAMIS",DBA\r\n\r\n1,12" Pizza\n2\n3,a,b\n4,"x"y\n \n5,"never\nclosed'),
        (3, b""),
        (3, to_csv_bytes([])),
        (4, contents[-1][1] + b"\n1\n" + b"," * 20 + b'\n"open\n'),
    ]
    return [
        {
            "file_id": i,
            "export_date": datetime.date(2024, month, 28),
            "content": content,
        }
        for i, (month, content) in enumerate(contents)
    ]


def _generate_document_rows(rng: random.Random) -> list[dict]:
    bodies = [
        None,
        "",
        "[]",
        "7",
        '{"CAMIS": 1',
        "{}",
        '{"DBA": "a", "DBA": "b", "dba": "c"}',
    ]
    for row in generate_inspection_rows(rng, 12):
        document = {
            HEADERS[name]: value for name, value in row.items() if rng.random() < 0.9
        }
        corrupted_key = rng.choice(["ZIPCODE", "SCORE", "DBA", "a:b"])
        document[corrupted_key] = rng.choice(
            [21307.0, 4, True, [1], {}, json.loads(WRAPPED_NAN)]
        )
        bodies.append(json.dumps(document))
    return [{"document_id": i, "body": body} for i, body in enumerate(bodies)]


def _generate_place_rows(rng: random.Random) -> list[dict]:
    coordinate_values = [
        36.5,
        -47,
        0,
        "0.0",
        " 36.25 ",
        "NaN",
        "",
        "junk",
        None,
        True,
        [1],
    ]
    coordinate_keys = "lat LAT Latitude latitude lng LNG Longitude longitude".split()
    choices = dict.fromkeys(coordinate_keys, coordinate_values)
    choices |= dict.fromkeys(
        ["name", "DBA", "dba", "cuisine", "CUISINE DESCRIPTION"], ["", "É", 5]
    )
    choices |= dict.fromkeys(["grade", "GRADE"], ["", "a", "B", " C"])
    choices["BORO"] = ["marrowgate", " Marrowgate", "0"]
    choices["location"] = [
        {"coordinates": point} for point in ([0, 0], [-47.5], ["1", 2], "12")
    ]
    bodies = [None, "null", '{"lat": 1, "lng": 2']
    for _ in range(150):
        keys = rng.sample(sorted(choices), 7)
        bodies.append(json.dumps({key: rng.choice(choices[key]) for key in keys}))
    return [
        {"place_id": i, "camis": i % 5 or None, "body": body}
        for i, body in enumerate(bodies)
    ]


def generate_search_rows(rng: random.Random) -> list[dict]:
    """Generate search requests with varied terms, with and without facet filters."""
    facets = {
        "borough": ["marrowgate", "Tessick", " Marrowgate", ""],
        "cuisine": ["AMERICAN", "café/tea", "Ital", ""],
        "grade": ["a", "B", "z", "N", " ", ""],
        "neighborhood": ["myravfold", "Emptythorpe", "Fold", ""],
        "zipcode": ["21307", "2130", ""],
    }
    return [
        {
            "request_id": i,
            "requested_at": _random_timestamp(rng),
            "search": rng.choice(SEARCH_TERMS),
        }
        | {
            name: rng.choice(values)
            for name, values in facets.items()
            if rng.random() < 0.3
        }
        for i in range(400)
    ]


def _generate_view_rows(rng: random.Random) -> list[dict]:
    raw_ids = [str(SKEWED_CAMIS)] * 5 + [
        None,
        "",
        "0",
        "-1",
        " +007 ",
        "7.0",
        "7\t",
        "75",
        "999",
        "9" * 30,
    ]
    views = [
        {
            "view_id": i,
            "requested_at": _random_timestamp(rng),
            "camis_text": rng.choice(raw_ids),
        }
        for i in range(120)
    ]
    return views + views[:15]


def write_city_dataset(source_dir: Path, seed: int = 1) -> str:
    """Write all input tables to ``source_dir`` and return its path."""
    rng = random.Random(seed)
    inspection_rows = generate_inspection_rows(rng, 330)
    return write_tables(
        source_dir,
        inspections=inspection_rows,
        inspection_feed=generate_feed_rows(rng, inspection_rows),
        export_files=generate_export_rows(rng),
        store_documents=_generate_document_rows(rng),
        place_documents=_generate_place_rows(rng),
        search_requests=generate_search_rows(rng),
        detail_requests=_generate_view_rows(rng),
        neighborhoods=[
            {"nta_code": nta, "nta_name": name} for nta, name in NEIGHBORHOODS.items()
        ],
        centroids=[
            {"boro": "MARROWGATE", "centroid_lat": 36.41, "centroid_lng": -47.63},
            {"boro": "TESSICK", "centroid_lat": 36.52, "centroid_lng": -47.55},
        ],
    )
