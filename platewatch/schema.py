"""Column names, schemas and sort orders for the inspection data."""

# Maps internal column names to the header names used in CSV exports and JSON documents.
HEADERS = {
    "camis": "CAMIS",
    "dba": "DBA",
    "boro": "BORO",
    "building": "BUILDING",
    "street": "STREET",
    "zipcode": "ZIPCODE",
    "phone": "PHONE",
    "cuisine": "CUISINE DESCRIPTION",
    "inspection_date": "INSPECTION DATE",
    "action": "ACTION",
    "violation_code": "VIOLATION CODE",
    "violation_description": "VIOLATION DESCRIPTION",
    "critical_flag": "CRITICAL FLAG",
    "score": "SCORE",
    "grade": "GRADE",
    "grade_date": "GRADE DATE",
    "inspection_type": "INSPECTION TYPE",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "nta": "NTA",
}
COLUMNS = tuple(HEADERS)

# Restaurant-level columns, as opposed to inspection-level columns.
ATTRIBUTES = (
    "dba",
    "boro",
    "building",
    "street",
    "zipcode",
    "phone",
    "cuisine",
    "nta",
    "latitude",
    "longitude",
)

# Fields of one entry in a restaurant's inspection history.
ENTRY_FIELDS = (
    "inspection_date",
    "grade_date",
    "grade",
    "score",
    "violation_code",
    "violation_description",
    "action",
    "critical_flag",
    "inspection_type",
)

# Sort columns for recency, each descending with nulls last. The two dates come first and the rest
# are tiebreakers, so the latest row is deterministic regardless of read order.
RECENCY_COLUMNS = ENTRY_FIELDS + ATTRIBUTES

# Upsert key: a feed row that matches a stored row on these columns is an update, not an insert.
ROW_KEY = ("camis", "inspection_date", "inspection_type", "violation_code")

RESTAURANT_COLUMNS = ("camis", *ATTRIBUTES, "grade", "grade_date", "history_size")

CATEGORY_COLUMNS = ("boro", "cuisine", "grade")
DATE_COLUMNS = ("inspection_date", "grade_date")

# Columns matched by text search, from lowest to highest cardinality.
SEARCHED_COLUMNS = ("boro", "cuisine", "street", "dba")

DAY_FIRST_FORMAT = "dd-MM-yyyy"
ISO_DATE_FORMAT = "yyyy-MM-dd"

LETTER_GRADES = ("A", "B", "C")
POOR_GRADES = ("B", "C")
PENDING_GRADE = "Z"

# Sentinel inspection date for a restaurant that has a permit but has not been inspected yet.
NOT_YET_INSPECTED = "1900-01-01"

# Placeholder strings that spreadsheet and dataframe tools write for missing values.
MISSING_MARKERS = (
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_CLEANED_TYPES = {
    "camis": "bigint",
    "inspection_date": "date",
    "score": "int",
    "grade_date": "date",
    "latitude": "double",
    "longitude": "double",
}
CLEANED_ROW_SCHEMA = ", ".join(
    f"{name} {_CLEANED_TYPES.get(name, 'string')}" for name in COLUMNS
)
RAW_ROW_SCHEMA = ", ".join(
    f"{name} {'bigint' if name == 'camis' else 'string'}" for name in COLUMNS
)

# Input table schemas. Timestamps are stored without a time zone and interpreted as UTC.
INPUT_SCHEMAS = {
    "inspections": RAW_ROW_SCHEMA,
    "new_permit_inspections": RAW_ROW_SCHEMA,
    "inspection_feed": f"update_id bigint, sent_at timestamp_ntz, {RAW_ROW_SCHEMA}",
    "export_files": "file_id bigint, export_date date, content binary",
    "store_documents": "document_id bigint, body string",
    "search_requests": (
        "request_id bigint, requested_at timestamp_ntz, borough string, cuisine string, "
        "grade string, neighborhood string, zipcode string, search string"
    ),
    "detail_requests": "view_id bigint, requested_at timestamp_ntz, camis_text string",
    "place_documents": "place_id bigint, camis bigint, body string",
    "neighborhoods": "nta_code string, nta_name string",
    "centroids": "boro string, centroid_lat double, centroid_lng double",
}
