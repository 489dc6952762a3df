"""Build list page and detail page data for all restaurants in batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, expr, format_string, when

from platewatch.algorithms.joins import lookup_join
from platewatch.functions import labels
from platewatch.functions.labels import PLACEHOLDER, or_empty, or_placeholder
from platewatch.functions.parsing import parse_integer
from platewatch.functions.text import null_if_empty
from platewatch.operators.formatting import sanitize_record
from platewatch.operators.history import join_entries_to_headers, explode_history
from platewatch.operators.rollup import overlay_latest_inspection
from platewatch.sources.scratch import materialize

_PROFILE_COLUMNS = (
    "camis",
    "dba",
    "address",
    "phone_label",
    "cuisine_label",
    "grade_label",
    "badge",
    "grade_date",
    "inspection_date",
    "inspection_type",
    "action",
    "score",
    "critical_flag",
)
_HEADER_COLUMNS = ("dba", "address", "grade_label", "badge")
_ENTRY_LABELS = (
    "date_label",
    "action_label",
    "code_label",
    "description_label",
    "flag_label",
    "score_label",
    "type_label",
    "is_critical",
)


def card_columns() -> list[Column]:
    """Return the columns of a restaurant's list card. Missing text is empty rather than null."""
    return [
        col("camis"),
        expr("coalesce(replace(dba, '**', ''), '') AS name"),
        or_empty("cuisine").alias("cuisine"),
        or_empty("boro").alias("boro"),
        concat_ws(" ", "building", "street").alias("address"),
        col("shown_grade"),
        labels.grade_label("shown_grade").alias("grade_label"),
        labels.grade_badge("shown_grade").alias("badge"),
    ]


def list_cards(restaurants: DataFrame) -> DataFrame:
    """Return one list card per restaurant."""
    return restaurants.select(*card_columns())


def add_detail_header(
    restaurants: DataFrame, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Add the address line and the phone, cuisine and grade labels of the detail page."""
    address_parts = [
        or_empty(part) for part in ("building", "street", "boro", "zipcode")
    ]
    return restaurants.withColumns(
        {
            "address": format_string("%s %s, %s %s", *address_parts),
            "phone_label": or_placeholder("phone", placeholder),
            "cuisine_label": or_placeholder("cuisine", placeholder),
            "grade_label": labels.grade_label("grade"),
            "badge": labels.grade_badge("grade"),
        }
    )


def profiles(
    restaurants: DataFrame, placeholder: str = PLACEHOLDER, *extra: str
) -> DataFrame:
    """Build each detail page header from the restaurant record overlaid with its latest inspection."""
    current = sanitize_record(overlay_latest_inspection(restaurants))
    return add_detail_header(current, placeholder).select(*_PROFILE_COLUMNS, *extra)


def violation_labels(entries: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Add ``code_label`` and ``description_label``, distinguishing no violations from missing data."""
    no_violations = when(col("action").contains("No violations"), labels.NO_VIOLATIONS)
    description = coalesce(
        null_if_empty(labels.null_if_wrapped_nan("violation_description")),
        no_violations,
    )
    return entries.withColumns(
        {
            "code_label": or_placeholder(
                labels.null_if_wrapped_nan("violation_code"), placeholder
            ),
            "description_label": or_placeholder(description, placeholder),
        }
    )


def flag_critical(entries: DataFrame) -> DataFrame:
    """Add ``is_critical`` to flag the entries that the page highlights."""
    return entries.withColumn("is_critical", labels.is_critical())


def fill_placeholders(entries: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Add date, action, flag, score and type labels. A score of 0 is not treated as missing."""
    label_sources = {
        "date_label": "inspection_date",
        "action_label": "action",
        "flag_label": "critical_flag",
        "score_label": "score",
        "type_label": "inspection_type",
    }
    return entries.withColumns(
        {
            label: or_placeholder(expr(f"string({field})"), placeholder)
            for label, field in label_sources.items()
        }
    )


def _build_report_headers(restaurants: DataFrame, placeholder: str) -> DataFrame:
    headers = profiles(restaurants, placeholder, "history_size")
    return materialize(headers.select("camis", "history_size", *_HEADER_COLUMNS))


def _add_entry_labels(entries: DataFrame, placeholder: str) -> DataFrame:
    return (
        entries.transform(fill_placeholders, placeholder)
        .transform(violation_labels, placeholder)
        .transform(flag_critical)
        .select("camis", "position", *_HEADER_COLUMNS, *_ENTRY_LABELS)
    )


def report(
    restaurants: DataFrame, cleaned: DataFrame, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Return each row as a numbered history entry with display labels and its restaurant header."""
    return _add_entry_labels(
        join_entries_to_headers(
            _build_report_headers(restaurants, placeholder), cleaned
        ),
        placeholder,
    )


def report_from_histories(
    restaurants: DataFrame, histories: DataFrame, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Build the same output as `report` from nested histories, which are already numbered."""
    headers = _build_report_headers(restaurants, placeholder)
    sizes = headers.select("camis", "history_size")
    chunks = lookup_join(
        histories, headers, ["camis"], "inner", col("first_position"), sizes
    )
    return _add_entry_labels(explode_history(chunks), placeholder)


def deduplicate_views(requests: DataFrame) -> DataFrame:
    """Deduplicate page views by ``view_id`` and parse the requested ``camis`` (null if not an integer)."""
    views = requests.select(
        "view_id", "requested_at", parse_integer("camis_text").alias("camis")
    )
    return views.dropDuplicates(["view_id"])


def answer_detail_requests(requests: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Join each page view to the requested page header, with ``found = false`` if there is no match."""
    display_columns = (*_HEADER_COLUMNS, "inspection_date", "history_size")
    valid_profiles = profiles(
        restaurants.filter("camis IS NOT NULL"), PLACEHOLDER, "history_size"
    )
    headers = materialize(valid_profiles.select("camis", *display_columns))
    responses = lookup_join(
        deduplicate_views(requests), headers, ["camis"], spread_by=col("view_id")
    )
    return responses.selectExpr(
        "view_id", "camis", "history_size IS NOT NULL AS found", *display_columns
    )
