"""Display labels for grades, violations and missing values."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, expr, lit, try_element_at, upper

from platewatch.functions.text import null_if_empty

# Placeholders displayed for missing values.
PLACEHOLDER = "This Data is Not Available yet"
NO_VIOLATIONS = "No Violations Recorded"
NO_GRADE = "N/A"

# Badge image and marker color by letter grade. Other grades fall back to the pending values.
BADGES = {"A": "A.jpeg", "B": "B.jpeg", "C": "C.jpeg"}
PENDING_BADGE = "pending.jpeg"
COLORS = {"A": "#003399", "B": "#4B8B3B", "C": "#B65C2B"}
PENDING_COLOR = "#A0A0A0"


def or_empty(text: Column | str) -> Column:
    """Return ``text``, or an empty string if it is null."""
    return coalesce(text, lit(""))


def or_placeholder(text: Column | str, placeholder: str = PLACEHOLDER) -> Column:
    """Return ``text``, or ``placeholder`` if it is null or empty."""
    return coalesce(null_if_empty(text), lit(placeholder))


def _lookup_by_grade(
    grade: Column | str, mapping: dict[str, str], default: str
) -> Column:
    lookup_map = create_map(*[lit(text) for pair in mapping.items() for text in pair])
    return coalesce(try_element_at(lookup_map, upper(grade)), lit(default))


def grade_label(grade: Column | str) -> Column:
    """Return the display label for a restaurant's grade."""
    return or_placeholder(grade, NO_GRADE)


def grade_badge(grade: Column | str) -> Column:
    """Return the badge image filename for a grade."""
    return _lookup_by_grade(grade, BADGES, PENDING_BADGE)


def grade_color(grade: Column | str) -> Column:
    """Return the map marker color for a grade."""
    return _lookup_by_grade(grade, COLORS, PENDING_COLOR)


def null_if_wrapped_nan(column: str) -> Column:
    """Return a violation code or description, or null if it contains the source's NaN marker."""
    return expr(f"IF(contains(`{column}`, 'NaN'), NULL, `{column}`)")


def is_critical() -> Column:
    """Check whether ``critical_flag`` marks a critical violation. Never returns null."""
    return expr("critical_flag <=> 'Critical'")
