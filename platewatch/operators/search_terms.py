"""Search term popularity, by week and across the full log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, window

from platewatch.algorithms.ordered import top_per_group
from platewatch.functions.text import normalize_search_term

# Number of terms the sketch tracks per term that could reach the reporting threshold. This keeps
# the estimation error well below a quarter of that threshold.
_SKETCH_SIZE_FACTOR = 24


def _extract_search_terms(requests: DataFrame) -> DataFrame:
    return requests.select(
        "requested_at", normalize_search_term("search").alias("term")
    ).filter("term <> ''")


def count_weekly_terms(requests: DataFrame) -> DataFrame:
    """Count requests per term in seven-day sliding windows starting at each midnight.

    Supports streaming DataFrames. No watermark is set, because late requests must always be counted.
    """
    return (
        _extract_search_terms(requests)
        .groupBy(window("requested_at", "7 days", "1 day"), "term")
        .agg(expr("count(*) AS requests"))
        .selectExpr("date(window.start) AS week_start", "term", "requests")
    )


def rank_trending_terms(counts: DataFrame, limit: int = 10) -> DataFrame:
    """Return each week's most requested terms from the output of `count_weekly_terms`."""
    top_terms = top_per_group(counts, ["week_start"], [desc("requests"), "term"], limit)
    return top_terms.select("week_start", "position", "term", "requests")


def estimate_frequent_terms(requests: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return all terms with at least ``min_share`` of requests, and none with less than half that.

    Uses a fixed-size frequent-items sketch in a single pass, so the long tail is never shuffled.
    The ``requests`` counts are estimates; ``total`` is exact.
    """
    threshold = 0.75 * min_share
    top_k = int(1 / threshold) + 1
    max_items_tracked = int(_SKETCH_SIZE_FACTOR / min_share)
    return (
        _extract_search_terms(requests)
        .selectExpr(
            f"approx_top_k(term, {top_k}, {max_items_tracked}) AS top",
            "count(*) AS total",
        )
        .selectExpr("inline(top) AS (term, requests)", "total")
        .filter(f"requests >= {threshold}D * total")
    )
