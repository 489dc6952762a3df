"""Models for the critical violation risk and the score of a restaurant's next inspection."""

import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, exp, greatest, lit, percentile, sqrt

from platewatch.models import linear
from platewatch.operators.visits import visit_window

# Clip scores for training so that a data entry error cannot skew the model.
_MAX_SCORE = 150
_CLIPPED_SCORE_SQL = f"nvl2(score, least(greatest(score, 0), {_MAX_SCORE}), NULL)"

# Means include one extra pseudo-visit. The two ``unknown`` terms let the model learn its value,
# which shrinks estimates for short histories toward the typical restaurant.
FEATURES = {
    "mean_score": "coalesce(score_sum, 0) / (scored + 1)",
    "unknown_score": "1 / (scored + 1)",
    "last_score": "double(coalesce(latest_score, 0))",
    "critical_share": "critical_visits / (seen + 1)",
    "mean_citations": "citation_sum / (seen + 1)",
    "mean_critical": "critical_sum / (seen + 1)",
    "unknown_record": "1 / (seen + 1)",
    "log_gap": "ln(gap_days)",
    "follows_soon": "double(gap_days <= 120)",
}

_RANGE_QUANTILES = {"range_low": 0.1, "range_high": 0.9}


def build_examples(visits: DataFrame, assumed_gap_days: int = 365) -> DataFrame:
    """Build one example per visit: `FEATURES` of the history to date, labeled by the next visit.

    ``inspection_date``, ``had_critical`` and ``score`` come from the next visit, and only the date
    is used in the features. For a restaurant's last visit all three are null, and the gap to the
    next visit defaults to ``assumed_gap_days``.
    """
    window_exprs = {
        "seen": "count(*)",
        "scored": "count(score)",
        "score_sum": f"sum({_CLIPPED_SCORE_SQL})",
        "latest_score": f"last({_CLIPPED_SCORE_SQL}, true)",
        "critical_visits": "count_if(critical_citations > 0)",
        "citation_sum": "sum(least(citations, 20))",
        "critical_sum": "sum(least(critical_citations, 10))",
        "next_date": "lead(inspection_date)",
        "had_critical": "lead(critical_citations > 0)",
        "next_score": "lead(score)",
    }
    window = visit_window()
    return (
        visits.withColumns(
            {name: F.expr(expr).over(window) for name, expr in window_exprs.items()}
        )
        .withColumn("gap_days", datediff("next_date", "inspection_date"))
        .fillna({"gap_days": assumed_gap_days})
        .selectExpr(
            "camis",
            "inspection_date AS last_visit",
            "next_date AS inspection_date",
            "had_critical",
            "next_score AS score",
            *[f"{expr} AS {name}" for name, expr in FEATURES.items()],
        )
    )


def split(examples: DataFrame, cutoff: datetime.date) -> tuple[DataFrame, DataFrame]:
    """Split examples into a training set before ``cutoff`` and a test set on or after it."""
    before_cutoff = col("inspection_date") < cutoff
    return examples.filter(before_cutoff), examples.filter(~before_cutoff)


def fit_risk(training: DataFrame) -> DataFrame:
    """Fit a logistic regression for ``had_critical`` and return its weights table."""
    weights = linear.fit(training, list(FEATURES), "had_critical", "binomial")
    return linear.weights_to_df(training.sparkSession, weights)


def predict_risk(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``probability`` of a critical citation."""
    inverse_odds = exp(
        -linear.linear_predictor(linear.weights_from_df(model), list(FEATURES))
    )
    return examples.withColumn("probability", 1 / (1 + inverse_odds))


def risk_quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC and the predicted and observed critical violation rates."""
    outcomes = predictions.selectExpr("probability", "double(had_critical) AS label")
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        outcomes
    )
    return outcomes.selectExpr(
        "count(*) AS visits",
        "avg(probability) AS mean_probability",
        "avg(label) AS critical_share",
    ).withColumn("area_under_roc", lit(auc))


def _with_forecast(examples: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Add ``forecast`` and its error scale, ``spread``. Higher scores vary more between visits."""
    forecast = greatest(linear.linear_predictor(weights, list(FEATURES)), lit(0.0))
    return examples.withColumns({"forecast": forecast, "spread": sqrt(forecast + 1)})


def fit_score(training: DataFrame) -> DataFrame:
    """Fit a linear model of ``score`` and return its weights and 80% prediction interval bounds."""
    labeled = training.filter("score IS NOT NULL")
    weights = linear.fit(labeled, list(FEATURES), _CLIPPED_SCORE_SQL, "gaussian")
    # Round the scaled residuals to two decimals so that exact quantiles are cheap to compute.
    residual = F.expr(f"round(({_CLIPPED_SCORE_SQL} - forecast) / spread, 2)")
    quantiles = percentile(residual, list(_RANGE_QUANTILES.values()))
    low, high = _with_forecast(labeled, weights).select(quantiles).first()[0] or (
        0.0,
        0.0,
    )
    bounds = dict(zip(_RANGE_QUANTILES, (min(low, 0.0), max(high, 0.0))))
    return linear.weights_to_df(training.sparkSession, weights | bounds)


def forecast_score(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add the score ``forecast`` and its prediction interval, from ``low`` to ``high``."""
    weights = linear.weights_from_df(model)
    low, high = (
        col("forecast") + col("spread") * weights[name] for name in _RANGE_QUANTILES
    )
    bounds = {"low": greatest(low, lit(0.0)), "high": high}
    return _with_forecast(examples, weights).withColumns(bounds)


def evaluate_score_forecast(
    forecasts: DataFrame, earlier_visits: DataFrame
) -> DataFrame:
    """Return one row with the model RMSE, historical-mean baseline RMSE and interval coverage."""
    baseline = earlier_visits.selectExpr("avg(score)").scalar()
    return forecasts.withColumn("constant", baseline).selectExpr(
        "count(*) AS visits",
        "sqrt(avg(pow(score - forecast, 2))) AS rmse",
        "sqrt(avg(pow(score - constant, 2))) AS constant_rmse",
        "avg(int(score BETWEEN low AND high)) AS share_in_range",
    )
