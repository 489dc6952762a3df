"""Linear models stored as small, human-readable weight tables that can be applied in SQL."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, map_from_arrays

INTERCEPT = "intercept"

# Floating-point sums over partitions vary slightly between runs; rounding makes fits reproducible.
_DIGITS = 7


def fit(
    examples: DataFrame, features: Sequence[str], label: str, family: str
) -> dict[str, float]:
    """Fit a lightly regularized ``gaussian`` or ``binomial`` GLM and return its weights."""
    observed = examples.selectExpr(
        f"array({', '.join(features)}) AS features",
        f"double({label}) AS label",
        "1D AS weight",
    )
    # Four balanced, low-weight examples keep the fit well defined on small or single-class data.
    pseudo_examples = examples.sparkSession.range(4, numPartitions=1).selectExpr(
        f"array_repeat(double(id DIV 2), {len(features)})", "double(id % 2)", "0.01D"
    )
    training = observed.union(pseudo_examples).withColumn(
        "features", array_to_vector("features")
    )
    model = GeneralizedLinearRegression(
        family=family, regParam=1e-4, weightCol="weight"
    ).fit(training)
    weights = dict(zip(features, model.coefficients)) | {INTERCEPT: model.intercept}
    return {name: round(float(weight), _DIGITS) for name, weight in weights.items()}


def weights_to_df(spark: SparkSession, weights: dict[str, float]) -> DataFrame:
    """Convert weights to a DataFrame of ``term`` and ``weight`` for saving."""
    entries = map_from_arrays(lit(list(weights)), lit(list(weights.values())))
    return spark.range(1, numPartitions=1).select(
        explode(entries).alias("term", "weight")
    )


def weights_from_df(df: DataFrame) -> dict[str, float]:
    """Collect the weights from a DataFrame created by `weights_to_df`."""
    return dict(df.select("term", "weight").collect())


def linear_predictor(weights: dict[str, float], features: Sequence[str]) -> Column:
    """Return the intercept plus the weighted sum of the ``features`` columns."""
    return sum(
        (col(name) * weights[name] for name in features), lit(weights[INTERCEPT])
    )
