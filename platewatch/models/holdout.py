"""Holdout splits for evaluating models that impute a restaurant attribute."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Every restaurant whose id is divisible by this is held out.
_HOLDOUT_MODULUS = 5


def with_holdout_split(restaurants: DataFrame, is_labeled: str) -> DataFrame:
    """Add ``role``: ``training`` or ``held_out`` where ``is_labeled`` is true, else ``missing``."""
    role_sql = f"""CASE WHEN ({is_labeled}) IS NOT TRUE THEN 'missing'
                    WHEN camis % {_HOLDOUT_MODULUS} = 0 THEN 'held_out' ELSE 'training' END"""
    return restaurants.filter("camis IS NOT NULL").withColumn("role", expr(role_sql))


def split(restaurants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split restaurants into a training set and a prediction set."""
    return restaurants.filter("role = 'training'"), restaurants.filter(
        "role <> 'training'"
    )


def accuracy(predictions: DataFrame, attribute: str) -> DataFrame:
    """Return one row with the size of the holdout set and the prediction accuracy on it."""
    return predictions.filter("role = 'held_out'").selectExpr(
        "count(*) AS held_out",
        f"avg(int({attribute} <=> predicted_{attribute})) AS accuracy",
    )
