"""Helpers for using MLlib models with DataFrame columns."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit

FIRST_HOLDOUT_SEASON = 2023


def as_vector(features: Sequence[str]) -> Column:
    return array_to_vector(array(*features))


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[str]
) -> Column:
    """Return the linear predictor as a column expression, so scoring needs no vectors or model."""
    terms = zip(model.coefficients, features, strict=True)
    return sum(
        (float(weight) * col(name) for weight, name in terms), lit(model.intercept)
    )
