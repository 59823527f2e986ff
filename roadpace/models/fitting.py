"""Shared model helpers: a train/test split by date and linear models scored as expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, when, zeroifnull

from roadpace.sources.tables import cached

# Minimal ridge penalty to keep coefficients finite on constant or separable data.
_REG_PARAM = 1e-4
_IRLS_ITERATIONS = 3


def hold_out_last_days(
    df: DataFrame, day_index: Column, test_days: int
) -> tuple[DataFrame, DataFrame]:
    """Split into training and test sets, holding out the last ``test_days`` days for testing."""
    last_day = df.agg(zeroifnull(F.max(day_index))).first()[0]
    is_test = day_index > last_day - test_days
    return df.filter(~is_test), df.filter(is_test)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip ``value`` to ``[lower, upper]``, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def fit_logistic_regression(
    training: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | int = 1,
) -> Column:
    """Fit a logistic regression and return the predicted probability as a column.

    If either class is missing from the training data, return a Laplace-smoothed constant.
    """
    with cached(
        _assemble_training_data(training, features, label, weight)
    ) as assembled:
        weighted_label_sum = F.sum(col("label") * col("weight"))
        positives, total = assembled.agg(
            zeroifnull(weighted_label_sum), zeroifnull(F.sum("weight"))
        ).first()
        if positives in (0, total):
            return lit((positives + 1) / (total + 2))
        model = LogisticRegression(
            weightCol="weight", regParam=_REG_PARAM, tol=1e-4
        ).fit(assembled)
    return 1 / (
        1 + exp(-_linear_predictor(model.intercept, model.coefficients, features))
    )


def fit_linear_regression(
    training: DataFrame,
    features: Sequence[Column],
    target: Column,
    weight: Column | int = 1,
) -> Column:
    """Fit least squares in one pass and return the prediction as a column, or 0 for empty input."""
    assembled = _assemble_training_data(training, features, target, weight)
    if assembled.isEmpty():
        return lit(0.0)
    model = LinearRegression(
        solver="normal", weightCol="weight", regParam=_REG_PARAM
    ).fit(assembled)
    return _linear_predictor(model.intercept, model.coefficients, features)


def cauchy_weight(residual: Column, scale: Column | float) -> Column:
    """Return the Cauchy loss weight: near 1 for small residuals, decaying beyond ``scale``."""
    return 1 / (1 + (residual / scale) ** 2)


def fit_robust_regression(
    training: DataFrame,
    features: Sequence[Column],
    target: Column,
    estimate: Column,
    scale: float,
) -> Column:
    """Minimise Cauchy loss by iteratively reweighted least squares, starting from ``estimate``."""
    for _ in range(_IRLS_ITERATIONS):
        estimate = fit_linear_regression(
            training, features, target, cauchy_weight(target - estimate, scale)
        )
    return estimate


def _assemble_training_data(
    df: DataFrame, features: Sequence[Column], label: Column, weight: Column | int
) -> DataFrame:
    vector = array_to_vector(array(*(feature.cast("double") for feature in features)))
    return df.select(
        vector.alias("features"),
        label.cast("double").alias("label"),
        lit(weight).cast("double").alias("weight"),
    )


def _linear_predictor(
    intercept: float, coefficients: Sequence[float], features: Sequence[Column]
) -> Column:
    terms = (
        feature.cast("double") * float(coef)
        for feature, coef in zip(features, coefficients)
    )
    return sum(terms, start=lit(intercept))
