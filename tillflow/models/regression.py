"""Fit small generalised linear models (GLMs) and convert them to column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.scratch import materialize

_MAX_LOG = 30.0


def fit_probability(
    train_df: DataFrame, features: Sequence[Column], label: Column, prior: float = 0.5
) -> Column:
    """Fit a logistic regression and return an expression for the probability that the boolean `label` is true."""
    return _fit_glm(train_df, features, label, "binomial", prior)


def fit_count(
    train_df: DataFrame, features: Sequence[Column], label: Column, prior: float = 1.0
) -> Column:
    """Fit a Poisson regression and return an expression for the expected value of the non-negative `label`."""
    return _fit_glm(train_df, features, label, "poisson", prior)


def _fit_glm(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    family: str,
    prior: float,
) -> Column:
    """Fit a GLM by iteratively reweighted least squares, which needs far fewer passes than gradient descent.

    The same model is used at any sample size, with stronger regularisation for fewer rows. If the label
    is constant, there is nothing to fit, so predict its mean smoothed with one pseudo-observation of `prior`.
    """
    numeric_df = train_df.select(
        F.array(*features).cast("array<double>"), label.cast("double")
    )
    examples = materialize(numeric_df.toDF("features", "label"))
    row_count, label_mean, label_range = examples.selectExpr(
        "count(*)", "avg(label)", "max(label) - min(label)"
    ).first()
    if not label_range:
        return F.lit((row_count * (label_mean or 0.0) + prior) / (row_count + 1))

    model = GeneralizedLinearRegression(
        family=family, regParam=1e-3 + 0.2 / row_count, maxIter=15, tol=1e-3
    ).fit(examples.withColumn("features", array_to_vector("features")))
    # Round the coefficients for reproducible scores; their last digits depend on task completion order.
    terms = (
        round(float(weight), 6) * feature.cast("double")
        for weight, feature in zip(model.coefficients, features)
    )
    exp_predictor = F.exp(
        F.least(sum(terms, F.lit(round(model.intercept, 6))), F.lit(_MAX_LOG))
    )
    return (
        exp_predictor / (1 + exp_predictor) if family == "binomial" else exp_predictor
    )


def safe_log1p(value: Column | str) -> Column:
    """Return log(1 + value), treating negative and null values as zero."""
    return F.log1p(F.greatest(value, F.lit(0)))
