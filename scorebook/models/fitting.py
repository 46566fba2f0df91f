"""Fit linear models with MLlib and return their predictions as native column expressions."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Minimal L2 regularisation to keep constant or collinear features from breaking the fit.
_RIDGE = 1e-4


def fit_linear_regression(
    train_df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Return a least-squares prediction of `label`, fitted in one pass, or zero for empty input."""
    min_label, max_label = train_df.agg(F.min(label), F.max(label)).first()
    if min_label == max_label:
        return F.lit(min_label or 0.0)
    return _fit_glm(train_df, features, label, "gaussian", intercept=True)


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str], label: str, intercept: bool = True
) -> Column:
    """Return a logistic prediction of a `label` in [0, 1], or 0.5 if the label is constant."""
    min_label, max_label = train_df.agg(F.min(label), F.max(label)).first()
    if min_label == max_label:
        return F.lit(0.5)
    return 1 / (1 + F.exp(-_fit_glm(train_df, features, label, "binomial", intercept)))


def _fit_glm(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    family: str,
    intercept: bool,
) -> Column:
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(train_df)
    model = GeneralizedLinearRegression(
        family=family, labelCol=label, fitIntercept=intercept, regParam=_RIDGE, tol=1e-3
    ).fit(assembled_df)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
