"""Generalised linear models, fitted with MLlib and scored as plain column expressions."""

import logging
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.session import cached
from epipanel.sources.store import Draft, Version

log = logging.getLogger(__name__)

# A small ridge penalty keeps the fit well-posed on small or collinear data.
PENALTY = 1e-4

# Distributed floating-point sums vary slightly between runs. Rounding makes the model reproducible.
COEFFICIENT_DIGITS = 7


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per feature column. The default model scores every row 0."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def score(self) -> Column:
        """Return the linear predictor: the prediction for a Gaussian model, or the log-odds for a binomial one."""
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )


def fit_linear(
    examples: DataFrame,
    features: Sequence[str],
    label: Column,
    family: str = "gaussian",
) -> LinearModel:
    """Fit a model in one pass, or several for ``binomial``. Return the default model if the input is empty."""
    if examples.isEmpty():
        return LinearModel()
    train_df = examples.select(
        array_to_vector(F.array(*features)).alias("features"),
        label.cast("double").alias("label"),
    )
    with nullcontext() if family == "gaussian" else cached(train_df):
        model = GeneralizedLinearRegression(family=family, regParam=PENALTY).fit(
            train_df
        )
    weights = (
        round(float(weight), COEFFICIENT_DIGITS) for weight in model.coefficients
    )
    return LinearModel(
        round(model.intercept, COEFFICIENT_DIGITS),
        dict(zip(features, weights, strict=True)),
    )


def mean_absolute_log_error(predicted: Column, actual: Column) -> Column:
    """Aggregate the mean absolute error of ln(1 + count), which weights small and large counts equally."""
    return F.avg(F.abs(F.log1p(predicted) - F.log1p(actual)))


def commit_with_metrics(
    draft: Draft, metrics: Mapping[str, Any], model: LinearModel
) -> Version:
    """Log the held-out metrics and commit the draft, recording the metrics and model in the version's notes."""
    log.info("Held-out quality: %s", metrics)
    return draft.commit(
        held_out=dict(metrics), model={"intercept": model.intercept, **model.weights}
    )
