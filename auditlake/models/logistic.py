"""Logistic regression on a small number of numeric feature columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model, small enough to be applied as a plain column expression."""

    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def smoothed_rate(positive_count: int, total_count: int) -> float:
    """Return the Laplace-smoothed rate, which is never exactly 0 or 1 and is 0.5 for an empty sample."""
    return (positive_count + 1) / (total_count + 2)


def log_odds(rate: float) -> float:
    return math.log(rate / (1 - rate))


def fit_logistic(df: DataFrame, features: Sequence[str], label: str) -> LogisticModel:
    """Fit with a light ridge penalty. If either class is absent, the model predicts the smoothed base rate."""
    total_count, positive_count = df.agg(F.count("*"), F.count_if(label)).head()
    if positive_count in (0, total_count):
        return LogisticModel(
            log_odds(smoothed_rate(positive_count, total_count)),
            dict.fromkeys(features, 0.0),
        )
    train_df = df.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col(label).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1 / total_count, tol=1e-4).fit(train_df)
    return LogisticModel(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )
