"""Fit MLlib linear models on named columns and score them as native column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.scratch import cached

# Task completion order adds floating-point noise to the weights. Rounding makes them reproducible.
_WEIGHT_DECIMALS = 4


@dataclass(frozen=True)
class LinearModel:
    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    def score(self) -> Column:
        return sum(
            (weight * F.col(name) for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-self.score()))


def fit(
    estimator: LinearRegression | LogisticRegression,
    df: DataFrame,
    features: Sequence[str],
) -> LinearModel:
    """Fit a model that predicts the ``label`` column from ``features``, which must not contain nulls.

    With fewer than two distinct labels, skips training and returns a model that always scores zero.
    """
    with cached(df.select("label", *features)) as training:
        min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return LinearModel()
        model = estimator.fit(
            VectorAssembler(inputCols=list(features), outputCol="features").transform(
                training
            )
        )
    weights = {
        name: round(float(weight), _WEIGHT_DECIMALS)
        for name, weight in zip(features, model.coefficients)
    }
    return LinearModel(round(model.intercept, _WEIGHT_DECIMALS), weights)
