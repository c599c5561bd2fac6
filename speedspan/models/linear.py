"""Linear predictors: fitted by MLlib, stored as a small JSON file, scored as a column expression.

A model stores only feature names and weights. The feature expressions are defined in code, and
scoring needs neither feature vectors nor a UDF.
"""

import json
from collections.abc import Mapping
from contextlib import nullcontext
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import AFTSurvivalRegression, GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speedspan.sinks.filesystem import FileSystem
from speedspan.workspace import persisted

Features = Mapping[str, Column]

MIN_EVENTS_PER_FEATURE = 2


@dataclass(frozen=True)
class LinearModel:
    """``intercept`` plus weighted features; ``scale`` is the error scale parameter, for models that need one."""

    intercept: float
    weights: dict[str, float]
    scale: float = 1.0

    def predictor(self, features: Features) -> Column:
        return sum(
            (features[name] * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )

    def rounded(self, decimals: int = 7) -> "LinearModel":
        """Return a copy with rounded parameters, since the last digits depend on task completion order."""
        weights = {
            name: round(weight, decimals) for name, weight in self.weights.items()
        }
        return LinearModel(
            round(self.intercept, decimals), weights, round(self.scale, decimals)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to the folder as a new version."""
        fs = FileSystem(spark, folder)
        version = max(fs.numbered(folder, suffix=".json"), default=0) + 1
        fs.write_text(f"{folder}/{version}.json", json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LinearModel":
        """Load the latest version from the folder."""
        fs = FileSystem(spark, folder)
        versions = fs.numbered(folder, suffix=".json")
        if not versions:
            raise FileNotFoundError(f"no model in {folder}")
        return cls(**json.loads(fs.read_text(f"{folder}/{versions[-1]}.json")))


def fit_linear(
    examples: DataFrame,
    features: Features,
    label: Column,
    untrained: LinearModel,
    family: str = "gaussian",
    penalty: float = 0.0,
) -> LinearModel:
    """Fit a generalised linear model, or return ``untrained`` if there are no examples.

    Least squares takes one pass over the examples. The other families take several, so their input is cached.
    """
    if examples.isEmpty():
        return untrained
    training = examples.select(
        _assemble_features(features), label.cast("double").alias("label")
    )
    with nullcontext() if family == "gaussian" else persisted(training):
        fitted = GeneralizedLinearRegression(
            family=family, regParam=penalty, tol=1e-4
        ).fit(training)
    return LinearModel(
        fitted.intercept, dict(zip(features, fitted.coefficients.toArray().tolist()))
    )


def fit_survival(
    examples: DataFrame,
    features: Features,
    duration: Column,
    ended: Column,
    untrained: LinearModel,
) -> LinearModel:
    """Fit a Weibull survival model on positive durations, treating those that have not ``ended`` as right-censored.

    The predictor is the logarithm of the time scale. The fit is unregularised and unstable on small
    samples, so ``untrained`` is returned if there are too few uncensored examples.
    """
    outcome_columns = duration.cast("double").alias("label"), ended.cast(
        "double"
    ).alias("censor")
    training = examples.select(_assemble_features(features), *outcome_columns)
    if training.filter(F.col("censor") == 1).count() < MIN_EVENTS_PER_FEATURE * len(
        features
    ):
        return untrained
    # Each of the many iterations runs one task per partition, so merge small partitions first.
    fitted = AFTSurvivalRegression(tol=1e-5).fit(training.hint("rebalance"))
    return LinearModel(
        fitted.intercept,
        dict(zip(features, fitted.coefficients.toArray().tolist())),
        fitted.scale,
    )


def hinge(value: Column, knot: float = 0.0) -> Column:
    """Return ``max(value - knot, 0)`` for use as a piecewise-linear feature. Null values give 0."""
    return F.greatest(value - knot, F.lit(0.0))


def _assemble_features(features: Features) -> Column:
    return array_to_vector(
        F.array(*(value.cast("double") for value in features.values()))
    ).alias("features")
