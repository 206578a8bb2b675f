"""Logistic regression on named feature columns. A fitted model is applied as a plain column expression."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, zeroifnull

from collabgraph.scratch import materialize_with_metrics

_MAX_ITERATIONS = 1_000


@dataclass(frozen=True)
class LogisticModel:
    intercept: float
    weights: dict[str, float]

    def contribution(self, features: Iterable[str]) -> Column:
        """Return the contribution of the given features to the log odds."""
        return sum(
            (col(name).cast("double") * self.weights[name] for name in features),
            lit(0.0),
        )

    def probability(self, contribution: Column | None = None) -> Column:
        """Return the probability given the `contribution` of all features, computed from their columns by default."""
        total = (
            self.contribution(self.weights) if contribution is None else contribution
        )
        return 1 / (1 + exp(-(total + self.intercept)))


def fit_logistic(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    rising: Sequence[str] = (),
    weight: Column | None = None,
) -> LogisticModel:
    """Fit a model of the boolean `label` to convergence. Features in `rising` are constrained to non-negative weights.

    Duplicate examples are aggregated into weighted rows first, so each optimizer pass reads them only once. If either
    class has no examples, return an intercept-only model that predicts the smoothed base rate.
    """
    aggregated = examples.groupBy(*features, label).agg(
        F.sum(lit(1) if weight is None else weight).alias("weight")
    )
    training = aggregated.select(
        array(*features).cast("array<double>"), col(label).cast("double"), "weight"
    )
    training, metrics = materialize_with_metrics(
        training.toDF("values", "label", "weight"),
        n_true=zeroifnull(F.sum(col("weight") * col("label"))),
        n_false=zeroifnull(F.sum(col("weight") * (1 - col("label")))),
    )
    if not (metrics.n_true and metrics.n_false):
        return LogisticModel(
            math.log((metrics.n_true + 1) / (metrics.n_false + 1)),
            dict.fromkeys(features, 0.0),
        )
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-4, maxIter=_MAX_ITERATIONS, tol=1e-6
    )
    if rising:
        lower_bounds = [0.0 if name in rising else -math.inf for name in features]
        estimator.setLowerBoundsOnCoefficients(
            Matrices.dense(1, len(features), lower_bounds)
        )
    model = estimator.fit(training.withColumn("features", array_to_vector("values")))
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"The model of {label} did not converge in {_MAX_ITERATIONS} iterations."
        )
    # Round for reproducibility: the last digits depend on the order in which tasks finish.
    intercept, *weights = (
        float(f"{value:.6f}") for value in (model.intercept, *model.coefficients)
    )
    return LogisticModel(intercept, dict(zip(features, weights)))
