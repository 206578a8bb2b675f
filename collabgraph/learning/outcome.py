"""Prediction results and evaluation metrics."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count


class PredictionResult(NamedTuple):
    """A model's `predictions` and a one-row `report` of its performance on held-out data."""

    predictions: DataFrame
    report: DataFrame


def compute_success_rate(df: DataFrame, success: Column, metric_name: str) -> DataFrame:
    """Return the count of non-null `success` values as `n_scored`, and the fraction that are true as `metric_name`."""
    return df.agg(
        count(success).alias("n_scored"), avg(success.cast("double")).alias(metric_name)
    )
