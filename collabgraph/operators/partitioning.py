"""Repartitioning helpers for stages that are expensive relative to their input size."""

import math

from pyspark.sql import DataFrame

from collabgraph.sources.files import count_input_files

# Bounds on the number of rows per task when sorting or grouping narrow rows.
MIN_TASK_ROWS = 10_000
MAX_TASK_ROWS = 500_000


def repartition_fixed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` to the configured shuffle partition count, by `keys` or round-robin if none are given.

    The explicit count stops AQE from coalescing small partitions that are about to grow.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_by_row_count(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition `df` by `keys`, deriving the partition count from `n_rows` rather than the session setting."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(
            1, min(n_cores, n_rows // MIN_TASK_ROWS), math.ceil(n_rows / MAX_TASK_ROWS)
        ),
        *keys,
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a batch DataFrame that has fewer input files than cores. Return any other unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores)
        if not df.isStreaming and 0 < count_input_files(df) < n_cores
        else df
    )
