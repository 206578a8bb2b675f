"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss.

There are two ways to truncate lineage:

* `materialize` writes Parquet. Downstream steps get column pruning, and Spark plans joins using the actual size.
* `checkpoint` is faster, but retains Spark's size estimate, which is inflated by every join. Use it for the state
  of iterative jobs in which every join has a hint.
"""

import gc
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import array, broadcast, count, inline, struct

from collabgraph.sources.files import TemporaryFolder, write_table

# Assumes narrow rows of ids, for which the broadcast hash table takes a few megabytes.
BROADCAST_ROWS = 200_000
# Below this row count, shuffle files are too small to justify a garbage collection.
_ROWS_WORTH_FREEING = 1_000_000

_application_folders: dict[str, TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)
_tables: WeakKeyDictionary[DataFrame, tuple[TemporaryFolder, str]] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Spark normally creates it at start-up. Only a single-machine session without that setting falls back to a
    temporary folder.
    """
    sc = spark.sparkContext
    if (checkpoint_dir := sc.getCheckpointDir()) is not None:
        return checkpoint_dir
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not configured_dir and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="collabgraph-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, valid until the current `scratch_scope` or application ends."""
    return _current_folder(spark).new_path(purpose)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block on exit. Intended for long-running applications."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.discard()


def checkpoint(df: DataFrame) -> DataFrame:
    """Evaluate `df` once and save it as a reliable checkpoint."""
    return checkpoint_with_metrics(df)[0]


def materialize(df: DataFrame, compressed: bool = True) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back. Set `compressed=False` for faster repeated reads."""
    folder = _current_folder(df.sparkSession)
    path = folder.new_path("table")
    table = write_table(df, path, compressed)
    _tables[table] = folder, path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables returned by `materialize`, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if table in _tables:
            folder, path = _tables.pop(table)
            folder.remove(path)


def release_shuffle_files(spark: SparkSession, n_rows: int) -> None:
    """Trigger cleanup of the shuffle files from completed iterations, if each iteration shuffles many rows.

    Spark only deletes them once their plans are garbage collected, which may not happen before the disks fill up.
    """
    if n_rows >= _ROWS_WORTH_FREEING:
        gc.collect()
        spark._jvm.System.gc()


def checkpoint_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Row]:
    """Checkpoint `df` and return it with `n_rows` and the given aggregates, all computed in the same pass."""
    get_shared_folder(df.sparkSession)
    # A checkpoint retains the constraints inferred from upstream filters, and in a loop with unions they double
    # on every iteration. Passing the columns through a generator clears those constraints.
    unconstrained_df = df.select(inline(array(struct("*"))))
    observed_df, observation = _observe(unconstrained_df, metrics)
    return observed_df.checkpoint(), Row(**observation.get)


def materialize_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Row]:
    """Materialize `df` and return it with `n_rows` and the given aggregates, all computed in the same pass."""
    observed_df, observation = _observe(df, metrics)
    return materialize(observed_df), Row(**observation.get)


def broadcast_if_small(df: DataFrame, at_most: int) -> DataFrame:
    """Add a broadcast hint to a narrow `df` if its maximum row count `at_most` is small; otherwise let Spark decide."""
    return broadcast(df) if at_most <= BROADCAST_ROWS else df


def coalesce_if_small(df: DataFrame, at_most: int) -> DataFrame:
    """Coalesce a narrow `df` to one partition if its maximum row count is small, so aggregations avoid a shuffle."""
    return df.coalesce(1) if at_most <= BROADCAST_ROWS else df


def _current_folder(spark: SparkSession) -> TemporaryFolder:
    if scoped_folder := _scope_folder.get():
        return scoped_folder
    parent = get_shared_folder(spark)
    if parent not in _application_folders:
        _application_folders[parent] = TemporaryFolder(spark, parent)
    return _application_folders[parent]


def _observe(
    df: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return (
        df.observe(observation, count("*").alias("n_rows"), *metric_columns),
        observation,
    )
