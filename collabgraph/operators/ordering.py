"""Skew-tolerant ranking and running totals.

A plain window sends a whole group to one task. Here rows are range-partitioned instead, and the group-wide window
runs only over partial aggregates, at most one row per partition and group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from collabgraph.scratch import broadcast_if_small, materialize_with_metrics


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], n: int, *order_by: Column | str
) -> DataFrame:
    """Return the first `n` rows of each group, with a one-based rank in `place`.

    For `n` up to 1,000, Spark applies the limit within each partition before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", rank).where(col("place") <= n)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row of each group. Each partition shuffles at most one row per group."""
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("_rank", rank).where(col("_rank") == 1).drop("_rank")


def with_row_index(
    df: DataFrame,
    index_column: str,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a consecutive zero-based `index_column` in `order_by` order, restarting for each non-null `group_by` key."""
    # These ids are consecutive within a partition, so one offset per partition and group converts them to indices.
    sorted_df = _range_partition(df, order_by, group_by).withColumn(
        "_row", monotonically_increasing_id()
    )
    sorted_df, metrics = materialize_with_metrics(sorted_df, last_slice=F.max("_slice"))
    partials = sorted_df.groupBy(*group_by, "_slice").agg(
        count("*").alias("_size"), F.max("_row").alias("_last_row")
    )
    last_index = (
        F.sum("_size").over(Window.partitionBy(*group_by).orderBy("_slice")) - 1
    )
    offsets = partials.select(
        *group_by, "_slice", (last_index - col("_last_row")).alias("_shift")
    )
    offsets = broadcast_if_small(
        offsets, metrics.n_rows if group_by else (metrics.last_slice or 0) + 1
    )
    row_index = col("_row") + col("_shift")
    return sorted_df.join(offsets, [*group_by, "_slice"]).select(
        *df.columns, row_index.alias(index_column)
    )


def with_preceding_aggregates(
    df: DataFrame,
    order_by: Sequence[str],
    group_by: Sequence[str],
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, excluding the current row.

    `sums` and `maxima` map output column names to input column names. The first row of a group gets 0 for a sum
    and null for a maximum.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_fns = {name: F.sum for name in sums} | {name: F.max for name in maxima}
    inputs = {**sums, **maxima}
    prior_partitions = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_rows = (
        Window.partitionBy(*group_by, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    sorted_df, metrics = materialize_with_metrics(
        _range_partition(df, order_by, group_by)
    )
    partials = sorted_df.groupBy(*group_by, "_slice").agg(
        *(fn(inputs[name]).alias(name) for name, fn in agg_fns.items())
    )
    prefix_aggs = partials.withColumns(
        {name: fn(name).over(prior_partitions) for name, fn in agg_fns.items()}
    )
    local_aggs = {
        name: fn(inputs[name]).over(prior_rows) for name, fn in agg_fns.items()
    }
    return sorted_df.join(
        broadcast_if_small(prefix_aggs, metrics.n_rows), [*group_by, "_slice"]
    ).select(
        *df.columns,
        *(
            (zeroifnull(name) + zeroifnull(local_aggs[name])).alias(name)
            for name in sums
        ),
        *(greatest(name, local_aggs[name]).alias(name) for name in maxima),
    )


def _range_partition(
    df: DataFrame, order_by: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """Range-partition and sort `df`. Range bounds are sampled, so materialize the result before reusing it."""
    sorted_df = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    return sorted_df.withColumn("_slice", spark_partition_id())
