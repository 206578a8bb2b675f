"""Test group totals on skewed data with many small groups and one hot key."""

from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from collabgraph.operators.frames import with_group_totals
from tests.costs import run_with_stage_metric
from tests.helpers import assert_same_rows


def test_shuffles_once_and_splits_hot_key_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    df = spark.range(120_000).selectExpr("id", "least(id div 2, 10000) AS team")
    totals = with_group_totals(df, "team", low=(F.min, "id"), size=(F.sum, lit(1)))
    actual, n_shuffled = run_with_stage_metric(
        spark, lambda: totals.withColumn("task", spark_partition_id())
    )
    expected = [
        (row_id, row_id // 2 * 2, 2) if row_id < 20_000 else (row_id, 20_000, 100_000)
        for row_id in range(120_000)
    ]
    assert_same_rows(actual.select(["id", "low", "size"]), expected)
    assert (
        n_shuffled < 125_000
        and max(Counter(actual["task"].to_pylist()).values()) < 50_000
    )
