"""Recommended Spark session settings for the library's jobs. Results do not depend on these settings."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split partitions skewed by high-degree authors, even if the next stage then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs write one checkpoint per iteration; let Spark clean up those that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterations repeat the same stages, so a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Late rows are never dropped, so streaming state grows without bound. RocksDB stores it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def session_builder(app_name: str = "collabgraph") -> SparkSession.Builder:
    """A builder with the recommended settings. Master, sizing and `spark.checkpoint.dir` are the cluster's."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
