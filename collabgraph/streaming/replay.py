"""Read Parquet directories as streams and backfill streaming jobs from stored tables."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from collabgraph.scratch import new_scratch_path
from collabgraph.streaming.job import StreamJob


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files arriving in `input_dir`."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch or 2**31 - 1)
        .parquet(input_dir)
    )


def replay(df: DataFrame, n_batches: int = 3) -> DataFrame:
    """Replay the rows of `df` unchanged as a stream of about `n_batches` micro-batches. Order is not preserved."""
    spark = df.sparkSession
    staging_dir = new_scratch_path(spark, "inbox")
    files_per_batch = math.ceil(
        max(len(df.inputFiles()), spark.sparkContext.defaultParallelism) / n_batches
    )
    df.repartition(files_per_batch * n_batches).write.parquet(staging_dir)
    return read_parquet_stream(spark, staging_dir, df.schema, files_per_batch)


def backfill(job: StreamJob, df: DataFrame, n_batches: int = 3) -> DataFrame:
    """Run `job` over a replay of `df` and return its result."""
    job.start(replay(df, n_batches)).awaitTermination()
    return job.result()
