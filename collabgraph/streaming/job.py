"""Base classes for streaming jobs: checkpointing, triggers and idempotent table writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from collabgraph.scratch import scratch_scope
from collabgraph.sources.batch_table import BatchTable


class StreamJob(ABC):
    """Base class for jobs that transform a stream with `prepare` and write each micro-batch with `store`.

    On restart, Spark replays the uncommitted batch with the same batch id and rows. Each table is a `BatchTable`,
    which skips batch ids that it has already written, giving exactly-once semantics.
    """

    # Compaction interval in batches. Bounds the number of directories that a reader has to open.
    compact_every = 100

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._tables: list[BatchTable] = []

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process all available data and stop, or keep running if given a trigger `interval` such as "1 minute"."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._run_batch)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.root}/checkpoint").start()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful ones."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one transformed micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last completed micro-batch."""

    def table(self, name: str, schema: StructType, **options) -> BatchTable:
        """Register and return the job's table at `<root>/<name>`."""
        self._tables.append(
            BatchTable(self.spark, f"{self.root}/{name}", schema, **options)
        )
        return self._tables[-1]

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.store(batch_df, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            for table in self._tables:
                table.compact()


class StatefulJob(StreamJob):
    """A job backed by Spark's state store. Each micro-batch writes only new or updated rows to a single table."""

    output: BatchTable

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < self.output.next_batch():
            # This batch was already written, but it must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            self.output.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.output.read()
