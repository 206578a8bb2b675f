"""A Parquet table with atomic batch commits, so that an interrupted or retried job cannot corrupt it."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import LongType, StructField, StructType

from collabgraph.operators.ordering import first_per_group
from collabgraph.scratch import broadcast_if_small, materialize_with_metrics
from collabgraph.sources import files

_BATCH_FOLDER = re.compile(r"(\d+)-(part|edit|since-\d+|whole)")
_BATCH = StructField("batch", LongType())


@dataclass(frozen=True)
class BatchTable:
    """A table stored as one folder per numbered batch under `path`, each committed by Spark's `_SUCCESS` marker.

    * A `part` appends rows, or upserts them if the table has a `key`.
    * An `edit` does the same, and deletes earlier rows whose `deleted_by` value has a tombstone in its `gone` folder.
    * A `since-N` is a compaction of the batches from N onward, and a `whole` is a snapshot superseding all earlier ones.

    Write cost is therefore proportional to the size of the change. Committed folders are immutable, so concurrent
    reads are safe; only one writer at a time is supported. Setting `key_is_primary` declares that no batch contains
    null or duplicate keys, which makes a table with many changes cheaper to read.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    deleted_by: str | None = None
    key_is_primary: bool = False

    def add(
        self, df: DataFrame, batch: int | None = None, deleting: DataFrame | None = None
    ) -> DataFrame:
        """Write `df` as batch number `batch` (the next one by default) and return the stored batch.

        Earlier rows that match `deleting` are deleted in the same commit. An already committed batch is not
        rewritten, so replays are idempotent.
        """
        batch = self.next_batch() if batch is None else batch
        if deleting is None:
            return self._write(df, batch, "part")
        if not self._is_finished(batch, "edit"):
            self._save(
                _with_batch_number(deleting.select(self.deleted_by), batch),
                batch,
                _tombstone_name("edit"),
            )
        return self._write(df, batch, "edit")

    def like(self, df: DataFrame, key: Sequence[str], n_keys: int) -> DataFrame:
        """Return the stored rows that match `df` on `key`. If `n_keys` is small, a broadcast avoids a shuffle."""
        return self.read().join(
            broadcast_if_small(df.select(*key), n_keys), [*key], "left_semi"
        )

    def unseen(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Deduplicate `df` on `key` and return the rows whose key is not yet in the table."""
        df, stats = materialize_with_metrics(df.dropDuplicates([*key]))
        return df.join(self.like(df, key, stats.n_rows), [*key], "left_anti")

    def newest_first(self) -> Iterator[DataFrame]:
        """Iterate over the raw rows of each active folder, newest first."""
        return (self._scan([folder], self.schema) for folder in self._live())

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df` as the next batch. `df` may be derived from the table itself."""
        return self._write(df, self.next_batch(), "whole")

    def compact(self) -> None:
        """Merge the newest folders into one that supersedes them, without consuming a batch number.

        Compaction extends back to the oldest folder that is at most twice as large as all newer ones combined. Each row
        is thus rewritten a logarithmic number of times, and a few small batches never trigger a rewrite of a large base.
        """
        active = self._live()
        row_counts = [self._scan([folder], self.schema).count() for folder in active]
        n_to_merge = max(
            (
                i + 1
                for i, n_rows in enumerate(row_counts)
                if n_rows <= 2 * sum(row_counts[:i])
            ),
            default=0,
        )
        if n_to_merge < 2:
            return
        if n_to_merge == len(active):
            self._write(self.read(), active[0][0], "whole")
            return
        to_merge = active[:n_to_merge]
        kind = f"since-{active[n_to_merge][0] + 1}"
        if self._deletions(to_merge):
            self._save(
                self._scan(self._deletions(to_merge), [self.schema[self.deleted_by]]),
                active[0][0],
                _tombstone_name(kind),
            )
        self._save(self._scan(to_merge, self.schema), active[0][0], kind)

    def read(self) -> DataFrame:
        """Read the table as of its last committed batch."""
        active = self._live()
        if not active:
            return files.empty_table(self.spark, self.schema)
        if self.key_is_primary and self._has_many_changes(active):
            # With this many changes, a join would shuffle the oldest folder anyway, and shuffle the changed keys twice.
            df = first_per_group(
                self._scan(active, self.schema), self.key, desc("batch")
            )
        elif self.key and len(active) > 1:
            # The oldest folder usually holds most rows, so avoid shuffling it to apply a few upserts.
            upserts = first_per_group(
                self._scan(active[:-1], self.schema), self.key, desc("batch")
            )
            changed_keys = self._scan(active[:-1], self.schema).select(*self.key)
            df = (
                self._scan(active[-1:], self.schema)
                .join(changed_keys, [*self.key], "left_anti")
                .unionByName(upserts)
            )
        else:
            df = self._scan(active, self.schema)
        if tombstone_folders := self._deletions(active):
            tombstones = self._scan(
                tombstone_folders, [self.schema[self.deleted_by]]
            ).toDF("gone", "gone_in")
            is_deleted = (col(self.deleted_by) == col("gone")) & (
                col("batch") < col("gone_in")
            )
            df = df.join(tombstones, is_deleted, "left_anti")
        return df.select(*self.schema.names)

    def next_batch(self) -> int:
        """Return the last committed batch number plus one, or 0 for a new table."""
        return next((batch + 1 for batch, _ in self._live()), 0)

    def _write(self, df: DataFrame, batch: int, kind: str) -> DataFrame:
        if not self._is_finished(batch, kind):
            self._save(_with_batch_number(df.to(self.schema), batch), batch, kind)
        return files.read_table(self.spark, self._folder(batch, kind), self.schema)

    def _save(self, df: DataFrame, batch: int, kind: str) -> None:
        writer = df.write.mode("overwrite")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            self._folder(batch, kind)
        )

    def _scan(
        self, folders: list[tuple[int, str]], fields: Sequence[StructField]
    ) -> DataFrame:
        paths = (self._folder(*folder) for folder in folders)
        return self.spark.read.schema(StructType([*fields, _BATCH])).parquet(*paths)

    def _live(self) -> list[tuple[int, str]]:
        """List the active folders (committed and not superseded), newest first."""
        matches = filter(
            None, map(_BATCH_FOLDER.fullmatch, files.children(self.spark, self.path))
        )
        folders = [(int(match[1]), match[2]) for match in matches]
        active = []
        for folder in sorted(
            folders, key=lambda folder: (-folder[0], _first_batch(*folder))
        ):
            if (
                not active or folder[0] < _first_batch(*active[-1])
            ) and self._is_finished(*folder):
                active.append(folder)
        return active

    def _has_many_changes(self, active: list[tuple[int, str]]) -> bool:
        """Return whether the oldest folder is at most twice as large as all newer ones combined."""
        *delta_sizes, base_size = (
            files.n_bytes(self.spark, self._folder(*folder)) for folder in active
        )
        return base_size <= 2 * sum(delta_sizes)

    def _deletions(self, folders: list[tuple[int, str]]) -> list[tuple[int, str]]:
        tombstone_folders = [
            (batch, _tombstone_name(kind))
            for batch, kind in folders
            if kind not in ("part", "whole")
        ]
        return [folder for folder in tombstone_folders if self._is_finished(*folder)]

    def _is_finished(self, batch: int, kind: str) -> bool:
        return files.exists(self.spark, f"{self._folder(batch, kind)}/_SUCCESS")

    def _folder(self, batch: int, kind: str) -> str:
        return f"{self.path}/{batch:08d}-{kind}"


def _first_batch(batch: int, kind: str) -> int:
    """Return the earliest batch number that a folder covers, or -1 for a full snapshot."""
    return -1 if kind == "whole" else int(kind.partition("-")[2] or batch)


def _tombstone_name(kind: str) -> str:
    return "gone" if kind == "edit" else f"gone-{kind}"


def _with_batch_number(df: DataFrame, batch: int) -> DataFrame:
    return df.withColumn("batch", lit(batch).cast("long"))
