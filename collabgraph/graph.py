"""The co-authorship graph: an author table and an edge table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, greatest, lit

from collabgraph import schemas
from collabgraph.operators.network import Network
from collabgraph.sources.files import empty_table


@dataclass(eq=False)
class Graph:
    """A graph with vertex table `authors` (id, name) and edge table `collabs` (src, dest, paper_id, title).

    `collabs` has one row per paper and pair of author positions, with `src` listed first. Parallel edges
    and self-loops are preserved; traversals run on `network`, which has neither.

    Use the graph as a context manager to run several queries and release its cached network on exit.
    """

    authors: DataFrame
    collabs: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession) -> Graph:
        return cls(
            empty_table(spark, schemas.AUTHORS), empty_table(spark, schemas.COLLABS)
        )

    @cached_property
    def network(self) -> Network:
        """The undirected co-author network, built lazily on first use."""
        return Network.of(self.collabs)

    def ids(self, among: DataFrame | None = None) -> DataFrame:
        """Return each distinct `id` in either table, optionally restricted to those in `among`."""
        ids = (
            self.authors.select("id")
            .union(self.collabs.select(explode(array("src", "dest"))))
            .distinct()
        )
        return ids if among is None else ids.join(among, "id", "left_semi")

    def next_id(self, max_endpoint_id: int | None = None) -> int:
        """Return the maximum id across both tables plus one, or 0 for an empty graph.

        Pass `max_endpoint_id`, the highest id in `collabs`, if it is already known to avoid scanning the edges.
        """
        if max_endpoint_id is None:
            endpoint_ids = self.collabs.select(greatest("src", "dest"))
        else:
            endpoint_ids = self.authors.sparkSession.range(1, numPartitions=1).select(
                lit(max_endpoint_id).cast("long")
            )
        return next_id(self.authors.select("id").union(endpoint_ids))

    def __enter__(self) -> Graph:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.network.release()


def next_id(rows: DataFrame, column: str = "id") -> int:
    """Return the maximum of `column` plus one, or 0 for an empty table."""
    return rows.agg(coalesce(F.max(column) + 1, lit(0))).first()[0]
