"""Streaming shortest-path distances: requests against a static graph, and single-source updates from new edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from collabgraph.graph import Graph
from collabgraph.operators.frames import union_all
from collabgraph.operators.lookup import build_name_index, with_author_name
from collabgraph.operators.network import symmetrize, distinct_links
from collabgraph.operators.paths import distances_by_name
from collabgraph.schemas import INT, LONG, STRING, table
from collabgraph.scratch import materialize, materialize_with_metrics
from collabgraph.streaming.job import StreamJob


class DistanceAnswers(StreamJob):
    """Process a stream of requests by author name, appending one `status` and `distance` per `request_id`.

    The graph's network is prepared once and reused across micro-batches.
    """

    def __init__(self, graph: Graph, root: str):
        super().__init__(graph.authors.sparkSession, root)
        self.graph = graph
        graph.network.prepare()
        self.answers = self.table(
            "answers", table(request_id=LONG, status=STRING, distance=INT)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_requests = materialize(self.answers.unseen(batch_df, ["request_id"]))
        self.answers.add(
            distances_by_name(self.graph, new_requests, with_path=False), batch_id
        )

    def result(self) -> DataFrame:
        return self.answers.read()


class CollaborationNumbers(StreamJob):
    """Maintain distances from author `name` to all authors within `radius` hops, given a stream of edges.

    Distances never increase. Each micro-batch relaxes its new links, propagates the updates over all links
    received so far, and upserts only the distances that changed.
    """

    def __init__(self, authors: DataFrame, name: str, root: str, radius: int = 3):
        super().__init__(authors.sparkSession, root)
        self.authors, self.radius = authors, radius
        source_author = build_name_index(authors.where(col("name") == name))
        self.origin = materialize(source_author.select("id", lit(0).alias("distance")))
        self.links = self.table("links", table(u=LONG, v=LONG))
        self.distances = self.table(
            "distances", table(id=LONG, distance=INT), key=("id",)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        links = self.links.add(distinct_links(batch_df), batch_id)
        current = frontier = self._known()
        updates = []
        for _ in range(self.radius):
            improved = self._improved(frontier, links, union_all([current, *updates]))
            frontier, stats = materialize_with_metrics(
                improved, growing=count_if(col("distance") < self.radius)
            )
            updates.append(frontier)
            if not stats.growing:
                break
            links = self.links.read()
        self.distances.add(
            union_all(updates).groupBy("id").agg(F.min("distance").alias("distance")),
            batch_id,
        )

    def result(self) -> DataFrame:
        return with_author_name(self._known(), self.authors, "id", "name").select(
            "id", "name", "distance"
        )

    def _known(self) -> DataFrame:
        return self.distances.read().union(self.origin)

    def _improved(
        self, frontier: DataFrame, links: DataFrame, current: DataFrame
    ) -> DataFrame:
        active = frontier.where(col("distance") < self.radius).withColumnRenamed(
            "id", "u"
        )
        candidates = (
            symmetrize(links)
            .join(active, "u")
            .select("v", col("distance") + 1)
            .toDF("id", "distance")
        )
        return (
            union_all([candidates, current.withColumnRenamed("distance", "known")])
            .groupBy("id")
            .agg(F.min("distance").alias("distance"), F.min("known").alias("known"))
            .where(col("known").isNull() | (col("distance") < col("known")))
            .drop("known")
        )
