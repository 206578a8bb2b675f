"""Incremental graph ingestion from a stream of feed pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, size, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from collabgraph.graph import Graph, next_id
from collabgraph.operators.build import find_new_authors, build_edges_with_positions
from collabgraph.operators.frames import union_all
from collabgraph.operators.harvests import get_archive_papers
from collabgraph.operators.lookup import named_edges
from collabgraph.schemas import AUTHORS, BOOLEAN, INT, LONG, STRING, STRINGS, table
from collabgraph.scratch import materialize, materialize_with_metrics
from collabgraph.sources.atom import empty_page_files, parse_pages, stream_page_files
from collabgraph.streaming.job import StreamJob

_REJECTED_PAGES = table(
    page_id=LONG, harvest_id=LONG, start_index=LONG, reason=STRING, body=STRING
)
_PAPERS = table(
    seq=table(page_id=LONG, slot=INT),
    paper_id=STRING,
    title=STRING,
    authors=STRINGS,
    replaces=BOOLEAN,
)
_EDGES_WITH_POSITIONS = table(
    src=LONG, dest=LONG, paper_id=STRING, title=STRING, place_1=INT, place_2=INT
)


class GraphIngest(StreamJob):
    """Incrementally build the author and edge tables from the papers in a stream of pages.

    Papers are deduplicated by keeping the first entry on the page with the lowest id. If a lower page arrives late,
    its entry `replaces` the stored paper and its edges. Authors are append-only, so their ids are stable. A small
    micro-batch scans the stored names and paper ids once, and shuffles only those that it references.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.rejected_pages = self.table("rejected_pages", _REJECTED_PAGES)
        self.papers = self.table("papers", _PAPERS)
        self.authors = self.table("authors", AUTHORS)
        self.collabs = self.table(
            "collabs", _EDGES_WITH_POSITIONS, deleted_by="paper_id"
        )
        self._page_folder: str | None = None

    def follow(self, input_dir: str, interval: str | None = None) -> StreamingQuery:
        """Start the job on page files arriving under `input_dir`. Zero-byte files are also quarantined."""
        self._page_folder = input_dir
        return self.start(stream_page_files(self.spark, input_dir), interval)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_pages(stream).withColumn(
            "body", when(col("reason").isNotNull(), col("body"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            self.rejected_pages.add(self._rejected(batch_df), batch_id)
            entries, stats = materialize_with_metrics(
                get_archive_papers(batch_df), n_names=zeroifnull(F.sum(size("authors")))
            )
        finally:
            batch_df.unpersist()
        papers = self.papers.add(self._winning(entries, stats.n_rows), batch_id)
        # Ids increase across batches, so the latest non-empty batch directory contains the maximum id.
        first_id = next(filter(None, map(next_id, self.authors.newest_first())), 0)
        is_replay = batch_id < self.authors.next_batch()
        names = papers.select(explode("authors").alias("name"))
        authors = materialize(self.authors.like(names, ["name"], stats.n_names))
        if not is_replay:
            authors = authors.unionByName(
                self.authors.add(find_new_authors(papers, authors, first_id), batch_id)
            )
        self.collabs.add(
            build_edges_with_positions(papers, authors),
            batch_id,
            deleting=papers.where("replaces"),
        )

    def graph(self) -> Graph:
        """Return the graph as of the last batch whose edges were written. Edges include `place_1` and `place_2`."""
        collabs = self.collabs.read()
        return Graph(self.authors.read(), collabs)

    def result(self) -> DataFrame:
        return named_edges(self.graph())

    def _rejected(self, batch_df: DataFrame) -> DataFrame:
        rejected_dfs = [batch_df.where(col("reason").isNotNull())]
        if self._page_folder:
            empty_pages = parse_pages(empty_page_files(self.spark, self._page_folder))
            rejected_dfs.append(
                self.rejected_pages.unseen(empty_pages, ["harvest_id", "page_id"])
            )
        return union_all(rejected_dfs)

    def _winning(self, entries: DataFrame, n_entries: int) -> DataFrame:
        """Return the `entries` to upsert: new papers, and those with a lower `seq` than the stored entry."""
        stored = self.papers.like(entries, ["paper_id"], n_entries)
        earliest = stored.groupBy("paper_id").agg(F.min("seq").alias("stored_seq"))
        joined = entries.join(earliest, "paper_id", "left").withColumn(
            "replaces", col("stored_seq").isNotNull()
        )
        return joined.where(~col("replaces") | (col("seq") < col("stored_seq")))
