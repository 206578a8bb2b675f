"""Readers for a data directory with one Parquet table per name: `papers.parquet`, `collabs.parquet` and so on."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from collabgraph import schemas
from collabgraph.graph import Graph
from collabgraph.operators.network import Network
from collabgraph.sources.files import read_table


@dataclass(frozen=True)
class Tables:
    """Read the tables in `folder` on demand, using their declared schemas."""

    spark: SparkSession
    folder: str

    def harvests(self) -> DataFrame:
        return self._read("harvests", schemas.HARVESTS)

    def feed_pages(self) -> DataFrame:
        return self._read("feed_pages", schemas.FEED_PAGES)

    def papers(self) -> DataFrame:
        return self._read("papers", schemas.PAPERS)

    def authors(self) -> DataFrame:
        return self._read("authors", schemas.AUTHORS)

    def collabs(self) -> DataFrame:
        return self._read("collabs", schemas.COLLABS)

    def name_labels(self) -> DataFrame:
        return self._read("name_labels", schemas.NAME_LABELS)

    def name_requests(self) -> DataFrame:
        return self._read("name_requests", schemas.NAME_REQUESTS)

    def id_requests(self) -> DataFrame:
        return self._read("id_requests", schemas.ID_REQUESTS)

    def searches(self) -> DataFrame:
        return self._read("searches", schemas.SEARCHES)

    def graph(self) -> Graph:
        return Graph(self.authors(), self.collabs())

    def network(self) -> Network:
        return Network.of(self.collabs())

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/{name}.parquet", schema)
