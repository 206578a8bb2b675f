"""Read and write graphs stored as `<root>/authors` and `<root>/collabs`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from collabgraph import schemas
from collabgraph.graph import Graph
from collabgraph.scratch import materialize
from collabgraph.sources.batch_table import BatchTable
from collabgraph.sources.files import read_table, reads_from, write_table


def save_graph(graph: Graph, root: str) -> Graph:
    """Conform both tables to their schemas, overwrite any existing graph under `root` and return the saved graph.

    Edges are sorted by `src` and `dest`, so that a lookup skips most files and row groups.
    """

    def materialize_if_needed(df: DataFrame) -> DataFrame:
        return materialize(df) if reads_from(df, root) else df

    authors = materialize_if_needed(graph.authors.to(schemas.AUTHORS))
    collabs = materialize_if_needed(graph.collabs.to(schemas.COLLABS))
    write_table(authors, f"{root}/authors")
    write_table(collabs.orderBy("src", "dest"), f"{root}/collabs")
    return load_graph(authors.sparkSession, root)


def load_graph(spark: SparkSession, root: str) -> Graph:
    """Load the graph under `root`, whether written by `save_graph` or maintained incrementally by a `GraphStore`."""
    store = GraphStore(spark, root)
    if store.authors.next_batch():
        return store.load()
    return read_graph(spark, f"{root}/authors", f"{root}/collabs")


def read_graph(
    spark: SparkSession,
    authors_path: str,
    collabs_path: str,
    paper_id_column: str = "paper_id",
) -> Graph:
    """Read a graph from two Parquet paths. Supports 32-bit ids and a custom paper id column name."""
    _require_columns(spark, authors_path, "id", "name")
    _require_columns(spark, collabs_path, "src", "dest", paper_id_column, "title")
    edge_schema = schemas.table(
        src=schemas.LONG, dest=schemas.LONG, title=schemas.STRING
    )
    edges = read_table(
        spark, collabs_path, edge_schema.add(paper_id_column, schemas.STRING)
    )
    return Graph(
        read_table(spark, authors_path, schemas.AUTHORS),
        edges.select("src", "dest", col(paper_id_column).alias("paper_id"), "title"),
    )


def load_harvest_graph(spark: SparkSession, root: str, harvest_id: int) -> Graph:
    """Load one harvest's graph from multi-harvest tables. Files are sorted by harvest, so the scan skips most data."""

    def read_harvest_table(name: str, schema: StructType) -> DataFrame:
        table = read_table(
            spark,
            f"{root}/harvest_{name}",
            StructType([*schema]).add("harvest_id", schemas.LONG),
        )
        return table.where(col("harvest_id") == harvest_id).drop("harvest_id")

    return Graph(
        read_harvest_table("authors", schemas.AUTHORS),
        read_harvest_table("collabs", schemas.COLLABS),
    )


class GraphStore:
    """A stored graph that is updated incrementally. Both tables are `BatchTable`s, so each write is atomic."""

    def __init__(self, spark: SparkSession, root: str):
        self.authors = BatchTable(spark, f"{root}/authors", schemas.AUTHORS)
        self.collabs = BatchTable(
            spark, f"{root}/collabs", schemas.COLLABS, deleted_by="paper_id"
        )

    @classmethod
    def create(cls, graph: Graph, root: str) -> "GraphStore":
        """Create a store under `root`, initialized with a copy of `graph`."""
        store = cls(graph.authors.sparkSession, root)
        store.authors.replace(graph.authors)
        store.collabs.replace(graph.collabs)
        return store

    def load(self) -> Graph:
        """Return a snapshot of the current graph, unaffected by later updates."""
        # Updates write authors before edges, so listing the tables in the reverse order avoids dangling edges.
        collabs = self.collabs.read()
        return Graph(self.authors.read(), collabs)


def _require_columns(spark: SparkSession, path: str, *required_columns: str) -> None:
    """Raise `ValueError` if a required column is missing, since an explicit schema would silently read it as nulls."""
    actual_columns = spark.read.parquet(path).columns
    if missing := [
        name
        for name in required_columns
        if name.lower() not in map(str.lower, actual_columns)
    ]:
        raise ValueError(
            f"{path} has no column {', '.join(missing)}. Its columns are {', '.join(actual_columns)}."
        )
