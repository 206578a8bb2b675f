"""Co-authorship analytics on Spark: from saved feed pages to collaboration distances and their supporting papers.

Importing the package does not start a Spark session or read any files.
"""

from collabgraph.graph import Graph
from collabgraph.operators.build import build_graph
from collabgraph.operators.catalogue import unique_papers
from collabgraph.operators.paths import (
    UnknownAuthorError,
    distance,
    distances_by_id,
    distances_by_name,
    evidence,
)
from collabgraph.operators.search import by_author, in_category, text_has, title_has
from collabgraph.session import session_builder
from collabgraph.sources.graph_store import load_graph, save_graph

__all__ = [
    "Graph",
    "UnknownAuthorError",
    "build_graph",
    "by_author",
    "distance",
    "distances_by_id",
    "distances_by_name",
    "evidence",
    "in_category",
    "load_graph",
    "save_graph",
    "session_builder",
    "text_has",
    "title_has",
    "unique_papers",
]
