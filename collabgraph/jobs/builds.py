"""Jobs that build and save graphs: per harvest, for a whole archive, for a search or around a group of authors.

Every job overwrites previous output under the same root, and returns tables read back from there.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    format_string,
    lit,
    replace,
)

from collabgraph.graph import Graph
from collabgraph.jobs.intake import validate_pages
from collabgraph.operators.build import (
    build_author_table,
    build_graph,
    build_collab_table,
)
from collabgraph.operators.catalogue import (
    limit_papers,
    drop_null_elements,
    deduplicate_hits,
)
from collabgraph.operators.frames import count_rows
from collabgraph.operators.harvests import (
    get_archive_papers,
    get_first_page_papers,
    get_harvested_papers,
)
from collabgraph.operators.saved_searches import filter_by_query
from collabgraph.operators.traversal import breadth_first_search
from collabgraph.scratch import materialize
from collabgraph.sources.files import write_table
from collabgraph.sources.graph_store import save_graph


class BuildResult(NamedTuple):
    """The saved graph and its report, with `n_papers`, `n_authors` and `n_edges` unless the job states otherwise."""

    graph: Graph
    report: DataFrame


def build_harvest_graphs(
    pages: DataFrame, harvests: DataFrame, root: str, strict: bool = False
) -> BuildResult:
    """Build one graph per harvest from its first `requested` papers. Use `load_harvest_graph` to read one back.

    The report has one row per harvest, with a `label` combining its search query and paper count.
    """
    papers = get_harvested_papers(
        validate_pages(pages, root, strict).accepted, harvests
    )
    graph, counts = _save_per_harvest(papers, root)
    report = (
        harvests.select("harvest_id", "search_query")
        .join(counts, "harvest_id", "left")
        .fillna(0)
    )
    label = format_string("%s-total%d", replace("search_query", lit(":")), "n_papers")
    return BuildResult(
        graph,
        report.select(
            "harvest_id", label.alias("label"), "n_papers", "n_authors", "n_edges"
        ),
    )


def build_first_page_graphs(
    pages: DataFrame, root: str, strict: bool = False
) -> BuildResult:
    """Build a preview graph per harvest from its first page of results. No other page is parsed."""
    first_pages = validate_pages(
        pages.where(col("start_index") == 0), root, strict
    ).accepted
    return _save_per_harvest(materialize(get_first_page_papers(first_pages)), root)


def build_archive_graph(
    pages: DataFrame, root: str, strict: bool = False
) -> BuildResult:
    """Build one graph from the deduplicated papers of all harvests, and write those papers to `<root>/papers`.

    The report has one row per author: `name`, `id`, `n_papers` and the edge counts `n_as_src` and `n_as_dest`.
    """
    papers = write_table(
        get_archive_papers(validate_pages(pages, root, strict).accepted),
        f"{root}/papers",
    )
    graph = save_graph(build_graph(papers), root)
    paper_counts = count_rows(
        ["name"],
        n_papers=papers.select(explode(array_distinct("authors")).alias("name")),
    )
    edge_counts = count_rows(
        ["id"],
        **{
            f"n_as_{endpoint}": graph.collabs.select(endpoint).toDF("id")
            for endpoint in ("src", "dest")
        },
    )
    report = (
        graph.authors.join(paper_counts, "name")
        .join(edge_counts, "id", "left")
        .fillna(0)
    )
    return BuildResult(
        graph, report.select("name", "id", "n_papers", "n_as_src", "n_as_dest")
    )


def build_search_graph(
    papers: DataFrame, search: Column | str, root: str, max_papers: int | None = None
) -> BuildResult:
    """Build a graph from the catalogue papers that match `search`, optionally limited to the first `max_papers`.

    `search` is a predicate from `operators.search` or a query string such as `ti:graph+AND+cat:stat.TH`.
    """
    hits = (
        filter_by_query(papers, search)
        if isinstance(search, str)
        else papers.where(search)
    )
    bylines = hits.select(
        "seq", "paper_id", "title", drop_null_elements("authors").alias("authors")
    )
    selected_papers = materialize(
        limit_papers(deduplicate_hits(bylines, papers), max_papers)
    )
    graph = save_graph(build_graph(selected_papers), root)
    return BuildResult(
        graph,
        count_rows(
            [], n_papers=selected_papers, n_authors=graph.authors, n_edges=graph.collabs
        ),
    )


def export_neighbourhood(
    graph: Graph, sources: DataFrame, root: str, radius: int = 2
) -> BuildResult:
    """Save the subgraph within `radius` hops of any `id` in `sources`, preserving its ids.

    The report has each vertex's `id` and `distance` to the nearest source.
    """
    vertices = breadth_first_search(graph.network, sources.select("id"), radius).select(
        "id", "distance"
    )
    collabs = graph.collabs
    for endpoint in ("src", "dest"):
        collabs = collabs.join(
            vertices.select(col("id").alias(endpoint)), endpoint, "left_semi"
        )
    return BuildResult(
        save_graph(
            Graph(graph.authors.join(vertices, "id", "left_semi"), collabs), root
        ),
        vertices,
    )


def _save_per_harvest(papers: DataFrame, root: str) -> BuildResult:
    """Save all harvests in two tables sorted by `harvest_id`; a directory each would create too many small files."""
    group_keys = ["harvest_id"]
    authors = build_author_table(papers, group_keys).sortWithinPartitions(
        "harvest_id", "id"
    )
    authors = write_table(authors, f"{root}/harvest_authors")
    edges = build_collab_table(papers, authors, group_keys).sortWithinPartitions(
        "harvest_id"
    )
    graph = Graph(authors, write_table(edges, f"{root}/harvest_collabs"))
    return BuildResult(
        graph,
        count_rows(
            group_keys, n_papers=papers, n_authors=graph.authors, n_edges=graph.collabs
        ),
    )
