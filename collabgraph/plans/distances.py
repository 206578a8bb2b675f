"""Queries about collaboration distance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from collabgraph.jobs.builds import export_neighbourhood
from collabgraph.operators import chains, nearby, paths, routes, scenarios, traversal
from collabgraph.operators.catalogue import unique_papers
from collabgraph.operators.lookup import distinct_values
from collabgraph.operators.search import STATISTICS_CATEGORIES, in_category
from collabgraph.scratch import new_scratch_path
from collabgraph.sources.tables import Tables


def distance_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, distance and shortest path for each name-based request."""
    tables = Tables(spark, data_dir)
    with tables.graph() as graph:
        results = paths.distances_by_name(graph, tables.name_requests())
    return _format_path(
        results.select(
            "request_id", "source_id", "target_id", "status", "distance", "path"
        )
    )


def distance_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, distance and shortest path for each id-based request."""
    tables = Tables(spark, data_dir)
    with tables.graph() as graph:
        results = paths.distances_by_id(graph, tables.id_requests())
    return _format_path(results.select("request_id", "status", "distance", "path"))


def path_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all co-authored papers, with both author names, for each hop of each request's shortest path."""
    tables = Tables(spark, data_dir)
    with tables.graph() as graph:
        return paths.path_evidence(
            graph,
            paths.paths_by_name(graph, tables.name_requests()).select(
                "request_id", "path"
            ),
        )


def named_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest path for each name-based request, one row per step with the author id and name."""
    tables = Tables(spark, data_dir)
    with tables.graph() as graph:
        return paths.named_path(
            graph,
            paths.paths_by_name(graph, tables.name_requests()).select(
                "request_id", "path"
            ),
        )


def shortest_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest path for each id-based request, one row per step."""
    tables = Tables(spark, data_dir)
    with tables.graph() as graph:
        return paths.path_steps(
            paths.paths_by_id(graph, tables.id_requests()).select("request_id", "path")
        )


def bfs_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all authors within three hops of each requested source, with distance, parent and path."""
    tables = Tables(spark, data_dir)
    with tables.graph() as graph:
        return _format_path(traversal.search_trees(graph, _sources(tables)))


def all_shortest_path_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links on any shortest path for each request, with the number of those paths using each link."""
    tables = Tables(spark, data_dir)
    with tables.graph() as graph:
        links = routes.shortest_path_links_by_name(graph, tables.name_requests())
    return links.select("request_id", "from_id", "to_id", "hop", "n_paths")


def distance_small_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's distance over all papers and over papers with at most ten authors."""
    tables = Tables(spark, data_dir)
    results = scenarios.small_team_distances(tables.graph(), tables.name_requests())
    return results.select("request_id", "distance_all", "distance_close")


def distance_added_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's distance in the statistics graph, before and after adding mathematical statistics."""
    tables = Tables(spark, data_dir)
    base_filter = in_category(*STATISTICS_CATEGORIES)
    added_filter = in_category("math.ST")
    results = scenarios.widened_distances(
        unique_papers(tables.papers()),
        tables.name_requests(),
        base_filter,
        added_filter,
    )
    return results.select("request_id", "distance_narrow", "distance_wide")


def first_connected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when the two authors in each request were first connected within its depth limit."""
    tables = Tables(spark, data_dir)
    results = scenarios.first_connections(
        unique_papers(tables.papers()), tables.name_requests()
    )
    return results.select("request_id", "connected_at", "distance_then")


def strongest_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest-cost path for each request, where stronger collaborations cost less."""
    tables = Tables(spark, data_dir)
    return _format_path(
        chains.find_strongest_paths(tables.graph(), tables.name_requests()).select(
            "request_id", "cost", "path"
        )
    )


def collaboration_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's distance from the highest-degree author."""
    with Tables(spark, data_dir).graph() as graph:
        return traversal.collaboration_numbers(graph)


def new_pair_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distances in the stored graph between co-authors of papers not yet added to it."""
    tables = Tables(spark, data_dir)
    with tables.graph() as graph:
        return nearby.new_pair_distances(graph, unique_papers(tables.papers()))


def source_reach_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the authors reachable from each requested source, by distance."""
    tables = Tables(spark, data_dir)
    with tables.graph() as graph:
        return traversal.reach_profiles(graph, _sources(tables))


def neighborhood_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the two-hop neighbourhood of the requested sources and return its edges with both endpoints' distances."""
    tables = Tables(spark, data_dir)
    with tables.graph() as graph:
        subgraph, members = export_neighbourhood(
            graph, _sources(tables), new_scratch_path(spark, "neighbourhood")
        )
    edges = subgraph.collabs
    for endpoint in ("src", "dest"):
        edges = edges.join(members.toDF(endpoint, f"{endpoint}_distance"), endpoint)
    return edges.select(*subgraph.collabs.columns, "src_distance", "dest_distance")


def _sources(tables: Tables) -> DataFrame:
    return distinct_values(tables.id_requests(), "id", "source_id")


def _format_path(df: DataFrame) -> DataFrame:
    return df.withColumn("path", array_join(col("path").cast("array<string>"), ">"))
