"""Collaboration distances over papers filtered by team size, category or publication date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_distinct,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    timestamp_micros,
    unix_micros,
    when,
)

from collabgraph.graph import Graph
from collabgraph.operators.chains import MAX_EDGE_WEIGHT, find_min_cost_paths
from collabgraph.operators.lookup import resolve_names
from collabgraph.operators.network import Network, to_undirected
from collabgraph.operators.paths import (
    DEFAULT_DEPTH_BY_ID,
    DEFAULT_DEPTH_BY_NAME,
    SEARCH_KEY,
    name_searches,
    with_default_depth,
)
from collabgraph.operators.two_sided import BidirectionalSearch
from collabgraph.scratch import materialize


def small_team_distances(
    graph: Graph,
    requests: DataFrame,
    max_team_size: int = 10,
    depth_max: int = DEFAULT_DEPTH_BY_NAME,
) -> DataFrame:
    """Add `distance_all`, over all links, and `distance_close`, over papers with at most `max_team_size` authors."""
    large_teams = materialize(
        graph.collabs.select("paper_id", explode(array("src", "dest")).alias("id"))
        .groupBy("paper_id")
        .agg(count_distinct("id").alias("large_team"))
        .where(col("large_team") > max_team_size)
    )
    edges = to_undirected(graph.collabs, "paper_id").join(
        large_teams, "paper_id", "left"
    )
    links = edges.groupBy("u", "v").agg(
        F.min(_tier_column(col("large_team").isNull())).alias("tier")
    )
    searches = name_searches(graph, requests, depth_max)
    with Network(links) as network:
        tier_distances = _distance_per_tier(
            network, _explode_tiers(searches), "distance_close", "distance_all"
        )
    return searches.join(tier_distances, SEARCH_KEY, "left").drop("source", "target")


def widened_distances(
    papers: DataFrame,
    requests: DataFrame,
    base_filter: Column,
    extra_filter: Column,
    depth_max: int = DEFAULT_DEPTH_BY_ID,
) -> DataFrame:
    """Add `distance_narrow`, over papers matching `base_filter`, and `distance_wide`, over those matching either filter.

    The same `depth_max` applies to all requests. A distance is null if an author has no papers in that subgraph.
    """
    requests_with_depth = requests.withColumn("depth_max", lit(depth_max))
    network, searches = _authorship_network(
        papers.where(base_filter | extra_filter),
        requests_with_depth,
        tier=_tier_column(base_filter),
    )
    with network:
        source_in_tier = (col("source") == col("u")) & (col("tier") <= col("max_tier"))
        valid_searches = _explode_tiers(searches).join(
            network.links.groupBy("u").agg(F.min("tier").alias("tier")), source_in_tier
        )
        tier_hops = _distance_per_tier(
            network, valid_searches.select(*SEARCH_KEY, "max_tier"), "narrow", "wide"
        )
    distances = (
        _to_coauthor_distance(hops_col).alias(f"distance_{hops_col}")
        for hops_col in ("narrow", "wide")
    )
    return searches.join(tier_hops, SEARCH_KEY, "left").select(
        *requests.drop("depth_max").columns, *distances
    )


def first_connections(
    papers: DataFrame, requests: DataFrame, depth_max: int = DEFAULT_DEPTH_BY_NAME
) -> DataFrame:
    """Add `connected_at`, when two distinct authors first connected within the depth limit, and `distance_then`.

    A path exists once its latest paper is published, so this finds the minimax path by publication date.
    """
    dated_papers = papers.where(col("published").isNotNull() & (size("authors") > 1))
    network, searches = _authorship_network(
        dated_papers,
        with_default_depth(requests, depth_max),
        weight=unix_micros("published"),
    )
    with network:
        paths = find_min_cost_paths(
            network, searches.where(col("source") != col("target")), MAX_EDGE_WEIGHT
        )
    return searches.join(paths, SEARCH_KEY, "left").select(
        *requests.drop("depth_max").columns,
        timestamp_micros("cost").alias("connected_at"),
        _to_coauthor_distance("hops").alias("distance_then"),
    )


def _tier_column(in_subset: Column) -> Column:
    return when(in_subset, 0).otherwise(1)


def _explode_tiers(searches: DataFrame) -> DataFrame:
    return searches.select(*SEARCH_KEY, explode(lit([0, 1])).alias("max_tier"))


def _distance_per_tier(
    network: Network, searches: DataFrame, *output_cols: str
) -> DataFrame:
    """Search all tiers in one pass and pivot the distances into `output_cols`, one column per tier."""
    aggregates = (
        F.min(when(col("max_tier") == tier, col("distance"))).alias(name)
        for tier, name in enumerate(output_cols)
    )
    return (
        BidirectionalSearch(network, searches)
        .distances()
        .groupBy(*SEARCH_KEY)
        .agg(*aggregates)
    )


def _authorship_network(
    papers: DataFrame, requests: DataFrame, **attributes: Column
) -> tuple[Network, DataFrame]:
    """Build the bipartite author-paper network and convert `requests` to searches over it.

    A paper with k authors needs k links instead of k(k-1)/2, and co-authors are two hops apart. Papers get negative
    vertex ids.
    """
    vertex_id = monotonically_increasing_id()
    authorships = materialize(
        papers.withColumns({"v": -1 - vertex_id, **attributes}).select(
            explode(array_distinct("authors")).alias("name"), "v", *attributes
        )
    )
    authors = materialize(
        authorships.select("name").distinct().withColumn("id", vertex_id)
    )
    links = authorships.join(authors, "name").select(
        col("id").alias("u"), "v", *attributes
    )
    searches = resolve_names(
        authors, requests, source_name="source", target_name="target"
    )
    return Network(links), searches.withColumn(
        "depth_max", col("depth_max").cast("long") * 2
    )


def _to_coauthor_distance(hops_col: str) -> Column:
    return (col(hops_col) / 2).cast("int")
