"""Collaboration distance: the hop count between two authors, the shortest path and the papers along it.

A table of requests may have a `depth_max` column; where it is missing or null, the function's default applies.
Ties between shortest paths go to the lexicographically smallest id sequence from the source, so results do not
depend on how the data is partitioned.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from collabgraph.graph import Graph
from collabgraph.operators.balls import NO_PATH_TRACKING, SMALLEST_PATH
from collabgraph.operators.lookup import (
    distinct_values,
    joint_papers,
    named_edges,
    resolve_names,
    with_author_name,
)
from collabgraph.operators.two_sided import BidirectionalSearch
from collabgraph.scratch import materialize

DEFAULT_DEPTH_BY_NAME = 3
DEFAULT_DEPTH_BY_ID = 10

FOUND = "found"
DEPTH_LIMIT = "depth_limit"
UNREACHABLE = "unreachable"
UNKNOWN_AUTHOR = "unknown_author"

SEARCH_KEY = ["source", "target", "depth_max"]


class UnknownAuthorError(ValueError):
    """Raised when a single-pair query refers to an author who is not in the graph."""


def distance(
    graph: Graph, source: str | int, target: str | int, depth_max: int | None = None
) -> DataFrame:
    """Return a one-row distance result for two names (default depth limit 3) or two ids (default 10)."""
    return _run_searches(
        graph, _build_pair_search(graph, source, target, depth_max), with_path=True
    )


def evidence(
    graph: Graph, source: str | int, target: str | int, depth_max: int | None = None
) -> DataFrame:
    """Return the co-authored papers on the shortest path between two names or two ids, in `path_evidence` format."""
    return path_evidence(
        graph,
        find_paths(graph, _build_pair_search(graph, source, target, depth_max)).select(
            "path"
        ),
    )


def distances_by_name(
    graph: Graph,
    requests: DataFrame,
    depth_max: int = DEFAULT_DEPTH_BY_NAME,
    with_path: bool = True,
) -> DataFrame:
    """Add author ids, `status`, `distance` and `path` to `requests` (`source_name`, `target_name`).

    `status` is `unknown_author`, `found`, `depth_limit` (the frontier was non-empty at the depth limit) or
    `unreachable` (the frontier was exhausted earlier). `distance` and `path` are null unless the target was found.
    """
    return _run_searches(graph, name_searches(graph, requests, depth_max), with_path)


def distances_by_id(
    graph: Graph,
    requests: DataFrame,
    depth_max: int = DEFAULT_DEPTH_BY_ID,
    with_path: bool = True,
) -> DataFrame:
    """Like `distances_by_name`, for `source_id` and `target_id`. An id is known if it is in either graph table."""
    return _run_searches(graph, id_searches(graph, requests, depth_max), with_path)


def paths_by_name(
    graph: Graph, requests: DataFrame, depth_max: int = DEFAULT_DEPTH_BY_NAME
) -> DataFrame:
    """Return only `found` requests, with `distance` and `path`. This avoids the cost of classifying the others."""
    return find_paths(graph, name_searches(graph, requests, depth_max))


def paths_by_id(
    graph: Graph, requests: DataFrame, depth_max: int = DEFAULT_DEPTH_BY_ID
) -> DataFrame:
    """Like `paths_by_name`, for `source_id` and `target_id`."""
    return find_paths(graph, id_searches(graph, requests, depth_max))


def find_paths(graph: Graph, searches: DataFrame) -> DataFrame:
    """Return successful `searches` (`SEARCH_KEY` plus any columns), replacing endpoints with `distance` and `path`."""
    search = BidirectionalSearch(
        graph.network, searches.select(*SEARCH_KEY), SMALLEST_PATH
    )
    found = searches.join(search.paths(), SEARCH_KEY).select(
        *searches.columns, "distance", "path"
    )
    return materialize(found.drop("source", "target"))


def path_steps(results: DataFrame) -> DataFrame:
    """Explode each `path` into one row per `id`, with a `step` index that is 0 at the source."""
    return results.select("*", posexplode("path").alias("step", "id")).drop("path")


def named_path(graph: Graph, results: DataFrame) -> DataFrame:
    """Return `path_steps` with the author `name` for each id."""
    return with_author_name(
        path_steps(results), _authors_on_paths(graph, results), "id", "name"
    )


def path_evidence(graph: Graph, results: DataFrame) -> DataFrame:
    """Return one row per edge for each 1-based `hop` of each `path`, with the edge's `title` and `paper_id`.

    `author_1` and `author_2` are in byline order, regardless of the path's direction.
    """
    passthrough_cols = results.drop("path").columns
    hops = results.select(
        "*", posexplode(F.slice("path", 2, size("path"))).alias("_before", "_next")
    ).select(
        struct(*passthrough_cols, (col("_before") + 1).alias("hop")).alias("_answer"),
        get("path", "_before").alias("source_id"),
        col("_next").alias("target_id"),
    )
    edges = named_edges(
        Graph(_authors_on_paths(graph, results), joint_papers(graph.collabs, hops))
    )
    return edges.select("_answer.*", "author_1", "author_2", "title", "paper_id")


def with_default_depth(requests: DataFrame, default: int) -> DataFrame:
    """Fill a missing or null `depth_max` in `requests` with `default`."""
    requested_depth = col("depth_max") if "depth_max" in requests.columns else lit(None)
    return requests.withColumn("depth_max", coalesce(requested_depth, lit(default)))


def name_searches(
    graph: Graph, requests: DataFrame, depth_max: int = DEFAULT_DEPTH_BY_NAME
) -> DataFrame:
    """Add the `SEARCH_KEY` columns to requests by name; `source` or `target` is null for an unknown author."""
    requests_with_depth = with_default_depth(requests, depth_max)
    resolved = resolve_names(
        graph.authors,
        requests_with_depth,
        source_name="source_id",
        target_name="target_id",
    )
    return resolved.withColumns(
        {"source": col("source_id"), "target": col("target_id")}
    )


def id_searches(
    graph: Graph, requests: DataFrame, depth_max: int = DEFAULT_DEPTH_BY_ID
) -> DataFrame:
    """Add the `SEARCH_KEY` columns to requests by id; `source` or `target` is null for an unknown author."""
    known_ids = graph.ids(
        among=distinct_values(requests, "id", "source_id", "target_id")
    )
    searches = with_default_depth(requests, depth_max)
    for endpoint in ("source", "target"):
        searches = searches.join(
            known_ids.toDF(endpoint), col(f"{endpoint}_id") == col(endpoint), "left"
        )
    return materialize(searches)


def _build_pair_search(
    graph: Graph, source: str | int, target: str | int, depth_max: int | None
) -> DataFrame:
    by_name = isinstance(source, str)
    if by_name != isinstance(target, str):
        raise TypeError("Give two names or two ids.")
    suffix, sql_type, resolve = (
        ("name", "string", name_searches) if by_name else ("id", "long", id_searches)
    )
    request = graph.authors.sparkSession.range(1, numPartitions=1).select(
        lit(source).cast(sql_type).alias(f"source_{suffix}"),
        lit(target).cast(sql_type).alias(f"target_{suffix}"),
        lit(depth_max).cast("int").alias("depth_max"),
    )
    search = resolve(graph, request)
    resolved = search.first()
    unknown = [
        author
        for author, author_id in ((source, resolved.source), (target, resolved.target))
        if author_id is None
    ]
    if unknown:
        raise UnknownAuthorError(f"Unknown author: {', '.join(map(repr, unknown))}")
    return search


def _run_searches(graph: Graph, searches: DataFrame, with_path: bool) -> DataFrame:
    path_aggregator = SMALLEST_PATH if with_path else NO_PATH_TRACKING
    search = BidirectionalSearch(
        graph.network,
        searches.select(*SEARCH_KEY),
        path_aggregator,
        explain_misses=True,
    )
    found = search.paths() if with_path else search.distances()
    status = (
        when(col("source").isNull() | col("target").isNull(), UNKNOWN_AUTHOR)
        .when(col("distance").isNotNull(), FOUND)
        .when(col("depth_max").between(0, col("farthest")), DEPTH_LIMIT)
        .otherwise(UNREACHABLE)
    )
    return (
        searches.join(found, SEARCH_KEY, "left")
        .join(search.deep_sources(), "source", "left")
        .select(
            *searches.columns, status.alias("status"), *found.drop(*SEARCH_KEY).columns
        )
        .drop("source", "target")
    )


def _authors_on_paths(graph: Graph, results: DataFrame) -> DataFrame:
    return graph.authors.join(
        results.select(explode("path").alias("id")), "id", "left_semi"
    )
