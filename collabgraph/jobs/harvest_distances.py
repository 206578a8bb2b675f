"""End-to-end job that builds graphs from saved pages and computes collaboration distances within each harvest."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct

from collabgraph.graph import Graph
from collabgraph.jobs.builds import build_harvest_graphs
from collabgraph.operators.lookup import distinct_values
from collabgraph.operators.ordering import with_row_index
from collabgraph.operators.paths import (
    DEFAULT_DEPTH_BY_NAME,
    find_paths,
    named_path,
    path_evidence,
    with_default_depth,
)
from collabgraph.scratch import materialize
from collabgraph.sources.files import write_table

_REQUEST_KEY_COLUMNS = ["harvest_id", "request_id"]


class HarvestDistances(NamedTuple):
    """The output tables: distances (`answers`) and all co-authored papers for each hop (`evidence`)."""

    answers: DataFrame
    evidence: DataFrame


def harvest_distances(
    pages: DataFrame,
    harvests: DataFrame,
    requests: DataFrame,
    root: str,
    strict: bool = False,
) -> HarvestDistances:
    """Build and save each harvest's graph, then query the saved tables for the author name pairs in `requests`.

    `<root>/distances` has one row per request and harvest containing both names, with `distance`, `path`
    (harvest-local ids) and `chain` (author names). All three are null beyond the request's depth limit. The papers
    for each hop are written to `<root>/evidence`. All harvests are searched at once, as a disjoint union of graphs.
    """
    with _union_harvest_graphs(
        build_harvest_graphs(pages, harvests, root, strict).graph
    ) as graph:
        requested_authors = graph.authors.join(
            distinct_values(requests, "name", "source_name", "target_name"),
            "name",
            "left_semi",
        )
        requested_authors = materialize(
            requested_authors.select("harvest_id", "first_id", "id", "name")
        )
        resolved_requests = (
            with_default_depth(requests, DEFAULT_DEPTH_BY_NAME)
            .select("request_id", "source_name", "target_name", "depth_max")
            .join(
                requested_authors.toDF(
                    "harvest_id", "first_id", "source", "source_name"
                ),
                "source_name",
            )
            .join(
                requested_authors.drop("first_id").toDF(
                    "harvest_id", "target", "target_name"
                ),
                ["harvest_id", "target_name"],
            )
        )
        resolved_requests = materialize(resolved_requests)
        paths = find_paths(graph, resolved_requests)

    lookup_graph = Graph(graph.authors.select("id", "name"), graph.collabs)
    steps = named_path(lookup_graph, paths).withColumn(
        "id", col("id") - col("first_id")
    )
    sorted_steps = sort_array(collect_list(struct("step", "id", "name")))
    chains = steps.groupBy(*_REQUEST_KEY_COLUMNS, "distance").agg(
        sorted_steps["id"].alias("path"), sorted_steps["name"].alias("chain")
    )
    distances = resolved_requests.select(*_REQUEST_KEY_COLUMNS).join(
        chains, _REQUEST_KEY_COLUMNS, "left"
    )
    evidence = path_evidence(lookup_graph, paths.select(*_REQUEST_KEY_COLUMNS, "path"))
    return HarvestDistances(
        write_table(distances, f"{root}/distances"),
        write_table(evidence, f"{root}/evidence"),
    )


def _union_harvest_graphs(graphs: Graph) -> Graph:
    """Combine all harvest graphs into one id space, offsetting each harvest's ids by its `first_id`."""
    authors = with_row_index(graphs.authors, "vertex", ["harvest_id", "id"])
    authors = materialize(
        authors.selectExpr(
            "harvest_id", "vertex - id AS first_id", "vertex AS id", "name"
        )
    )
    id_offsets = materialize(
        authors.where(col("id") == col("first_id")).select("harvest_id", "first_id")
    )
    endpoints = (
        (col(endpoint) + col("first_id")).alias(endpoint)
        for endpoint in ("src", "dest")
    )
    return Graph(
        authors,
        materialize(
            graphs.collabs.join(id_offsets, "harvest_id").select(
                *endpoints, "paper_id", "title"
            )
        ),
    )
