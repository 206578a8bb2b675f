"""Connected components by graph contraction.

In each step, every vertex follows minimum-neighbour pointers and is labelled with the id of the vertex it reaches.
Edges are relabelled to match, and the resulting self-loops are dropped. The graph shrinks by at least a constant
factor, so the number of steps is logarithmic in its size regardless of diameter, and all but the first are cheap.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from collabgraph.graph import Graph, next_id
from collabgraph.operators.build import encode_bylines, find_new_authors
from collabgraph.operators.frames import with_group_totals
from collabgraph.operators.lookup import build_name_index
from collabgraph.operators.network import Network, symmetrize, distinct_links
from collabgraph.scratch import discard, materialize, materialize_with_metrics

# Ids are assigned by first appearance, so low ids tend to have high degree and id order contracts real graphs in a
# few steps. Later steps order by hash, so convergence does not depend on how the vertices are numbered.
_ID_ORDERED_STEPS = 3
_POINTER_JUMPS = 2


def component_labels(links: DataFrame) -> DataFrame:
    """Return `id` and component `label` for each endpoint in `links` (`u`, `v`), which must be materialized."""
    mappings = []
    while True:
        mapping = _propagate_min_labels(links, step=len(mappings))
        relabelled = links.join(mapping.toDF("u", "src"), "u").join(
            mapping.toDF("v", "dest"), "v"
        )
        contracted, stats = materialize_with_metrics(distinct_links(relabelled))
        if mappings:
            discard(links)
        links = contracted
        if not stats.n_rows:
            break
        mappings.append(mapping)
    labels = mapping
    for previous_mapping in reversed(mappings):
        labels = _compose_label_mappings(previous_mapping, labels)
    return materialize(labels) if mappings else labels


def find_connected_components(network: Network) -> DataFrame:
    """Return `id`, `component_id` (the lowest member id) and `component_size` for each non-isolated vertex."""
    labels = component_labels(network.links.select("u", "v"))
    components = with_group_totals(
        labels, "label", component_id=(F.min, "id"), component_size=(F.sum, lit(1))
    )
    return components.drop("label")


def find_components_with_degrees(network: Network) -> DataFrame:
    """Join each vertex's `degree` to the output of `find_connected_components` and materialize the result."""
    return materialize(find_connected_components(network).join(network.degrees, "id"))


def find_graph_components(graph: Graph) -> DataFrame:
    """Return the connected component of every id in `graph`. Isolated vertices form singleton components."""
    singleton_defaults = {
        "component_id": coalesce("component_id", "id"),
        "component_size": coalesce("component_size", lit(1)),
    }
    return (
        graph.ids()
        .join(find_connected_components(graph.network), "id", "left")
        .withColumns(singleton_defaults)
    )


def compute_component_merges(
    components: DataFrame, authors: DataFrame, papers: DataFrame
) -> DataFrame:
    """Compute how incoming `papers` merge the existing `components`, as returned by `find_graph_components`.

    Returns one row per existing component: `size_before`, the lowest existing id in its merged component
    (`merged_id`) and `size_after`, which includes new authors. Each existing component is treated as a single vertex,
    so no stored edges are read.
    """
    # New authors get ids above all existing ones, so they are never the minimum of a group with an existing id.
    new_authors = find_new_authors(papers, authors, next_id(components))
    existing_authors = (
        build_name_index(authors)
        .join(components, "id")
        .select("name", col("component_id").alias("id"))
    )
    bylines = encode_bylines(
        papers, materialize(existing_authors.unionByName(new_authors))
    )
    # A star over each paper's authors gives the same connectivity as a full clique.
    star_edges = bylines.select(
        array_min("byline").alias("src"), explode("byline").alias("dest")
    )
    labels = component_labels(materialize(distinct_links(star_edges)))

    roots = components.where(col("id") == col("component_id")).withColumnRenamed(
        "component_size", "size_before"
    )
    vertices = materialize(
        roots.join(labels, "id", "full").withColumn("label", coalesce("label", "id"))
    )
    size = coalesce("size_before", lit(1))
    merged = with_group_totals(
        vertices, "label", merged_id=(F.min, "id"), size_after=(F.sum, size)
    )
    return merged.select(
        "component_id", "size_before", "merged_id", "size_after"
    ).dropna()


def _propagate_min_labels(links: DataFrame, step: int) -> DataFrame:
    """Return each vertex's `id` and `label`, the vertex reached by following a few minimum-neighbour pointers."""

    def sort_key(vertex: Column) -> Column:
        return vertex if step < _ID_ORDERED_STEPS else xxhash64(lit(step), vertex)

    u, v = col("u"), col("v")
    min_vertex = when(sort_key(v) < sort_key(u), v).otherwise(u)
    min_labels = materialize(
        symmetrize(links)
        .groupBy(u.alias("id"))
        .agg(min_by(min_vertex, sort_key(min_vertex)).alias("label"))
    )
    labels = min_labels
    for _ in range(_POINTER_JUMPS):
        labels = _compose_label_mappings(labels, min_labels)
    labels = materialize(labels)
    discard(min_labels)
    return labels


def _compose_label_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Apply the `first` label mapping, then the `second`. Labels missing from `second` are left unchanged."""
    joined = first.join(second.toDF("label", "next"), "label", "left")
    return joined.select("id", coalesce("next", "label").alias("label"))
