"""Co-author adjacency lists for local neighbourhood queries over large numbers of vertex pairs."""

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    col,
    collect_list,
    count,
    floor,
    lit,
    map_from_arrays,
    map_from_entries,
    map_keys,
    map_values,
    map_zip_with,
    nvl2,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from collabgraph.operators.frames import evaluate_once
from collabgraph.operators.network import Network
from collabgraph.operators.partitioning import (
    repartition_by_row_count,
    repartition_fixed,
)
from collabgraph.scratch import broadcast_if_small, materialize

# Weights are summed as fixed-point integers so that summation order cannot affect ties.
_FIXED_POINT_SCALE = 2**32


def neighbour_weight(degree: Column) -> Column:
    """Return a common neighbour's weight, 1/degree, in fixed point. Convert it with `weight_to_closeness`."""
    return floor(_FIXED_POINT_SCALE / degree)


def sum_neighbour_weights(neighbours: Column | str) -> Column:
    return aggregate(
        neighbours, lit(0).cast("long"), lambda acc, neighbour: acc + neighbour.share
    )


def weight_to_closeness(weight: Column) -> Column:
    return weight / _FIXED_POINT_SCALE


class NeighbourhoodIndex:
    """Adjacency index that handles a network's hub and non-hub vertices separately.

    A hub has more than `max_size` neighbours. The default is the square root of the number of arcs, which also keeps
    the number of hubs below `max_size`. Adjacency lists are collected only for non-hub vertices.
    Queries involving a hub use joins instead, so results are exact in both cases.
    """

    def __init__(self, network: Network, max_size: int | None = None):
        self.network = network
        self.max_size = (
            math.isqrt(2 * network.n_links) if max_size is None else max_size
        )
        self.hubs = network.degrees.where(col("degree") > self.max_size)
        # Degrees sum to the number of arcs, which bounds the number of hubs without running a count.
        self.max_hubs = (
            2 * network.n_links // (self.max_size + 1)
            if network.max_degree > self.max_size
            else 0
        )

    def of_hubs(self, df: DataFrame, id_col: str) -> DataFrame:
        """Filter `df` to rows where `id_col` is a hub."""
        return df.join(self._hub_ids(id_col), id_col, "left_semi")

    def of_ordinary(self, df: DataFrame, id_col: str) -> DataFrame:
        """Filter `df` to rows where `id_col` is not a hub."""
        return (
            df.join(self._hub_ids(id_col), id_col, "left_anti") if self.max_hubs else df
        )

    @cached_property
    def lists(self) -> DataFrame:
        """The `id` and sorted adjacency list (`circle`) of every non-hub vertex."""
        # Repartition first: collecting the lists sorts all arcs in a task, and input partitions can be any size.
        arcs = self.of_ordinary(self.network.arcs, "u")
        return _collect_adjacency_lists(
            repartition_by_row_count(arcs, 2 * self.network.n_links, "u"),
            col("v"),
            "circle",
        )

    @cached_property
    def signatures(self) -> DataFrame:
        """The `id` of every vertex adjacent to a hub, with those `hubs` as a sorted array of (`id`, `share`) structs."""
        arcs_to_hubs = self.network.arcs.join(
            broadcast_if_small(self.hubs.toDF("v", "degree"), self.max_hubs), "v"
        )
        return _collect_adjacency_lists(
            arcs_to_hubs,
            struct(
                col("v").alias("id"), neighbour_weight(col("degree")).alias("share")
            ),
            "hubs",
        )

    def side_by_side(self, pairs: DataFrame) -> DataFrame:
        """Join adjacency lists `circle_1` and `circle_2` onto `pairs` (`id_1`, `id_2`), dropping pairs with a hub."""
        for side in (1, 2):
            pairs = self.of_ordinary(pairs, f"id_{side}")
        left_lists, right_lists = (
            self.lists.toDF(f"id_{side}", f"circle_{side}") for side in (1, 2)
        )
        return (
            repartition_fixed(pairs).join(left_lists, "id_1").join(right_lists, "id_2")
        )

    def shared_neighbours(self, pairs: DataFrame) -> DataFrame:
        """Count the common neighbours (`shared`) of distinct `pairs` (`id_1`, `id_2`), dropping pairs with none."""
        overlap = evaluate_once(size(array_intersect("circle_1", "circle_2")))
        counts = (
            self.side_by_side(pairs)
            .select(*pairs.columns, overlap.alias("shared"))
            .where(col("shared") > 0)
        )
        if not self.max_hubs:
            return counts
        return counts.union(
            self._common_with_hubs(pairs).groupBy(*pairs.columns).count()
        )

    def ties(self, pairs: DataFrame) -> DataFrame:
        """Return `shared_neighbours` plus `closeness`, the sum of 1/degree over them (resource allocation index)."""
        weights = self.network.degrees.select(
            col("id").alias("v"), neighbour_weight(col("degree")).alias("share")
        )
        grouped_arcs = (
            self.of_ordinary(self.network.arcs, "u")
            .join(weights, "v")
            .groupBy(col("u").alias("id_2"))
        )
        weight_maps = grouped_arcs.agg(
            map_from_entries(collect_list(struct("v", "share"))).alias("shares")
        )
        non_hub_pairs = repartition_fixed(
            self.of_ordinary(self.of_ordinary(pairs, "id_1"), "id_2"), "id_1"
        )
        # Sum weights within each row instead of exploding, as authors on overlapping teams share many neighbours.
        common_weights = map_zip_with(
            map_from_arrays("common", "common"),
            "shares",
            lambda _, v, weight: nvl2(v, weight, v),
        )
        total_weight = aggregate(
            map_values(common_weights),
            lit(0).cast("long"),
            lambda acc, x: acc + zeroifnull(x),
        )
        scored_pairs = (
            non_hub_pairs.join(self.lists.toDF("id_1", "circle"), "id_1")
            .join(weight_maps, "id_2")
            .withColumn(
                "common", evaluate_once(array_intersect("circle", map_keys("shares")))
            )
            .where(size("common") > 0)
            .select(
                *pairs.columns,
                size("common").cast("long").alias("shared"),
                total_weight.alias("share"),
            )
        )
        if self.max_hubs:
            grouped_hub_pairs = (
                self._common_with_hubs(pairs).join(weights, "v").groupBy(*pairs.columns)
            )
            scored_pairs = scored_pairs.union(
                grouped_hub_pairs.agg(count("*"), F.sum("share"))
            )
        return scored_pairs.select(
            *pairs.columns,
            "shared",
            weight_to_closeness(col("share")).alias("closeness"),
        )

    def _common_with_hubs(self, pairs: DataFrame) -> DataFrame:
        """Find common neighbours by semi-joining the lower-degree endpoint's neighbours against the hub's."""
        with_degrees = pairs
        for side in (1, 2):
            hub_degrees = broadcast_if_small(
                self.hubs.toDF(f"id_{side}", f"_hub_size_{side}"), self.max_hubs
            )
            with_degrees = with_degrees.join(hub_degrees, f"id_{side}", "left")
        first_has_lower_degree = zeroifnull("_hub_size_1") < zeroifnull("_hub_size_2")
        endpoints = when(first_has_lower_degree, array("id_1", "id_2")).otherwise(
            array("id_2", "id_1")
        )
        hub_pairs = with_degrees.dropna("all", subset=["_hub_size_1", "_hub_size_2"])
        oriented_pairs = hub_pairs.select(
            *pairs.columns, endpoints[0].alias("u"), endpoints[1].alias("_hub")
        )
        arcs = self.network.arcs.select("u", "v")
        return (
            oriented_pairs.join(arcs, "u")
            .join(
                self.of_hubs(arcs.toDF("_hub", "v"), "_hub"), ["_hub", "v"], "left_semi"
            )
            .select(*pairs.columns, "v")
        )

    def _hub_ids(self, id_col: str) -> DataFrame:
        return broadcast_if_small(
            self.hubs.select(col("id").alias(id_col)), self.max_hubs
        )


def _collect_adjacency_lists(
    arcs: DataFrame, element: Column, output_col: str
) -> DataFrame:
    return materialize(
        arcs.groupBy(col("u").alias("id")).agg(
            sort_array(collect_list(element)).alias(output_col)
        )
    )
