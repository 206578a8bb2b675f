"""Breadth-first search, one Spark step per level.

Links are undirected, so the neighbours of a level lie in that level, the previous one or the next. A step
therefore needs only the last two levels to identify unvisited vertices, regardless of the size of the visited set.
Those levels go through the same aggregation that merges incoming messages, so each step takes one join and one
shuffle.
"""

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    count_if,
    desc,
    element_at,
    explode,
    floor,
    lit,
    posexplode,
    sequence,
    when,
    zeroifnull,
)

from collabgraph.graph import Graph
from collabgraph.operators.frames import union_all
from collabgraph.operators.network import Network
from collabgraph.operators.ordering import with_row_index
from collabgraph.scratch import checkpoint_with_metrics, materialize

WORD_BITS = 64


class _ExpansionRule(NamedTuple):
    """Defines how to compute the next BFS level.

    Incoming messages are grouped by `key` together with the last two levels, whose rows hold only the key and the
    visited markers in `marks`. The `reached` aggregates produce one row per group, which is then filtered by `is_new`.
    """

    key: list[str]
    marks: dict[str, Column]
    reached: dict[str, Column]
    is_new: Column
    repeats_ok: bool = True


def breadth_first_search(
    network: Network,
    seeds: DataFrame,
    max_depth: int | None = None,
    paths: bool = False,
) -> DataFrame:
    """Return every vertex within `max_depth` hops of the `id`s in `seeds`, with its `distance` and `parent_id`.

    Other columns of `seeds` identify the search; seeds with equal values form one multi-source search. The parent
    is the neighbour with the lowest id in the previous level. With `paths`, each vertex also gets its
    lexicographically smallest shortest `path`, and the parent is its predecessor on that path.
    """
    key_cols = ["id", *(name for name in seeds.columns if name != "id")]
    initial_cols = {"distance": lit(0), "parent_id": lit(None).cast("long")}
    aggregates = {"distance": _distance_if_unvisited(), "parent_id": F.min("sender")}
    if paths:
        initial_cols["path"] = array("id")
        aggregates |= {
            "parent_id": element_at(F.min("path"), -1),
            "path": array_append(F.min("path"), col("id")),
        }
    rule = _ExpansionRule(
        key_cols,
        {"seen": lit(True)},
        aggregates,
        is_new=col("distance").isNotNull(),
        repeats_ok=not paths,
    )
    return _stored(
        _levels(
            network,
            seeds.select(*key_cols).distinct().withColumns(initial_cols),
            rule,
            max_depth,
        )
    )


def bit_parallel_bfs(
    network: Network,
    seeds: DataFrame,
    max_depth: Column | int | None = None,
    words_per_row: int = 1,
) -> DataFrame:
    """Compute distances from many sources, packing 64 sources into each bitmask word.

    `seeds` assigns each source `id` a 0-based `slot`. A result row (`word`, `id`, `distance`, `bits`) means that
    the sources in slots 64 * `word` + b, for each set bit b, are at that distance from `id`. Sources in different
    components may share a slot. Other columns of `seeds` are passed through. When most sources reach most
    vertices, a higher `words_per_row` is cheaper to shuffle than one row per word.
    """
    passthrough_cols = seeds.drop("slot").columns
    key_cols = [*passthrough_cols, "first_word"]
    lane_cols = [f"bits_{lane}" for lane in range(words_per_row)]
    word_index = floor(col("slot") / WORD_BITS)
    bitmask = call_function(
        "shiftleft", lit(1).cast("long"), (col("slot") % WORD_BITS).cast("int")
    )
    initial_cols = {
        "first_word": word_index - word_index % words_per_row,
        "distance": lit(0),
    }
    aggregates = {"distance": F.min("distance") + 1}
    for lane, name in enumerate(lane_cols):
        initial_cols[name] = when(
            word_index % words_per_row == lane, bitmask
        ).otherwise(0)
        aggregates[name] = bit_or(name).bitwiseAND(
            bitwise_not(zeroifnull(bit_or(f"seen_{name}")))
        )
    seen_masks = {f"seen_{name}": col(name) for name in lane_cols}
    rule = _ExpansionRule(
        key_cols,
        seen_masks,
        aggregates,
        is_new=reduce(operator.or_, (col(name) != 0 for name in lane_cols)),
    )
    return (
        _levels(network, seeds.withColumns(initial_cols).drop("slot"), rule, max_depth)
        .select("*", posexplode(array(*lane_cols)).alias("lane", "bits"))
        .where(col("bits") != 0)
        .select(
            *passthrough_cols,
            (col("first_word") + col("lane")).alias("word"),
            "distance",
            "bits",
        )
    )


def explode_slots(bitmasks: DataFrame) -> DataFrame:
    """Explode each (`word`, `bits`) row into one row per set bit, with the corresponding `slot`."""
    bits = bitmasks.withColumn("bit", explode(sequence(lit(0), lit(WORD_BITS - 1))))
    slots = bits.where(bit_get("bits", "bit") == 1).withColumn(
        "slot", col("word") * WORD_BITS + col("bit")
    )
    return slots.drop("word", "bits", "bit")


def distances_via(
    network: Network, seeds: DataFrame, pairs: DataFrame, max_depth: int | None = None
) -> DataFrame:
    """Return the shortest `distance` for `pairs` (`id_1`, `id_2`) via any of the `seeds` (see `bit_parallel_bfs`)."""
    seed_distances = _stored(
        bit_parallel_bfs(network, seeds, max_depth).select(
            "word", "id", "distance", "bits"
        )
    )
    return (
        pairs.select("id_1", "id_2")
        .join(seed_distances.toDF("word", "id_1", "distance_1", "bits_1"), "id_1")
        .join(
            seed_distances.toDF("word", "id_2", "distance_2", "bits_2"),
            ["id_2", "word"],
        )
        .where(col("bits_1").bitwiseAND(col("bits_2")) != 0)
        .groupBy("id_1", "id_2")
        .agg(F.min(col("distance_1") + col("distance_2")).alias("distance"))
    )


def search_trees(graph: Graph, sources: DataFrame, max_depth: int = 3) -> DataFrame:
    """Return the BFS tree of each known `id` in `sources`: `source_id`, `id`, `distance`, `parent_id`, `path`."""
    seeds = graph.ids(among=sources).select(col("id").alias("source_id"), "id")
    trees = breadth_first_search(graph.network, seeds, max_depth, paths=True)
    return trees.select("source_id", "id", "distance", "parent_id", "path")


def collaboration_numbers(graph: Graph) -> DataFrame:
    """Return every id's `distance` from the highest-degree author, with its lowest-id BFS parent as `via_id`."""
    root = (
        graph.network.degrees.orderBy(desc("degree"), "id")
        if graph.network.n_links
        else graph.ids().orderBy("id")
    )
    visited = breadth_first_search(graph.network, root.limit(1).select("id"))
    return (
        graph.ids().join(visited, "id", "left").withColumnRenamed("parent_id", "via_id")
    )


def reach_profiles(graph: Graph, sources: DataFrame) -> DataFrame:
    """Count the vertices at (`n_at`) and within (`n_within`) each `distance` of each known `id` in `sources`."""
    seeds = with_row_index(graph.ids(among=sources), "slot", ["id"])
    bitmask_counts = (
        bit_parallel_bfs(graph.network, seeds)
        .groupBy("word", "distance", "bits")
        .agg(count("*").alias("n_ids"))
    )
    counts = (
        explode_slots(bitmask_counts)
        .groupBy("slot", "distance")
        .agg(F.sum("n_ids").alias("n_at"))
    )
    running_total = F.sum("n_at").over(Window.partitionBy("slot").orderBy("distance"))
    sources = seeds.withColumnRenamed("id", "source_id")
    return sources.join(
        materialize(counts.withColumn("n_within", running_total)), "slot"
    ).drop("slot")


def _distance_if_unvisited() -> Column:
    return when(F.max("seen").isNull(), F.min("distance") + 1)


def _levels(
    network: Network,
    seeds: DataFrame,
    rule: _ExpansionRule,
    max_depth: Column | int | None,
) -> DataFrame:
    """Run BFS from `seeds` and return the union of all levels."""
    aggregates = [value.alias(name) for name, value in rule.reached.items()]
    visited_cols = [
        *rule.key,
        *(value.alias(name) for name, value in rule.marks.items()),
    ]
    can_expand = lit(True) if max_depth is None else col("distance") < max_depth
    level, stats = checkpoint_with_metrics(seeds, growing=count_if(can_expand))
    levels = [level]
    recent_levels = [level.select(*visited_cols)]
    while stats.growing:
        messages = network.send(level.where(can_expand), stats.growing, rule.repeats_ok)
        merged = (
            union_all([messages, *recent_levels]).groupBy(*rule.key).agg(*aggregates)
        )
        level, stats = checkpoint_with_metrics(
            merged.where(rule.is_new), growing=count_if(can_expand)
        )
        levels.append(level)
        recent_levels = [recent_levels[-1], level.select(*visited_cols)]
    return union_all(levels)


def _stored(levels: DataFrame) -> DataFrame:
    return materialize(levels.hint("rebalance"))
