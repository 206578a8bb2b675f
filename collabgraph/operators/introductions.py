"""Link prediction candidates from common non-hub co-authors, counted without shuffling individual pairs.

Each neighbour list (`circle`) is sent to all of its members, and each member's candidates are aggregated within one
task. Two optimizations keep these messages small:

* The k members of a near-clique (`team`) would exchange k**3 ids that they are all linked to. These are omitted.
* The candidate attributes needed downstream are encoded in the message as one small number, `trait`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_min,
    array_remove,
    arrays_zip,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from collabgraph.operators.circles import NeighbourhoodIndex, neighbour_weight
from collabgraph.operators.partitioning import repartition_by_row_count
from collabgraph.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)

# Neighbour list size above which team detection runs, and minimum team size. Neither affects results.
LARGE_CIRCLE, MIN_TEAM = 12, 6
# One neighbour list's messages are split into chunks of about this many ids, which may go to different tasks.
PIECE_NAMES = 100_000
# This many ids in a message's arrays use about as much memory as one row in an aggregation.
_NAMES_PER_ROW = 8


def find_link_candidates(
    index: NeighbourhoodIndex, traits: DataFrame
) -> list[DataFrame]:
    """Find unlinked (`id`, `candidate`) pairs with a common non-hub co-author, as differently partitioned DataFrames.

    `shared` counts those co-authors, and `share` sums their `neighbour_weight`. `traits` must have a `trait` for every
    linked `id`. Each pair gets the candidate's value as `trait` and that of `id` as `own_trait`.
    """
    neighbour_lists, n_message_ids = _lists(index, traits)
    chunks = _split_large_lists(neighbour_lists)
    # Repartition first: a task buffers all its shuffle output, and messages are many times larger than the lists.
    messages = _explode_members(
        repartition_by_row_count(chunks, n_message_ids // _NAMES_PER_ROW, "id", "first")
    )
    # Send each author their own neighbour list with a null `share`, which excludes existing neighbours.
    exclusions = neighbour_lists.select("id", "circle", array().alias("traits"))
    non_hub_messages = (
        index.of_ordinary(messages, "id")
        .where(size("circle") > 0)
        .unionByName(exclusions, allowMissingColumns=True)
    )
    results = [
        _aggregate_candidates(
            repartition_by_row_count(non_hub_messages, n_message_ids // 2, "id")
        )
    ]
    if index.max_hubs:
        # A hub has too many candidates for one task, so they are shuffled.
        hub_messages = index.of_hubs(_explode_members(chunks), "id")
        results.append(
            exclude_linked_pairs(
                _aggregate_candidates(hub_messages),
                index.of_hubs(index.network.arcs, "u"),
            )
        )
    return results


def exclude_linked_pairs(candidates: DataFrame, arcs: DataFrame) -> DataFrame:
    """Drop the `candidates` whose (`id`, `candidate`) pair already appears in `arcs`."""
    return candidates.join(
        arcs.selectExpr("u AS id", "v AS candidate"), ["id", "candidate"], "left_anti"
    )


def _split_large_lists(neighbour_lists: DataFrame) -> DataFrame:
    """Replicate lists with a large message volume into chunks, each covering `length` members from index `first`."""
    degree = size("circle")
    with_length = neighbour_lists.withColumn(
        "length", ceil(degree / ceil(col("n_offered") / PIECE_NAMES)).cast("int")
    )
    return with_length.withColumn(
        "first", explode(sequence(lit(1), degree, "length"))
    ).drop("n_offered")


def _explode_members(chunks: DataFrame) -> DataFrame:
    """Explode `chunks` into one message per member `id`, with candidates (`circle`), `traits` and weight (`share`)."""
    members = F.slice(arrays_zip("circle", "traits", "mates"), "first", "length")
    return chunks.select("*", inline(members).alias("to", "own_trait", "mate")).select(
        col("to").alias("id"),
        "own_trait",
        when(col("mate"), col("strangers")).otherwise(col("circle")).alias("circle"),
        when(col("mate"), col("strangers_traits"))
        .otherwise(col("traits"))
        .alias("traits"),
        neighbour_weight(size("circle")).alias("share"),
    )


def _aggregate_candidates(messages: DataFrame) -> DataFrame:
    exploded_candidates = inline(arrays_zip("circle", "traits")).alias(
        "candidate", "trait"
    )
    return (
        messages.select("id", "own_trait", "share", exploded_candidates)
        .where(col("id") != col("candidate"))
        .groupBy("id", "candidate")
        .agg(
            count("*").alias("shared"),
            F.sum("share").alias("share"),
            *(F.max(name).alias(name) for name in ("own_trait", "trait")),
            bool_or(isnull("share")).alias("linked"),
        )
        .where(~col("linked"))
        .drop("linked")
    )


def _lists(index: NeighbourhoodIndex, traits: DataFrame) -> tuple[DataFrame, int]:
    """Return each non-hub `id`'s `circle`, `traits` and `n_offered` (ids in its messages), and the total `n_offered`.

    `mates` flags the neighbours in the same team as `id`. They receive only `strangers`, the neighbours that are not
    linked to the whole team.
    """
    teams, linked_teams = _find_teams(index)
    members = (
        traits.join(teams, "id", "left")
        .join(linked_teams, "id", "left")
        .toDF("member", "trait", "theirs", "known_to")
    )
    arcs = index.lists.join(teams, "id", "left").select(
        "id", "team", explode("circle").alias("member")
    )
    arcs = arcs.join(materialize(members), "member").select(
        "id",
        "member",
        "trait",
        array_contains("known_to", col("team")).eqNullSafe(True).alias("known"),
        (col("team") == col("theirs")).eqNullSafe(True).alias("mate"),
    )
    member_struct = struct("member", "trait", "known", "mate")
    aggregated = (
        repartition_by_row_count(arcs, 2 * index.network.n_links, "id")
        .groupBy("id")
        .agg(sort_array(collect_list(member_struct)).alias("members"))
        .withColumn("others", F.filter("members", lambda member: ~member.known))
        .select(
            "id",
            "members.member",
            "members.trait",
            "members.mate",
            "others.member",
            "others.trait",
        )
        .toDF("id", "circle", "traits", "mates", "strangers", "strangers_traits")
    )
    degree = size("circle").cast("long")
    n_teammates = size(array_remove("mates", False)).cast("long")
    with_counts = aggregated.withColumn(
        "n_offered",
        n_teammates * size("strangers") + (degree - n_teammates + 1) * degree,
    )
    neighbour_lists, metrics = materialize_with_metrics(
        with_counts, n_offered=zeroifnull(F.sum("n_offered"))
    )
    return neighbour_lists, metrics.n_offered


def _find_teams(index: NeighbourhoodIndex) -> tuple[DataFrame, DataFrame]:
    """Return the `team` assignments and, per non-hub `id`, the teams that it is fully linked to (`known_to`).

    Neighbourhoods with the same MinHash under two hash functions are likely near-duplicates, and form a team.
    """

    def min_hash(seed: int) -> Column:
        return array_min(
            transform("closed", lambda member: xxhash64(lit(seed), member))
        )

    large_lists = index.lists.where(size("circle") > LARGE_CIRCLE)
    large_lists = large_lists.withColumn("closed", array_append("circle", col("id")))
    large_lists = large_lists.withColumn("team", xxhash64(min_hash(0), min_hash(1)))
    large_lists = large_lists.join(
        _stored(large_lists.groupBy("team").count().where(col("count") >= MIN_TEAM)),
        "team",
    )
    members = index.of_ordinary(
        large_lists.select("team", "count", explode("closed").alias("id")), "id"
    )
    fully_linked = (
        members.groupBy("team", "id")
        .agg((count("*") == F.max("count")).alias("to_all"))
        .where("to_all")
    )
    return _stored(large_lists.select("id", "team")), fully_linked.groupBy("id").agg(
        collect_list("team").alias("known_to")
    )


def _stored(df: DataFrame) -> DataFrame:
    materialized, metrics = materialize_with_metrics(df)
    return broadcast_if_small(materialized, metrics.n_rows)
