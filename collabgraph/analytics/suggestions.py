"""Exact top-N co-author recommendations among two-hop neighbours. Results do not depend on the hub threshold.

Enumerating all pairs connected through a hub is quadratic in its degree. This can be avoided because the hubs two
vertices share depend only on their signatures, the sets of hubs they are linked to. Candidates have two sources:

* pairs with a common non-hub co-author, which are enumerated and then have their shared hubs added to the score;
* for all other pairs, shortlists just long enough to leave `n` after excluding the query vertex and its existing
  co-authors. Each subset of a short signature has a shortlist, so short signatures are never compared pairwise.

Long signatures have too many subsets, so they are compared with the others in a tiled join. A vertex is pruned from
the hub search if even a candidate sharing all its hubs could not enter its current top `n`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_min,
    array_size,
    col,
    desc,
    explode,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)

from collabgraph.functions.sets import non_empty_subsets
from collabgraph.operators.circles import (
    NeighbourhoodIndex,
    weight_to_closeness,
    sum_neighbour_weights,
)
from collabgraph.operators.frames import evaluate_once, union_all
from collabgraph.operators.introductions import (
    find_link_candidates,
    exclude_linked_pairs,
)
from collabgraph.operators.ordering import top_n_per_group, with_row_index
from collabgraph.operators.pairing import tiled_join
from collabgraph.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)

SHORT_SIGNATURE = 6


def suggest_coauthors(
    circles: NeighbourhoodIndex,
    n: int = 5,
    tie: Column | None = None,
    appeal: DataFrame | None = None,
) -> DataFrame:
    """Return the top `n` candidates per `id` by `score`, then lowest `candidate` id, with `shared` and rank (`place`).

    The score is the tie strength expression `tie` (by default `shared`, the number of common co-authors), plus a
    per-candidate bias from the optional `appeal` table (`candidate`, `appeal`). `tie` may also use `closeness`, the
    sum of 1/degree over the common co-authors. It must be non-decreasing in both `shared` and `closeness`.
    """
    score = (col("shared") if tie is None else tie) + col("appeal")

    def with_appeal(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("appeal", lit(0))
            if appeal is None
            else df.join(appeal, "candidate")
        )

    def select_top_n(df: DataFrame) -> DataFrame:
        return top_n_per_group(
            df.select("id", "candidate", "shared", "score"),
            ["id"],
            n,
            desc("score"),
            "candidate",
        )

    all_candidates = circles.network.degrees.select(col("id").alias("candidate"))
    two_hop_parts = _generate_two_hop_candidates(
        circles, with_appeal(all_candidates) if appeal is None else appeal
    )
    top_candidates = union_all(
        select_top_n(part.withColumn("score", score)) for part in two_hop_parts
    )
    if not circles.max_hubs:
        return top_candidates
    top_candidates = materialize(top_candidates)
    hub_candidates = with_appeal(
        circles.signatures.withColumnRenamed("id", "candidate")
    )
    max_appeal = 0 if appeal is None else hub_candidates.agg(F.max("appeal")).first()[0]
    score_thresholds = top_candidates.where(col("place") == n).select(
        "id", col("score").alias("to_beat")
    )
    query_vertices = (
        _with_hub_only_scores(circles.signatures, "hubs")
        .withColumn("appeal", lit(max_appeal))
        .join(score_thresholds, "id", "left")
        .where(col("to_beat").isNull() | (score >= col("to_beat")))
        .join(circles.network.degrees, "id")
        .select("id", "hubs", (col("degree") + n + 1).alias("need"))
    )
    query_vertices, stats = materialize_with_metrics(query_vertices)
    query_ids = broadcast_if_small(query_vertices.select("id"), stats.n_rows)
    query_arcs = circles.network.arcs.join(query_ids.toDF("u"), "u", "left_semi")
    top_hub_candidates = select_top_n(
        exclude_linked_pairs(
            _select_top_hub_candidates(query_vertices, hub_candidates, score),
            query_arcs,
        )
    )
    to_rerank, unchanged = (
        top_candidates.join(query_ids, "id", how) for how in ("left_semi", "left_anti")
    )
    # Keep the maximum score: the hub-only score underestimates candidates that also share a non-hub co-author.
    return unchanged.union(
        select_top_n(_deduplicate_candidates(to_rerank.union(top_hub_candidates), "id"))
    )


def _generate_two_hop_candidates(
    circles: NeighbourhoodIndex, appeal: DataFrame
) -> list[DataFrame]:
    """Return the results of `find_link_candidates` with each candidate's `appeal` and shared hub scores added."""
    appeal = appeal.select(
        col("candidate").alias("id"), "appeal", lit(True).alias("eligible")
    )
    vertices = circles.network.degrees.join(appeal, "id", "left").join(
        circles.signatures, "id", "left"
    )
    vertices = materialize(
        vertices.select("id", struct("eligible", "appeal", "hubs").alias("profile"))
    )
    # Many vertices have the same appeal and hubs, so the distinct profiles are usually small enough to broadcast.
    indexed_profiles = with_row_index(
        vertices.select("profile").distinct(), "trait", ["profile"]
    )
    profiles, stats = materialize_with_metrics(
        indexed_profiles.withColumn("trait", col("trait").cast("int")),
        n_hubs=zeroifnull(F.sum(array_size("profile.hubs"))),
    )
    profiles = broadcast_if_small(profiles, stats.n_rows + stats.n_hubs)
    parts = find_link_candidates(
        circles, vertices.join(profiles, "profile").select("id", "trait")
    )
    return [_add_shared_hub_scores(part, profiles) for part in parts]


def _add_shared_hub_scores(pair_counts: DataFrame, profiles: DataFrame) -> DataFrame:
    source_profiles = profiles.select("trait", "profile.hubs").toDF("own_trait", "hubs")
    candidate_profiles = profiles.where("profile.eligible").selectExpr(
        "trait", "profile.appeal", "profile.hubs.id AS theirs"
    )
    shared_hubs = F.filter("hubs", lambda hub: array_contains("theirs", hub.id))
    joined = (
        pair_counts.join(candidate_profiles, "trait")
        .join(source_profiles, "own_trait")
        .withColumn("both", evaluate_once(shared_hubs))
    )
    return joined.select(
        "id",
        "candidate",
        "appeal",
        (col("shared") + zeroifnull(array_size("both"))).alias("shared"),
        weight_to_closeness(
            col("share") + zeroifnull(sum_neighbour_weights("both"))
        ).alias("closeness"),
    )


def _select_top_hub_candidates(
    query_vertices: DataFrame, candidates: DataFrame, score: Column
) -> DataFrame:
    """Return up to `need` top `candidates` for each query vertex, scored on shared hubs only.

    A `pool` is a set of hubs. It groups the candidates whose short signature contains it or whose long one equals it.
    """
    is_short = size("hubs") <= SHORT_SIGNATURE
    pools = explode(
        when(is_short, non_empty_subsets("hubs")).otherwise(array("hubs"))
    ).alias("pool")
    pool_members = candidates.select(
        "candidate", "appeal", (-col("appeal")).alias("order"), pools
    )
    pool_members = materialize(
        with_row_index(pool_members, "rank", ["order", "candidate"], ["pool"])
    )
    pool_sizes = materialize(
        pool_members.groupBy("pool").agg(F.count("*").alias("size"))
    )

    query_signatures = materialize(
        query_vertices.groupBy("hubs").agg(F.max("need").alias("need"))
    )
    candidate_signatures = materialize(candidates.select("hubs").distinct())
    pool_matches = [
        query_signatures.where(is_short).select("*", pools),
        _find_overlapping_signatures(
            query_signatures.where(is_short), candidate_signatures.where(~is_short)
        ),
        _find_overlapping_signatures(
            query_signatures.where(~is_short), candidate_signatures
        ),
    ]
    scored = (
        _with_hub_only_scores(
            union_all(pool_matches).withColumn("both", array_intersect("hubs", "pool")),
            "both",
        )
        .join(pool_sizes, "pool")
        .withColumn("rank", _explode_range(least("need", "size")))
        .join(pool_members, ["pool", "rank"])
        .withColumn("score", score)
    )
    scored = _deduplicate_candidates(scored, "hubs").withColumn("order", -col("score"))
    shortlists = with_row_index(scored, "position", ["order", "candidate"], ["hubs"])
    requested_positions = query_vertices.select(
        "id", "hubs", _explode_range(col("need")).alias("position")
    )
    return requested_positions.join(shortlists, ["hubs", "position"]).where(
        col("id") != col("candidate")
    )


def _find_overlapping_signatures(
    queries: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Pair each query signature with every candidate signature (as `pool`) that shares a hub with it."""
    queries, candidates = (
        df.withColumn("hub", explode("hubs.id")) for df in (queries, candidates)
    )
    joined = tiled_join(queries, candidates.withColumnRenamed("hubs", "pool"), "hub")
    return joined.where(
        col("hub") == array_min(array_intersect("hubs.id", "pool.id"))
    ).drop("hub")


def _with_hub_only_scores(df: DataFrame, hubs_col: str) -> DataFrame:
    """Add `shared` and `closeness` for a pair whose only common neighbours are the hubs in `hubs_col`."""
    return df.withColumns(
        {
            "shared": size(hubs_col).cast("long"),
            "closeness": weight_to_closeness(sum_neighbour_weights(hubs_col)),
        }
    )


def _deduplicate_candidates(candidates: DataFrame, group_key: str) -> DataFrame:
    return candidates.groupBy(group_key, "candidate").agg(
        F.max("shared").alias("shared"), F.max("score").alias("score")
    )


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))
