"""Author name disambiguation, so that different people with the same name do not create spurious short paths.

A signature is one name on one paper, and its features are its co-authors and topics. Clusters of signatures merge when
their shared features reach a score threshold. For each of its features, a cluster is compared only with the largest
cluster that has that feature, which avoids pairwise comparison of a name's papers.

Every feature contributes. A co-author's weight scales with the fraction of their own papers written with the name, so
consortium papers carry little weight. No weight depends on papers that have neither name.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    explode,
    floor,
    lag,
    least,
    lit,
    lower,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from collabgraph.analytics.components import component_labels
from collabgraph.functions.dates import utc_year
from collabgraph.graph import Graph
from collabgraph.operators.build import explode_authors
from collabgraph.operators.catalogue import drop_null_elements
from collabgraph.operators.frames import union_all, with_group_totals
from collabgraph.operators.network import symmetrize, distinct_links
from collabgraph.operators.ordering import first_per_group, with_row_index
from collabgraph.operators.pairing import explode_pairs
from collabgraph.scratch import materialize

# The score, in points, needed to merge two clusters. Half of it is enough to assign a singleton to a cluster.
MATCH_SCORE_THRESHOLD = 1_000
SAME_FIELD_SCORE = MATCH_SCORE_THRESHOLD // 2
# A co-author who wrote at least this fraction of their papers with the name is sufficient for a match.
DISCRIMINATIVE_SHARE = 1 / 16


def disambiguate_authors(papers: DataFrame, max_gap_years: int = 5) -> DataFrame:
    """Return one row per paper and author name: `paper_id`, `name`, a `person_id`, and the name's `n_persons`.

    A name's papers are first clustered by co-author. Each cluster may then merge with its highest-scoring match, now
    also counting a shared topic: a category in which the name published with no gap longer than `max_gap_years`.
    A topic alone can assign a singleton, but cannot merge two larger clusters. Most names belong to one person, so
    remaining singletons go to the name's largest cluster, unless they resume a topic after such a gap.
    """
    signatures = materialize(_build_signatures(papers))
    recurring = signatures.where(col("n_papers") > 1)
    features = materialize(
        union_all(
            [
                _build_coauthor_features(recurring),
                _build_topic_features(recurring, max_gap_years),
            ]
        )
    )
    score = col("points")

    singletons = signatures.select(
        "id", "name_id", col("id").alias("person_id"), lit(1).alias("size")
    )
    singleton_features = features.where(score.isNotNull()).select(
        "id", lit(1).alias("size"), "clue", "points"
    )
    clusters = _merged(
        singletons,
        _score_cluster_pairs(singleton_features).where(score >= MATCH_SCORE_THRESHOLD),
    )
    matches = _score_cluster_pairs(_get_cluster_features(clusters, features)).where(
        score
        >= when(col("size") > 1, MATCH_SCORE_THRESHOLD).otherwise(SAME_FIELD_SCORE)
    )
    persons = _merged(
        clusters,
        first_per_group(matches, ["src"], desc("points"), desc("their_size"), "dest"),
    )
    persons = _merge_singleton_clusters(
        persons, features.where(col("spell") > 0).select("id").distinct()
    )

    is_first = (col("id") == col("person_id")).cast("long")
    with_counts = with_group_totals(persons, "name_id", n_persons=(F.sum, is_first))
    return signatures.join(with_counts, "id").select(
        "paper_id", "name", "person_id", "n_persons"
    )


def build_person_graph(papers: DataFrame, persons: DataFrame) -> Graph:
    """Build the graph with one vertex per person from `disambiguate_authors`. Names are not unique, so query by id."""
    bylines = (
        explode_authors(papers, "paper_id")
        .join(persons, ["paper_id", "name"])
        .groupBy("paper_id")
        .agg(
            sort_array(collect_list(struct("place", "person_id")))["person_id"].alias(
                "byline"
            )
        )
        .join(papers.select("paper_id", "title"), "paper_id")
    )
    edges = explode_pairs(bylines, "byline").withColumnsRenamed(
        {"item_1": "src", "item_2": "dest"}
    )
    authors = persons.select(col("person_id").alias("id"), "name").distinct()
    return Graph(authors, edges.select("src", "dest", "paper_id", "title"))


def _build_signatures(papers: DataFrame) -> DataFrame:
    """Return each signature with an `id` in catalogue order, and its name's `name_id` and `n_papers`."""
    signatures = papers.select(
        "seq",
        "paper_id",
        utc_year("published").alias("year"),
        array_distinct(transform(drop_null_elements("categories"), lower)).alias(
            "topics"
        ),
        posexplode(array_distinct("authors")).alias("place", "name"),
    )
    indexed = materialize(with_row_index(signatures, "id", ["seq", "place"]))
    return with_group_totals(
        indexed, "name", name_id=(F.min, "id"), n_papers=(F.sum, lit(1))
    )


def _get_cluster_features(clusters: DataFrame, features: DataFrame) -> DataFrame:
    """Return the distinct features of each cluster, with the cluster's `id` and `size`."""
    cluster_features = features.join(clusters, "id").select(
        col("person_id").alias("id"), "size", "clue", "points"
    )
    return materialize(cluster_features.distinct())


def _score_cluster_pairs(cluster_features: DataFrame) -> DataFrame:
    """Score each cluster `src`, in `points`, against the largest cluster `dest` that has each of its features."""
    with_largest = with_group_totals(
        cluster_features, "clue", leader=(F.max, struct("size", "id"))
    )
    pairs = with_largest.where(col("id") != col("leader.id")).groupBy(
        "id", "size", "leader.id", "leader.size"
    )
    topic_score = when(
        count_if(col("points").isNull()) > 0, SAME_FIELD_SCORE
    ).otherwise(0)
    return pairs.agg(zeroifnull(F.sum("points")) + topic_score).toDF(
        "src", "size", "dest", "their_size", "points"
    )


def _merged(clusters: DataFrame, matches: DataFrame) -> DataFrame:
    labels = component_labels(materialize(distinct_links(matches))).withColumnRenamed(
        "id", "person_id"
    )
    labelled = clusters.join(labels, "person_id", "left").withColumn(
        "label", coalesce("label", "person_id")
    )
    labelled = materialize(labelled.drop("person_id", "size"))
    merged = with_group_totals(
        labelled, "label", person_id=(F.min, "id"), size=(F.sum, lit(1))
    )
    return materialize(merged.drop("label"))


def _merge_singleton_clusters(
    clusters: DataFrame, excluded_ids: DataFrame
) -> DataFrame:
    """Assign each singleton that is not in `excluded_ids` to the largest cluster with the same name."""
    with_largest = with_group_totals(
        clusters,
        "name_id",
        main=(F.max, struct("size", -col("person_id"), "person_id")),
    )
    with_largest = with_largest.join(
        excluded_ids.withColumn("is_new", lit(True)), "id", "left"
    )
    reassigned_id = when(
        (col("size") == 1) & col("is_new").isNull(), col("main.person_id")
    )
    return materialize(
        with_largest.withColumn(
            "person_id", coalesce(reassigned_id, "person_id")
        ).select(*clusters.columns)
    )


def _build_coauthor_features(signatures: DataFrame) -> DataFrame:
    """Build a feature, weighted in `points`, for each co-author who shares more than one paper with the name."""
    paper_authors = signatures.groupBy("paper_id").agg(
        collect_list(struct("id", "name_id", "n_papers")).alias("team")
    )
    pairs = symmetrize(
        explode_pairs(paper_authors, "team").select("item_1", "item_2").toDF("u", "v")
    )
    pairs = materialize(
        pairs.select(
            "u.id", _feature_key("with", "u.name_id", "v.name_id"), "v.n_papers"
        )
    )
    repeated_pairs = with_group_totals(pairs, "clue", n_joint=(F.sum, lit(1))).where(
        col("n_joint") > 1
    )
    weight = least(col("n_joint") / col("n_papers") / DISCRIMINATIVE_SHARE, lit(1))
    return repeated_pairs.select(
        "id", "clue", floor(MATCH_SCORE_THRESHOLD * weight).alias("points")
    )


def _build_topic_features(signatures: DataFrame, max_gap_years: int) -> DataFrame:
    """Build an unweighted feature per category and activity period. The window runs over one row per year."""
    join_keys = ["name_id", "topic", "year"]
    topics = signatures.where(col("year").isNotNull()).withColumn(
        "topic", explode("topics")
    )
    year_window = Window.partitionBy("name_id", "topic").orderBy("year")
    gaps = (
        topics.select(*join_keys)
        .distinct()
        .withColumn("gap", col("year") - lag("year").over(year_window))
    )
    periods = gaps.select(
        *join_keys,
        count_if(col("gap") > max_gap_years).over(year_window).alias("spell"),
    )
    return topics.join(periods, join_keys).select(
        "id", "spell", _feature_key("in", "name_id", "spell", "topic")
    )


def _feature_key(kind: str, *parts: str) -> Column:
    return concat_ws(" ", lit(kind), *parts).alias("clue")
