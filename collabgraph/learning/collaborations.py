"""Link prediction for first-time collaborations: rank two-hop neighbours with a model trained on past co-authorship."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    get,
    least,
    lit,
    log,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from collabgraph.analytics.suggestions import suggest_coauthors
from collabgraph.functions.dates import utc_year
from collabgraph.learning.logistic import LogisticModel, fit_logistic
from collabgraph.learning.outcome import PredictionResult, compute_success_rate
from collabgraph.operators.build import build_author_table, explode_authors
from collabgraph.operators.circles import NeighbourhoodIndex
from collabgraph.operators.frames import evaluate_once
from collabgraph.operators.lookup import with_author_name
from collabgraph.operators.network import Network, symmetrize
from collabgraph.operators.ordering import with_row_index
from collabgraph.operators.pairing import explode_pairs
from collabgraph.scratch import materialize

_CANDIDATE_FEATURES = ["log_papers", "log_idle_years"]


def predict_collaborations(
    papers: DataFrame,
    from_year: int = 2022,
    n: int = 10,
    training_years: int = 3,
    negatives_per_link: int = 4,
    max_circle: int | None = None,
) -> PredictionResult:
    """Predict each author's `n` most likely new co-authors, using only papers published before `from_year`.

    The model is trained on a snapshot of the graph from `training_years` earlier, labelled with the collaborations
    formed in between. It ranks all two-hop neighbours by tie strength and candidate activity. The training set has
    every positive pair and a weighted sample of negative pairs: `negatives_per_link` for each link and direction.
    `max_circle` is passed to `NeighbourhoodIndex` and does not affect the result.

    Predictions have `name`, `place`, `candidate` and `score`. The report has the `hit_rate`: of the authors who
    gained a co-author from `from_year` on, the fraction with at least one among their candidates.
    """
    papers = papers.select(
        "seq", "paper_id", "authors", utc_year("published").alias("year")
    )
    past_papers = materialize(papers.where(col("year") < from_year))
    authors = materialize(build_author_table(past_papers))
    paper_authors = materialize(_get_paper_author_ids(past_papers, authors))
    network = Network(_get_first_collaborations(paper_authors))

    model = _train_link_model(
        paper_authors,
        network,
        from_year - training_years,
        negatives_per_link,
        max_circle,
    )
    pair_score = sum(
        model.weights[name] * feature
        for name, feature in _build_pair_features().items()
    )
    activity_scores = _build_activity_features(paper_authors, from_year).select(
        "candidate", model.contribution(_CANDIDATE_FEATURES).alias("appeal")
    )
    predictions = materialize(
        suggest_coauthors(
            NeighbourhoodIndex(network, max_circle),
            n,
            pair_score,
            materialize(activity_scores),
        )
        .select("id", "candidate", "place", model.probability(col("score")))
        .toDF("u", "v", "place", "score")
    )
    named_predictions = with_author_name(
        with_author_name(predictions, authors, "u", "name"), authors, "v", "candidate"
    )
    holdout_links = _get_first_collaborations(
        _get_paper_author_ids(papers.where(col("year") >= from_year), authors)
    )
    return PredictionResult(
        named_predictions.select("name", "place", "candidate", "score"),
        _compute_hit_rate(predictions, network, holdout_links),
    )


def _get_paper_author_ids(papers: DataFrame, authors: DataFrame) -> DataFrame:
    """Return each paper's `year` and its sorted author ids as `team`."""
    authorships = explode_authors(papers, "paper_id", "year").join(authors, "name")
    return (
        authorships.groupBy("paper_id", "year")
        .agg(sort_array(collect_set("id")).alias("team"))
        .drop("paper_id")
    )


def _get_first_collaborations(paper_authors: DataFrame) -> DataFrame:
    pairs = explode_pairs(paper_authors, "team")
    return pairs.groupBy(col("item_1").alias("u"), col("item_2").alias("v")).agg(
        F.min("year").alias("year")
    )


def _build_activity_features(paper_authors: DataFrame, year: int) -> DataFrame:
    """Compute the activity features of each `candidate` as of the start of `year`."""
    return (
        paper_authors.where(col("year") < year)
        .select("year", explode("team").alias("candidate"))
        .groupBy("candidate")
        .agg(
            log(count("*")).alias("log_papers"),
            log(year - F.max("year")).alias("log_idle_years"),
        )
    )


def _build_pair_features() -> dict[str, Column]:
    return {"log_shared": log("shared"), "root_closeness": sqrt("closeness")}


def _train_link_model(
    paper_authors: DataFrame,
    network: Network,
    year: int,
    n_negatives: int,
    max_circle: int | None,
) -> LogisticModel:
    """Train a model to predict which two-hop pairs at the start of `year` are later linked in `network`."""
    snapshot_index = NeighbourhoodIndex(
        Network(network.links.where(col("year") < year)), max_circle
    )
    negatives = _sample_two_hop_pairs(snapshot_index, n_negatives).join(
        network.arcs, ["u", "v"], "left_anti"
    )
    positives = network.arcs.where(col("year") >= year).select("u", "v", lit(True))
    pairs = materialize(
        positives.union(negatives.select("u", "v", lit(False))).toDF(
            "id_1", "id_2", "joined"
        )
    )
    examples = snapshot_index.ties(pairs).withColumns(_build_pair_features())
    examples = examples.withColumnRenamed("id_2", "candidate").join(
        materialize(_build_activity_features(paper_authors, year)), "candidate"
    )
    # Inverse probability weighting: each common co-author samples a pair with probability about `n_negatives` / degree.
    sample_weight = when(col("joined"), 1).otherwise(
        ceil(1 / (n_negatives * col("closeness")))
    )
    pair_features = list(_build_pair_features())
    return fit_logistic(
        examples,
        pair_features + _CANDIDATE_FEATURES,
        "joined",
        rising=pair_features,
        weight=sample_weight,
    )


def _sample_two_hop_pairs(index: NeighbourhoodIndex, samples_per_arc: int) -> DataFrame:
    """Sort each adjacency list by hash and pair every neighbour `u` with the next `samples_per_arc` as `v`, cyclically."""
    offset = explode(sequence(lit(1), least(col("degree") - 1, lit(samples_per_arc))))
    next_position = (col("seat") + col("onward")) % col("degree")
    hashed_neighbours = transform(
        "circle",
        lambda neighbour: struct(xxhash64("id", neighbour), neighbour.alias("member")),
    )
    adjacency = index.lists.withColumn("degree", size("circle")).where("degree > 1")
    adjacency = adjacency.select(
        "degree", evaluate_once(sort_array(hashed_neighbours)["member"]).alias("ring")
    )
    exploded = adjacency.select("*", posexplode("ring").alias("seat", "u")).withColumn(
        "onward", offset
    )
    pairs = exploded.select("u", get("ring", next_position).alias("v"))
    if index.max_hubs:
        # A hub's adjacency list is too large for an array, so use one row per neighbour.
        arcs = index.of_hubs(index.network.arcs, "u").select(
            "u", "v", xxhash64("u", "v").alias("lot")
        )
        positions = materialize(
            with_row_index(arcs, "seat", ["lot", "v"], ["u"]).selectExpr(
                "u AS id", "seat", "v AS u"
            )
        )
        with_offsets = positions.join(index.hubs.where("degree > 1"), "id").withColumn(
            "onward", offset
        )
        hub_pairs = with_offsets.withColumn("seat", next_position).join(
            positions.withColumnRenamed("u", "v"), ["id", "seat"]
        )
        pairs = pairs.union(hub_pairs.select("u", "v"))
    return pairs.distinct()


def _compute_hit_rate(
    predictions: DataFrame, network: Network, holdout_links: DataFrame
) -> DataFrame:
    new_arcs = symmetrize(holdout_links.join(network.links, ["u", "v"], "left_anti"))
    hits = (
        new_arcs.join(predictions, ["u", "v"], "left")
        .groupBy(col("u").alias("id"))
        .agg(count("place").alias("hits"))
    )
    return compute_success_rate(
        hits.join(network.degrees, "id", "left_semi"), col("hits") > 0, "hit_rate"
    )
