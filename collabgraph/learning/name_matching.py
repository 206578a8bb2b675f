"""Supervised name matching: learn from curated labels whether two similar names refer to the same person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    equal_null,
    get,
    greatest,
    least,
    levenshtein,
    lit,
    log1p,
    size,
    try_divide,
    zeroifnull,
)

from collabgraph.functions.names import family_name, tokenize_name, initial
from collabgraph.graph import Graph
from collabgraph.learning.logistic import fit_logistic
from collabgraph.learning.outcome import PredictionResult, compute_success_rate
from collabgraph.operators.circles import NeighbourhoodIndex
from collabgraph.operators.lookup import resolve_names
from collabgraph.scratch import materialize


def match_names(graph: Graph, labels: DataFrame) -> PredictionResult:
    """Train on the labelled rows of `labels` that are not `held_out`, and predict for the held-out rows.

    Predictions have `label_id`, `probability` and `predicted`; the report has the `accuracy` on the held-out
    labels. Every feature is symmetric, so the order of the two names does not matter.
    """
    features = _build_spelling_features() | _build_coauthor_features()
    examples = materialize(
        _with_coauthorship(graph, labels)
        .withColumns(
            {f"words_{side}": tokenize_name(f"name_{side}") for side in (1, 2)}
        )
        .withColumns(
            {name: zeroifnull(value.cast("double")) for name, value in features.items()}
        )
        .select("label_id", "same_person", "held_out", *features)
    )
    training = examples.where(~col("held_out") & col("same_person").isNotNull())
    model = fit_logistic(training, list(features), "same_person")
    scored = examples.where("held_out").withColumn("probability", model.probability())
    scored = scored.withColumn("predicted", col("probability") >= 0.5)
    return PredictionResult(
        scored.select("label_id", "probability", "predicted"),
        compute_success_rate(
            scored, col("predicted") == col("same_person"), "accuracy"
        ),
    )


def _with_coauthorship(graph: Graph, labels: DataFrame) -> DataFrame:
    """Add both names' degrees, their `shared` co-author count and a `linked` flag, each null where absent."""
    network = graph.network
    pair_keys = ["id_1", "id_2"]
    resolved = resolve_names(graph.authors, labels, name_1="id_1", name_2="id_2")
    pairs = resolved.select(*pair_keys).dropna().distinct()
    linked = (
        network.arcs.toDF(*pair_keys)
        .join(pairs, pair_keys, "left_semi")
        .withColumn("linked", lit(True))
    )
    return (
        resolved.join(
            NeighbourhoodIndex(network).shared_neighbours(pairs), pair_keys, "left"
        )
        .join(linked, pair_keys, "left")
        .join(network.degrees.toDF("id_1", "degree_1"), "id_1", "left")
        .join(network.degrees.toDF("id_2", "degree_2"), "id_2", "left")
    )


def _build_spelling_features() -> dict[str, Column]:
    def apply_to_both(func):
        return func(col("words_1")), func(col("words_2"))

    def equal_by(func) -> Column:
        return equal_null(*apply_to_both(func))

    def get_middle_names(tokens: Column) -> Column:
        return F.slice(tokens, 2, greatest(size(tokens) - 2, lit(0)))

    edit_distance = levenshtein(*apply_to_both(lambda tokens: array_join(tokens, "")))
    given_name_distance = levenshtein(*apply_to_both(lambda tokens: get(tokens, 0)))
    is_abbreviated = greatest(
        *apply_to_both(lambda tokens: get(tokens, 0).rlike(r"^\p{L}\.?$"))
    )
    return {
        "same_letters": edit_distance == 0,
        "one_edit": edit_distance == 1,
        "edits": log1p(edit_distance),
        "same_given_name": given_name_distance == 0,
        "other_given_name": (given_name_distance > 1) & ~is_abbreviated,
        "abbreviated": is_abbreviated,
        "same_initial": equal_by(initial),
        "same_family_name": equal_by(family_name),
        "other_middle_name": least(*apply_to_both(lambda tokens: size(tokens) > 2))
        & ~equal_by(get_middle_names),
    }


def _build_coauthor_features() -> dict[str, Column]:
    degrees = zeroifnull("degree_1"), zeroifnull("degree_2")
    return {
        "any_shared": col("shared") > 0,
        "n_shared": log1p("shared"),
        "share_of_smaller_circle": try_divide("shared", least(*degrees)),
        "wrote_together": col("linked"),
        "smaller_circle": log1p(least(*degrees)),
        "larger_circle": log1p(greatest(*degrees)),
    }
