"""Tests for data leakage, model invariance and author disambiguation accuracy. All authors are synthetic."""

import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from collabgraph import schemas, unique_papers
from collabgraph.analytics.communities import detect_communities
from collabgraph.learning import categories, logistic
from collabgraph.learning.categories import predict_categories
from collabgraph.learning.collaborations import predict_collaborations
from collabgraph.learning.name_matching import match_names
from collabgraph.learning.namesakes import disambiguate_authors
from collabgraph.sources.tables import Tables
from tests.brute_force import group_by, build_adjacency, modularity
from tests.helpers import assert_same_rows, make_df, make_graph, collect_rows
from tests.samples import utc_datetime


@pytest.fixture(scope="module")
def tables(spark, folder_of):
    return Tables(spark, folder_of("sf0.001"))


def overwrite_column_from_2022(papers, column: str, value):
    return papers.withColumn(
        column,
        when(col("published") >= utc_datetime(2022, 1, 1), value).otherwise(
            col(column)
        ),
    )


def make_papers_df(spark, author_lists, published=None, categories=()):
    rows = [
        (seq, str(seq), None, None, published, names, list(categories))
        for seq, names in enumerate(author_lists)
    ]
    return make_df(spark, rows, schemas.PAPERS)


def test_collaboration_scores_are_independent_of_future_papers_and_hub_threshold(
    tables,
):
    papers = unique_papers(tables.papers())
    expected = collect_rows(
        predict_collaborations(papers, max_circle=10**6).predictions
    )
    altered = overwrite_column_from_2022(papers, "authors", F.slice("authors", 1, 2))
    assert_same_rows(
        predict_collaborations(altered, max_circle=8).predictions, expected
    )


def test_predicted_categories_are_independent_of_future_labels(tables):
    papers = unique_papers(tables.papers())
    altered = overwrite_column_from_2022(papers, "categories", array("paper_id"))
    assert_same_rows(
        predict_categories(altered).predictions,
        collect_rows(predict_categories(papers).predictions),
    )


def test_token_feature_count_is_independent_of_label_count(handmade, monkeypatch):
    feature_counts = []
    pipeline = categories._pipeline
    monkeypatch.setattr(
        categories,
        "_pipeline",
        lambda n_features: feature_counts.append(n_features) or pipeline(n_features),
    )
    for label in (lit("only"), col("paper_id")):
        predict_categories(
            unique_papers(handmade.papers()).withColumn("categories", array(label))
        )
    assert feature_counts[0] == feature_counts[1]


def test_fit_logistic_raises_when_not_converged(spark, monkeypatch):
    examples = spark.range(200).selectExpr(
        "id AS x", "id % 7 AS y", "id + id % 7 * 20 + id % 3 * 30 > 180 AS label"
    )
    assert (
        min(logistic.fit_logistic(examples, ["x", "y"], "label").weights.values()) > 0
    )
    monkeypatch.setattr(logistic, "_MAX_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        logistic.fit_logistic(examples, ["x", "y"], "label")


def test_community_detection_adds_levels_while_modularity_improves(spark):
    edges = list(pairwise(range(2_500)))
    assignments = dict(
        detect_communities(make_graph(spark, edges).network)
        .select("id", "community_id")
        .collect()
    )
    # The optimal partition of a path graph with n edges has a modularity of about 1 - 2 / sqrt(n).
    assert modularity(build_adjacency(edges), assignments) > 0.95


def test_name_matches_are_independent_of_held_out_labels(tables):
    flipped = tables.name_labels().withColumn(
        "same_person", col("same_person") != col("held_out")
    )
    expected = collect_rows(
        match_names(tables.graph(), tables.name_labels()).predictions
    )
    assert_same_rows(match_names(tables.graph(), flipped).predictions, expected)


@pytest.mark.parametrize("n_unrelated", [0, 11_000])
def test_frequent_coauthors_are_not_split_regardless_of_dataset_size(
    spark, n_unrelated
):
    author_lists = (
        [["Ann", "Bo"]] * 100
        + [["Cy", "Di"]] * 101
        + [[f"Other {i}"] for i in range(n_unrelated)]
    )
    assert_same_rows(
        disambiguate_authors(make_papers_df(spark, author_lists))
        .select("n_persons")
        .distinct(),
        [(1,)],
    )


def test_same_name_authors_sharing_category_and_consortium_are_split_by_coauthors(
    spark,
):
    rng = random.Random(0)
    true_ids = []
    author_lists = []
    for person in range(150):
        coauthors = [f"Colleague {person}.{i}" for i in range(4)]
        for _ in range(8):
            true_ids.append(person)
            author_lists.append(
                [
                    f"Lee {person % 100}",
                    *rng.sample(coauthors, 2),
                    *["Consortium"] * (rng.random() < 0.4),
                ]
            )
    persons = disambiguate_authors(
        make_papers_df(spark, author_lists, utc_datetime(2020, 1, 1), ["stat.ML"])
    ).where("name LIKE 'Lee %'")
    by_name = group_by(persons.collect(), lambda row: row.name)
    pairs = [pair for rows in by_name.values() for pair in combinations(rows, 2)]
    predicted = {pair for pair in pairs if pair[0].person_id == pair[1].person_id}
    expected = {
        pair
        for pair in pairs
        if true_ids[int(pair[0].paper_id)] == true_ids[int(pair[1].paper_id)]
    }
    assert len(predicted & expected) >= 0.98 * len(predicted) and len(
        predicted & expected
    ) >= 0.98 * len(expected)
