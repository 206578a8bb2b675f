"""Queries that train a model. Those that can be evaluated on held-out data also log their metrics."""

from pyspark.sql import DataFrame, SparkSession

from collabgraph.learning import (
    categories,
    collaborations,
    embeddings,
    name_matching,
    namesakes,
)
from collabgraph.operators.catalogue import unique_papers
from collabgraph.plans.common import log_report
from collabgraph.sources.tables import Tables


def predict_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each author's ten most likely new co-authors from papers published before 2022."""
    predictions, report = collaborations.predict_collaborations(
        unique_papers(Tables(spark, data_dir).papers())
    )
    log_report("Collaboration prediction", report)
    return predictions


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the primary category of every paper outside the training set (labelled papers from before 2022)."""
    predictions, report = categories.predict_categories(
        unique_papers(Tables(spark, data_dir).papers())
    )
    log_report("Category prediction", report)
    return predictions


def match_author_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each held-out pair of similar names refers to the same person."""
    tables = Tables(spark, data_dir)
    predictions, report = name_matching.match_names(
        tables.graph(), tables.name_labels()
    )
    log_report("Name matching", report)
    return predictions


def author_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 32-dimensional, unit-length embedding for each linked author."""
    with Tables(spark, data_dir).network() as network:
        return embeddings.compute_author_embeddings(network)


def split_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disambiguate authors by assigning each name on each paper to a person."""
    return namesakes.disambiguate_authors(
        unique_papers(Tables(spark, data_dir).papers())
    )
