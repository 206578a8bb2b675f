"""Queries that approximate metrics too expensive to compute exactly."""

from pyspark.sql import DataFrame, SparkSession

from collabgraph.analytics import catalogue_stats, reach, sampling
from collabgraph.operators.lookup import resolve_names
from collabgraph.sources.tables import Tables


def approx_category_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors per category and year, with totals."""
    return catalogue_stats.approx_count_authors_by_category(
        Tables(spark, data_dir).papers()
    )


def approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of other authors within two and three hops of each linked author."""
    with Tables(spark, data_dir).network() as network:
        return reach.approx_reach(network)


def approx_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each linked author's harmonic closeness centrality within ten hops."""
    with Tables(spark, data_dir).network() as network:
        return reach.approx_closeness(network)


def approx_distance_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of connected pairs within each depth limit, up to ten hops."""
    with Tables(spark, data_dir).network() as network:
        return sampling.distance_distribution(network)


def approx_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate betweenness centrality: the fraction of all shortest paths that pass through each linked author."""
    with Tables(spark, data_dir).network() as network:
        return sampling.approx_betweenness(network)


def approx_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each pair of similarly named authors is connected and estimate their distance."""
    tables = Tables(spark, data_dir)
    labels = resolve_names(
        tables.authors(), tables.name_labels(), name_1="id_1", name_2="id_2"
    )
    with tables.graph() as graph:
        estimates = sampling.approx_pair_distances(
            graph, labels.dropna(subset=["id_1", "id_2"])
        )
    return estimates.select("label_id", "connected", "estimate")
