"""Monitoring tables over streams of pages and papers. Aggregations use Spark's built-in stateful operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    trunc,
    when,
)
from pyspark.sql.types import DateType

from collabgraph.functions.dates import utc_date
from collabgraph.operators.build import build_name_pairs
from collabgraph.operators.catalogue import drop_null_elements
from collabgraph.operators.saved_searches import SavedSearches
from collabgraph.schemas import LONG, STRING, TIMESTAMP, table
from collabgraph.sources.atom import parse_pages
from collabgraph.streaming.job import StatefulJob, StreamJob


class HarvestStatus(StatefulJob):
    """Aggregate a stream of pages into page counts, entry counts and the latest reported total per harvest."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        count_fields = dict.fromkeys(
            ["n_pages", "n_unreadable", "n_empty", "n_entries", "latest_total"], LONG
        )
        self.output = self.table(
            "status",
            table(harvest_id=LONG, **count_fields, last_fetched=TIMESTAMP),
            key=("harvest_id",),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_readable = col("reason").isNull()
        reported_total = when(
            col("total_results").isNotNull(),
            struct("fetched_at", "page_id", "total_results"),
        )
        return (
            parse_pages(stream)
            .groupBy("harvest_id")
            .agg(
                count("*").alias("n_pages"),
                count_if(~is_readable).alias("n_unreadable"),
                count_if(is_readable & (col("n_entries") == 0)).alias("n_empty"),
                F.sum("n_entries").alias("n_entries"),
                F.max(reported_total)["total_results"].alias("latest_total"),
                F.max("fetched_at").alias("last_fetched"),
            )
        )


class PairHistory(StatefulJob):
    """Aggregate a stream of papers into the paper count and first and last publication dates per co-author pair."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = table(
            name_1=STRING,
            name_2=STRING,
            n_papers=LONG,
            first_published=TIMESTAMP,
            last_published=TIMESTAMP,
        )
        self.output = self.table(
            "pairs", schema, key=("name_1", "name_2"), key_is_primary=True
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        papers = stream.where(col("paper_id").isNotNull()).withColumn(
            "authors", drop_null_elements("authors")
        )
        key = ["paper", "name_1", "name_2"]
        # Both branches below share this shuffle. Spark reuses the exchange only if the source columns are aliased.
        pairs = build_name_pairs(
            papers, col("paper_id").alias("paper"), col("published").alias("date")
        ).repartition(*key)
        # A redelivered paper is counted only once, but it may have a different publication date.
        distinct_pairs = pairs.dropDuplicates(key).withColumn("is_new", lit(True))
        all_pairs = pairs.withColumn("is_new", lit(False))
        # Retaining the full key keeps both branches co-partitioned, so they are combined before the next shuffle.
        return (
            distinct_pairs.unionByName(all_pairs)
            .groupBy("name_1", "name_2")
            .agg(
                count(when(col("is_new"), col("paper"))).alias("n_papers"),
                F.min("date").alias("first_published"),
                F.max("date").alias("last_published"),
            )
        )


class CategoryMonths(StatefulJob):
    """Count the distinct papers in a stream by category and UTC publication month."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = table(month_start=DateType(), category=STRING, n_papers=LONG)
        self.output = self.table("months", schema, key=("month_start", "category"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        month = trunc(utc_date("published"), "month").alias("month_start")
        paper_categories = stream.select(
            "paper_id", month, explode("categories").alias("category")
        ).dropna()
        return (
            paper_categories.dropDuplicates()
            .groupBy("month_start", "category")
            .agg(count("*").alias("n_papers"))
        )


class SearchAlerts(StreamJob):
    """Match a stream of papers against saved searches, recording each (`search_id`, `paper_id`) match once."""

    def __init__(self, searches: DataFrame, root: str):
        super().__init__(searches.sparkSession, root)
        self.searches = SavedSearches(searches)
        self.alerts = self.table("alerts", table(search_id=LONG, paper_id=STRING))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        hits = self.searches.matches(
            batch_df.where(col("paper_id").isNotNull()), "paper_id"
        )
        self.alerts.add(
            self.alerts.unseen(hits.drop("seq"), ["search_id", "paper_id"]), batch_id
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
