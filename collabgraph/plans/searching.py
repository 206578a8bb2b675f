"""Catalogue search queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join

from collabgraph.operators import saved_searches
from collabgraph.operators.catalogue import (
    MAX_PAGE_SIZE,
    limit_papers,
    page,
    deduplicate_hits,
    unique_papers,
)
from collabgraph.operators.search import (
    STATISTICS_CATEGORIES,
    by_author,
    in_category,
    text_has,
    title_has,
)
from collabgraph.plans.common import CATALOGUE, IS_STATISTICS
from collabgraph.sources.tables import Tables

_HIT_COLUMNS = ["seq", "paper_id", "title"]
_HITS_WHERE = "SELECT seq, paper_id, title FROM papers WHERE"
_IS_THEORY = "coalesce(list_contains(categories, 'stat.TH'), false)"


def _search_papers(spark: SparkSession, data_dir: str, condition: Column) -> DataFrame:
    return Tables(spark, data_dir).papers().where(condition).select(*_HIT_COLUMNS)


def _sql_contains_phrase(column: str, phrase: str) -> str:
    tokens = rf"regexp_extract_all(lower({column}), '[\pL\pN]+')"
    return f"contains(' ' || array_to_string({tokens}, ' ') || ' ', ' {phrase} ')"


def search_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return papers with the word "graph" in their title."""
    return _search_papers(spark, data_dir, title_has("graph"))


SEARCH_TITLE_SQL = f"{_HITS_WHERE} {_sql_contains_phrase('title', 'graph')}"


def search_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return papers listed or cross-listed in any statistics category."""
    return _search_papers(spark, data_dir, in_category(*STATISTICS_CATEGORIES))


SEARCH_CATEGORY_SQL = f"{_HITS_WHERE} {IS_STATISTICS}"


def search_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return papers by either of two authors."""
    return _search_papers(
        spark, data_dir, by_author("tavrel oskunde") | by_author("imbrith velquorn")
    )


SEARCH_AUTHOR_SQL = f"""
{_HITS_WHERE} len(list_filter(authors,
    lambda name: {_sql_contains_phrase("name", "tavrel oskunde")} OR {_sql_contains_phrase("name", "imbrith velquorn")})) > 0"""


def search_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return papers with "LSTM" in their title or abstract."""
    return _search_papers(spark, data_dir, text_has("LSTM"))


SEARCH_ALL_SQL = f"{_HITS_WHERE} {_sql_contains_phrase('title', 'lstm')} OR {_sql_contains_phrase('summary', 'lstm')}"


def search_and(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistical theory papers with "graph" in their title."""
    return _search_papers(spark, data_dir, title_has("graph") & in_category("stat.TH"))


SEARCH_AND_SQL = f"{SEARCH_TITLE_SQL} AND {_IS_THEORY}"


def search_or(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return papers that are on statistical theory or have "graph" in their title."""
    return _search_papers(spark, data_dir, title_has("graph") | in_category("stat.TH"))


SEARCH_OR_SQL = f"{SEARCH_TITLE_SQL} OR {_IS_THEORY}"


def search_andnot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return papers with "graph" in their title, excluding statistical theory."""
    return _search_papers(spark, data_dir, title_has("graph") & ~in_category("stat.TH"))


SEARCH_ANDNOT_SQL = f"{SEARCH_TITLE_SQL} AND NOT {_IS_THEORY}"


def search_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page (offset 2, limit 4) of papers with "graph" in their title, excluding statistical theory."""
    matches = _search_papers(
        spark, data_dir, title_has("graph") & ~in_category("stat.TH")
    )
    return page(
        deduplicate_hits(matches, Tables(spark, data_dir).papers()),
        start=2,
        max_results=4,
    )


SEARCH_PAGE_SQL = f"""
WITH {CATALOGUE}
SELECT seq, paper_id, title FROM catalogue WHERE {_sql_contains_phrase("title", "graph")} AND NOT {_IS_THEORY}
ORDER BY seq LIMIT 4 OFFSET 2"""


def harvest_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly the first 2,000 deduplicated papers in result order."""
    return limit_papers(
        unique_papers(Tables(spark, data_dir).papers()).select(*_HIT_COLUMNS),
        MAX_PAGE_SIZE,
    )


HARVEST_CAP_SQL = f"WITH {CATALOGUE} SELECT seq, paper_id, title FROM catalogue ORDER BY seq LIMIT 2000"


def search_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches for each saved search."""
    tables = Tables(spark, data_dir)
    return saved_searches.search_totals(tables.papers(), tables.searches())


def search_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of each saved search, with author names delimited by `|`."""
    tables = Tables(spark, data_dir)
    listing = saved_searches.search_listing(tables.papers(), tables.searches())
    return listing.select(
        "search_id",
        "position",
        "paper_id",
        "title",
        array_join("authors", "|").alias("authors"),
        "published",
    )
