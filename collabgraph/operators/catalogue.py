"""Deduplication, limits, pagination and validation for the paper catalogue.

`seq` is a row's position in the result list. It defines the catalogue's sort order, regardless of storage order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    first,
    get,
    greatest,
    size,
    when,
)

from collabgraph.operators.ordering import first_per_group, with_row_index
from collabgraph.scratch import materialize

# Page sizes used by the metadata service.
DEFAULT_PAGE_SIZE = 10
MAX_PAGE_SIZE = 2_000

# Largest top-k to merge in a single task. Above this, rows are indexed in parallel.
_TOP_K_ROWS = 10_000


def drop_null_elements(array_col: Column | str) -> Column:
    """Remove null elements from an array. A null array becomes empty."""
    return coalesce(array_compact(array_col), array())


def primary_category() -> Column:
    """Return a paper's first category, which may be null."""
    return get("categories", 0)


def unique_papers(papers: DataFrame) -> DataFrame:
    """Deduplicate by `paper_id`, keeping the first row. Drop rows with a null id and remove null author names."""
    deduplicated = first_per_group(
        papers.where(col("paper_id").isNotNull()), ["paper_id"], "seq"
    )
    return deduplicated.withColumn("authors", drop_null_elements("authors"))


def deduplicate_hits(hits: DataFrame, papers: DataFrame, *group_cols: str) -> DataFrame:
    """Deduplicate search `hits` over raw `papers` to match the same search over `unique_papers`.

    Searching before deduplication scans the text in place, so only ids and hits are shuffled. One row is kept per
    combination of `seq` and `group_cols`.
    """
    first_seqs = _get_first_seqs(papers).select(col("first_seq").alias("seq"))
    return hits.dropDuplicates(["seq", *group_cols]).join(
        first_seqs, "seq", "left_semi"
    )


def paginate_papers(papers: DataFrame, start: int, page_size: int) -> DataFrame:
    """Return up to `page_size` papers from the 0-based offset `start` in `seq` order."""
    if start + page_size <= _TOP_K_ROWS:
        return papers.orderBy("seq").offset(start).limit(page_size)
    indexed = with_row_index(papers, "_position", ["seq"])
    return indexed.where(col("_position").between(start, start + page_size - 1)).drop(
        "_position"
    )


def limit_papers(papers: DataFrame, limit: int | None) -> DataFrame:
    """Return the first `limit` papers, or all papers if `limit` is None or negative."""
    return papers if limit is None or limit < 0 else paginate_papers(papers, 0, limit)


def page(papers: DataFrame, start: int = 0, max_results: int = -1) -> DataFrame:
    """Return one page of `max_results` papers. The page size is not capped, and a negative size defaults to 10."""
    return paginate_papers(
        papers, max(start, 0), DEFAULT_PAGE_SIZE if max_results < 0 else max_results
    )


def check_papers(papers: DataFrame) -> DataFrame:
    """Validate papers, returning one row per `seq` with its failed checks in `problems` and a `rejected` flag.

    A row is rejected if its id is null or duplicates an earlier row's id. All other problems are warnings.
    """
    data_cols = papers.drop("seq").columns
    deduplicated = papers.groupBy("seq").agg(
        count("*").alias("copies"), *(first(name).alias(name) for name in data_cols)
    )
    # Detect duplicates on the id columns alone, so the text columns are shuffled only once.
    duplicates = (
        papers.select("paper_id", "seq")
        .join(materialize(_get_first_seqs(papers).where(col("n_rows") > 1)), "paper_id")
        .where(col("seq") > col("first_seq"))
        .groupBy("seq")
        .agg(F.min("first_seq").alias("first_seq"))
    )
    author_names = drop_null_elements("authors")
    error_checks = {
        "no_paper_id": col("paper_id").isNull(),
        "repeated_paper_id": col("first_seq").isNotNull(),
    }
    warning_checks = {
        "repeated_row": col("copies") > 1,
        "no_title": col("title").isNull() | (col("title") == ""),
        "no_authors": size(author_names) == 0,
        "null_author": size(author_names) < array_size("authors"),
        "repeated_author": size(array_distinct(author_names)) < size(author_names),
    }
    problems = array_compact(
        array(
            *(
                when(condition, name)
                for name, condition in (error_checks | warning_checks).items()
            )
        )
    )
    return deduplicated.join(duplicates, "seq", "left").select(
        *papers.columns,
        problems.alias("problems"),
        greatest(*error_checks.values()).alias("rejected"),
    )


def _get_first_seqs(papers: DataFrame) -> DataFrame:
    papers_with_id = papers.where(col("paper_id").isNotNull())
    return papers_with_id.groupBy("paper_id").agg(
        F.min("seq").alias("first_seq"), count("*").alias("n_rows")
    )
