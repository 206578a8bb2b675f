"""Match a table of saved searches against papers in a single join.

A `search_query` consists of terms joined by `+AND+`, `+OR+` or `+ANDNOT+`, evaluated from left to right. A term is
the word `all`, which every paper matches, or one of `ti:` (title), `all:` (title or abstract), `au:` (author) and
`cat:` (category) with a value; `%22` quotes a phrase. Anything else matches nothing.

A query matches if and only if one of its OR terms (the first term counts as one) matches, every later AND term
matches and no other later term does. Each OR term is therefore the head of a clause, and a paper satisfies at most
one clause of a search. Papers are equi-joined to clauses on a token that the head term requires.

A small clause table is broadcast, and paper tokens are prefiltered to its join keys. For a large one, only `seq` and
the token are joined to the clauses, on a salted key, and each candidate's text is fetched once by `seq`.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    forall,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from collabgraph.functions.text import first_token, token_line
from collabgraph.operators.catalogue import (
    DEFAULT_PAGE_SIZE,
    MAX_PAGE_SIZE,
    drop_null_elements,
    deduplicate_hits,
    unique_papers,
)
from collabgraph.operators.frames import NUM_SALTS
from collabgraph.operators.ordering import with_row_index
from collabgraph.operators.partitioning import ensure_min_parallelism
from collabgraph.scratch import materialize, materialize_with_metrics

# Broadcast threshold for the total size of the clauses, in bytes.
FEW_CLAUSE_BYTES = 2 << 20

_CONNECTIVE = r"\+(ANDNOT|AND|OR)\+"
_FIELD_AND_VALUE = r"(?s)\A(ti|all|au|cat):(.*)"

# Splitting a token line on spaces always yields the empty string, so this join key matches every paper.
_IN_EVERY_PAPER = ""


class SavedSearches:
    """A table of searches (`search_id`, `search_query`), parsed once for matching against any set of papers."""

    def __init__(self, searches: DataFrame):
        n_bytes = zeroifnull(F.sum(octet_length(to_json("_terms"))))
        self._clauses, stats = materialize_with_metrics(
            _clauses(searches).dropna(subset=["_word"]), n_bytes=n_bytes
        )
        self._heads = None
        if stats.n_bytes <= FEW_CLAUSE_BYTES:
            self._heads = {
                token for (token,) in self._clauses.select("_word").collect()
            }

    def matches(self, papers: DataFrame, *columns: str) -> DataFrame:
        """Return one row per search and matching row of `papers`: `search_id`, `seq` and the paper's `columns`."""
        tokenized = ensure_min_parallelism(papers).select(
            "seq", *columns, *_searchable_fields()
        )
        tokens = concat(
            split(concat_ws("", "_title", "_summary", "_authors"), " "), "_categories"
        )
        if self._heads is None:
            salt = pmod(F.hash("seq"), lit(NUM_SALTS)).alias("_salt")
            join_keys = tokenized.select(
                "seq", salt, explode(array_distinct(tokens)).alias("_word")
            )
            salted_clauses = self._clauses.withColumn(
                "_salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
            )
            candidates = tokenized.join(
                join_keys.join(salted_clauses, ["_word", "_salt"]).distinct(), "seq"
            )
        else:
            join_keys = explode(
                array_distinct(F.filter(tokens, lambda token: token.isin(self._heads)))
            )
            candidates = tokenized.withColumn("_word", join_keys).join(
                broadcast(self._clauses), "_word"
            )
        satisfied = forall(
            "_terms", lambda term: _term_condition(term) == term["expected"]
        )
        return candidates.where(satisfied).select("search_id", "seq", *columns)


def filter_by_query(papers: DataFrame, search_query: str) -> DataFrame:
    """Return the rows of `papers` that match a single query."""
    first, *rest = re.split(_CONNECTIVE, search_query)
    matches = _term_condition(_term(lit(first), lit("OR")))
    for connective, text in zip(rest[::2], rest[1::2]):
        condition = _term_condition(_term(lit(text), lit(connective)))
        matches = {
            "AND": matches & condition,
            "OR": matches | condition,
            "ANDNOT": matches & ~condition,
        }[connective]
    return (
        ensure_min_parallelism(papers)
        .select("*", *_searchable_fields())
        .where(matches)
        .select(*papers.columns)
    )


def search_totals(papers: DataFrame, searches: DataFrame) -> DataFrame:
    """Count the distinct matching papers for every `search_id` as `total_results`."""
    totals = (
        _find_hits(papers, searches)
        .groupBy("search_id")
        .agg(count("*").alias("total_results"))
    )
    return (
        searches.select("search_id")
        .join(totals, "search_id", "left")
        .fillna(0, ["total_results"])
    )


def search_listing(papers: DataFrame, searches: DataFrame) -> DataFrame:
    """Paginate the results of each search using its `start_index` and `max_results`.

    Returns `search_id`, the 0-based `position` in its result list and the paper's columns. Only (search, seq)
    pairs are sorted; the papers on the pages are fetched afterwards.
    """
    page_size = when(
        col("max_results") >= 0, least("max_results", lit(MAX_PAGE_SIZE))
    ).otherwise(DEFAULT_PAGE_SIZE)
    pages = searches.select(
        "search_id",
        greatest("start_index", lit(0)).alias("start"),
        page_size.alias("size"),
    )
    hits = with_row_index(
        _find_hits(papers, searches), "position", ["seq"], ["search_id"]
    )
    page_hits = hits.join(pages, "search_id").where(
        (col("position") - col("start")).between(0, col("size") - 1)
    )
    page_hits = materialize(page_hits.select("search_id", "position", "seq"))
    page_papers = unique_papers(papers.join(page_hits, "seq", "left_semi"))
    return page_hits.join(page_papers, "seq").select(
        "search_id", "position", *papers.columns
    )


def _find_hits(papers: DataFrame, searches: DataFrame) -> DataFrame:
    return deduplicate_hits(
        SavedSearches(searches).matches(papers), papers, "search_id"
    )


def _searchable_fields() -> list[Column]:
    return [
        token_line("title").alias("_title"),
        token_line("summary").alias("_summary"),
        array_join(transform("authors", token_line), "|").alias("_authors"),
        drop_null_elements("categories").alias("_categories"),
    ]


def _clauses(searches: DataFrame) -> DataFrame:
    """Return one row per OR term, with its join key in `_word` and that term plus all later ones in `_terms`."""
    connectives = array_prepend(
        regexp_extract_all("search_query", lit(_CONNECTIVE), 1), "OR"
    )
    terms = zip_with(split("search_query", _CONNECTIVE), connectives, _term)
    clause_terms = F.slice("terms", col("index") + 1, size("terms"))

    def with_expected(term: Column, index: Column) -> Column:
        return term.withField("expected", (index == 0) | (term["connective"] == "AND"))

    return (
        searches.select("search_id", terms.alias("terms"))
        .select("*", posexplode("terms").alias("index", "head"))
        .where(col("head.connective") == "OR")
        .select(
            "search_id",
            col("head.word").alias("_word"),
            transform(clause_terms, with_expected).alias("_terms"),
        )
    )


def _term(text: Column, connective: Column) -> Column:
    """Parse a term into its `field`, search value (`needle`) and required token (`word`). Null fields never match."""
    field, value = (regexp_extract(text, _FIELD_AND_VALUE, group) for group in (1, 2))
    phrase = replace(value, lit("%22"))
    return struct(
        connective.alias("connective"),
        when(text == "all", "any")
        .when(first_token(phrase).isNotNull(), field)
        .alias("field"),
        when(field == "cat", value).otherwise(token_line(phrase)).alias("needle"),
        when(text == "all", _IN_EVERY_PAPER)
        .when(field == "cat", value)
        .otherwise(first_token(phrase))
        .alias("word"),
    )


def _term_condition(term: Column) -> Column:
    field = term["field"]
    search_value = term["needle"]
    in_title = col("_title").contains(search_value)
    is_match = (
        when(field == "any", True)
        .when(field == "cat", array_contains("_categories", search_value))
        .when(field == "ti", in_title)
        .when(field == "all", in_title | col("_summary").contains(search_value))
        .when(field == "au", col("_authors").contains(search_value))
    )
    return coalesce(is_match, lit(False))
