"""Shared query helpers: report logging and common table expressions for the reference SQL."""

import logging

from pyspark.sql import DataFrame

from collabgraph.operators.search import STATISTICS_CATEGORIES

log = logging.getLogger("collabgraph")


def log_report(title: str, report: DataFrame) -> None:
    """Compute a one-row report and log it."""
    log.info("%s: %s", title, report.first().asDict())


CATALOGUE = """
catalogue AS (
    SELECT * REPLACE (coalesce(list_filter(authors, lambda name: name IS NOT NULL), []) AS authors)
    FROM papers WHERE paper_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY paper_id ORDER BY seq) = 1)"""

# The next three CTEs depend on a `chosen` CTE that selects the input papers.
MENTIONS = """
mentions AS (
    SELECT seq, paper_id, title, unnest(authors) AS name, unnest(range(len(authors)))::INT AS place FROM chosen)"""

FIRST_MENTIONS = """
first_mentions AS (SELECT * FROM mentions QUALIFY row_number() OVER (PARTITION BY name ORDER BY seq, place) = 1)"""

BYLINE_PAIRS = """
byline_pairs AS (
    SELECT a.paper_id, a.title, a.place AS place_1, b.place AS place_2, a.name AS author_1, b.name AS author_2
    FROM mentions a JOIN mentions b ON a.paper_id = b.paper_id AND a.place < b.place)"""

ALL_MENTIONS = f"{CATALOGUE}, chosen AS (FROM catalogue), {MENTIONS}"

IS_STATISTICS = f"list_has_any(categories, {list(STATISTICS_CATEGORIES)})"

ARCS = """
arcs AS MATERIALIZED (
    SELECT u, v, count(DISTINCT paper_id) AS n_papers
    FROM (SELECT src AS u, dest AS v, paper_id FROM collabs UNION ALL SELECT dest, src, paper_id FROM collabs)
    WHERE u <> v GROUP BY u, v)"""

IDS = "ids AS (SELECT id FROM authors UNION SELECT src FROM collabs UNION SELECT dest FROM collabs)"
