"""Queries that compute summary statistics for the stored graph and the catalogue."""

from pyspark.sql import DataFrame, SparkSession

from collabgraph.analytics import catalogue_stats, graph_stats
from collabgraph.operators.catalogue import unique_papers
from collabgraph.plans.common import ALL_MENTIONS, ARCS, CATALOGUE, IDS
from collabgraph.sources.tables import Tables


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the authors, edge rows, co-author pairs and papers in the graph."""
    return graph_stats.compute_graph_counts(Tables(spark, data_dir).graph())


GRAPH_COUNTS_SQL = f"""
WITH {ARCS}
SELECT (SELECT count(*) FROM authors) AS n_authors, count(*) AS n_edges,
       (SELECT count(*) FROM arcs WHERE u < v) AS n_pairs, count(DISTINCT paper_id) AS n_papers
FROM collabs"""


def graph_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run seven integrity checks on the stored graph and count the violations of each."""
    return graph_stats.audit_graph(Tables(spark, data_dir).graph())


GRAPH_INTEGRITY_SQL = """
WITH ends AS (SELECT src AS id FROM collabs UNION SELECT dest FROM collabs)
SELECT 'missing_authors' AS finding, count(*) AS n FROM ends ANTI JOIN authors USING (id)
UNION ALL SELECT 'isolated_authors', count(*) FROM authors ANTI JOIN ends USING (id)
UNION ALL SELECT 'empty_names', count(*) FROM authors WHERE replace(name, ' ', '') = ''
UNION ALL SELECT 'self_loops', count(*) FROM collabs WHERE src = dest
UNION ALL SELECT 'repeated_rows', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM collabs)) FROM collabs
UNION ALL SELECT 'untitled_papers', count(DISTINCT paper_id) FROM collabs WHERE coalesce(title, '') = ''
UNION ALL SELECT 'title_conflicts', count(*)
          FROM (SELECT paper_id FROM collabs GROUP BY paper_id HAVING count(DISTINCT title) > 1)"""


def author_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each author's co-authors, edge rows and papers, and rank authors by co-author count."""
    return graph_stats.compute_author_degrees(Tables(spark, data_dir).graph())


AUTHOR_DEGREES_SQL = f"""
WITH {ARCS}, {IDS},
ends AS (SELECT src AS id, paper_id FROM collabs UNION ALL SELECT dest, paper_id FROM collabs WHERE src <> dest),
counted AS (
    SELECT id, (SELECT count(*) FROM arcs WHERE u = id) AS n_coauthors,
           count(paper_id) AS n_edges, count(DISTINCT paper_id) AS n_papers
    FROM ids LEFT JOIN ends USING (id) GROUP BY id)
SELECT id, name, n_coauthors, n_edges, n_papers, rank() OVER (ORDER BY n_coauthors DESC) AS degree_rank
FROM counted LEFT JOIN authors USING (id)"""


def top_coauthors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's top three co-authors by number of joint papers."""
    return graph_stats.get_top_coauthors(Tables(spark, data_dir).graph())


TOP_COAUTHORS_SQL = f"""
WITH {ARCS}
SELECT u AS id, row_number() OVER (PARTITION BY u ORDER BY n_papers DESC, v)::INT AS place,
       v AS coauthor_id, name AS coauthor_name, n_papers
FROM arcs LEFT JOIN authors ON authors.id = v QUALIFY place <= 3"""


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, sole-author and first-author paper counts, active period and main category per name."""
    return catalogue_stats.build_author_profiles(
        unique_papers(Tables(spark, data_dir).papers())
    )


AUTHOR_PROFILES_SQL = f"""
WITH {CATALOGUE},
listed AS (SELECT unnest(list_distinct(authors)) AS name, authors, published, categories[1] AS category FROM catalogue),
main AS (
    SELECT name, category FROM listed WHERE category IS NOT NULL GROUP BY name, category
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, category) = 1)
SELECT name, count(*) AS n_papers,
       count(*) FILTER (len(list_distinct(authors)) = 1) AS n_sole, count(*) FILTER (authors[1] = name) AS n_first,
       min(published) AS first_published, max(published) AS last_published, min(main.category) AS main_category
FROM listed LEFT JOIN main USING (name) GROUP BY name"""


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly growth metrics for the co-authorship network."""
    return catalogue_stats.compute_yearly_growth(
        unique_papers(Tables(spark, data_dir).papers())
    )


YEARLY_GROWTH_SQL = f"""
WITH {CATALOGUE},
dated AS (
    SELECT paper_id, year(make_timestamp(epoch_us(published)))::INT AS y, list_distinct(authors) AS team
    FROM catalogue WHERE published IS NOT NULL),
listed AS (SELECT paper_id, y, unnest(team) AS name FROM dated),
debuts AS (SELECT min(y) AS y FROM listed GROUP BY name),
pair_debuts AS (
    SELECT min(a.y) AS y FROM listed a JOIN listed b ON a.paper_id = b.paper_id AND a.name < b.name
    GROUP BY a.name, b.name),
years AS (
    SELECT y AS pub_year, count(*) AS n_papers, avg(len(team)) AS mean_team,
           (SELECT count(DISTINCT name) FROM listed WHERE listed.y = dated.y) AS active_authors,
           (SELECT count(*) FROM debuts WHERE debuts.y = dated.y) AS new_authors,
           (SELECT count(*) FROM pair_debuts WHERE pair_debuts.y = dated.y) AS new_pairs
    FROM dated GROUP BY y)
SELECT *, (sum(new_authors) OVER (ORDER BY pub_year))::BIGINT AS total_authors,
       (sum(new_pairs) OVER (ORDER BY pub_year))::BIGINT AS total_pairs
FROM years"""


def category_author_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap in authors and cross-listed papers between pairs of categories."""
    return catalogue_stats.compute_category_overlap(
        unique_papers(Tables(spark, data_dir).papers())
    )


CATEGORY_AUTHOR_OVERLAP_SQL = f"""
WITH {ALL_MENTIONS},
listed AS (SELECT paper_id, unnest(list_distinct(categories)) AS category FROM catalogue),
members AS (SELECT DISTINCT category, name FROM listed JOIN mentions USING (paper_id)),
sizes AS (SELECT category, count(*) AS n FROM members GROUP BY category),
shared AS (
    SELECT a.category AS category_1, b.category AS category_2, count(*) AS shared_authors
    FROM members a JOIN members b ON a.name = b.name AND a.category < b.category GROUP BY ALL),
crossed AS (
    SELECT a.category AS category_1, b.category AS category_2, count(*) AS n
    FROM listed a JOIN listed b USING (paper_id) GROUP BY ALL)
SELECT shared.*, shared_authors / (a.n + b.n - shared_authors) AS jaccard, coalesce(crossed.n, 0) AS cross_listed
FROM shared LEFT JOIN crossed USING (category_1, category_2)
JOIN sizes a ON a.category = shared.category_1 JOIN sizes b ON b.category = shared.category_2"""


def byline_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of papers and edge rows by byline size."""
    return catalogue_stats.compute_byline_size_distribution(
        unique_papers(Tables(spark, data_dir).papers())
    )


BYLINE_SIZE_PROFILE_SQL = f"""
WITH {CATALOGUE},
sizes AS (
    SELECT len(authors) AS k, count(*) AS n_papers, count(*) * (k * (k - 1) // 2) AS n_edges FROM catalogue GROUP BY k)
SELECT k::INT AS byline_size, n_papers, n_edges,
       sum(n_edges) OVER (ORDER BY k) / nullif(sum(n_edges) OVER (), 0) AS edge_share_up_to
FROM sizes"""
