"""Test URL filtering and the underlying Bloom filter cascade."""

import random

import pytest
from pyspark.sql.functions import col, lit

from collabgraph.llm.bloom_cascade import Cascade
from collabgraph.llm.queries import URL_RULES, URL_VERDICTS_SQL, get_url_verdicts
from collabgraph.llm.url_filter import apply_url_rules, create_rule_table
from tests.helpers import assert_same_rows, make_df
from tests.llm.samples import get_test_data_folder, run_duckdb_query, table


def test_url_verdicts_match_reference_sql(spark, corpus):
    assert_same_rows(
        get_url_verdicts(spark, corpus), run_duckdb_query(corpus, URL_VERDICTS_SQL)
    )


def test_url_verdicts_plan_has_no_joins_or_python_udfs(spark, capsys):
    get_url_verdicts(spark, get_test_data_folder()).explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Join", "Python", "Arrow", "html"))


def test_cascade_is_exact_despite_first_level_false_positives(spark):
    universe = spark.range(60_000).select("id", col("id").cast("string").alias("key"))
    is_listed = col("id") % 20 == 0
    cascade = Cascade.of(universe.where(is_listed), universe, 60_000)
    assert (
        len(cascade.levels) > 2
        and universe.where(cascade.levels[0].passes("key") & ~is_listed).count() > 1000
    )
    assert universe.where(cascade.contains("key") != is_listed).isEmpty()


@pytest.mark.parametrize("rules_per_pass", [500, 150])
def test_longest_matching_rule_takes_precedence(spark, rules_per_pass):
    rng = random.Random(0)

    def make_host_and_path(min_labels):
        host = ".".join(rng.choices("abcdef", k=rng.randint(min_labels, 4)))
        return host, "".join(rng.choices(["/x", "/y", "/xy"], k=rng.randint(0, 2)))

    rules = [
        (rng.choice(["allow", "block"]), *make_host_and_path(2)) for _ in range(300)
    ]
    url_parts = [make_host_and_path(1) for _ in range(2000)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matches = [
            (len(h + p), v, h + p)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected.append((page_id, *max(matches, default=(0, "unlisted", None))[1:]))

    pages = table(
        spark,
        "pages",
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(url_parts)
        ],
    )
    invalid_rules = [("maybe", "a", ""), ("block", None, "/")]
    rules_df = make_df(
        spark, rules + invalid_rules, "verdict string, host string, path string"
    )
    verdicts = apply_url_rules(pages, rules_df, "unlisted", rules_per_pass)
    assert_same_rows(verdicts.select("page_id", "verdict", "rule"), expected)


@pytest.mark.parametrize(
    "rules, outcome", [(URL_RULES, ("net/", "block")), ([], (None, "allow"))]
)
def test_overwrites_output_columns_and_preserves_others(spark, rules, outcome):
    extra_columns = dict.fromkeys(
        ["host", "verdict", "best", "row", "key"], lit("mine")
    )
    row = apply_url_rules(
        table(spark, "pages", [(1, "http://a.net/")]).withColumns(extra_columns),
        create_rule_table(spark, rules),
    ).first()
    assert (row.host, row.rule, row.verdict, row.best, row.row) == (
        "a.net",
        *outcome,
        "mine",
        "mine",
    )
