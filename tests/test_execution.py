"""Test physical plans for scan pushdown, shuffles and skew handling."""

import re

import pytest
from pyspark.sql.functions import array, col, lit, md5, when

from collabgraph import Graph, build_graph, schemas, unique_papers
from collabgraph.operators import saved_searches
from collabgraph.operators.catalogue import page
from collabgraph.operators.lookup import named_edges
from collabgraph.plans import building, feeds, lookups, searching
from collabgraph.scratch import materialize
from collabgraph.sources.batch_table import BatchTable
from tests import brute_force
from tests.helpers import assert_same_rows, make_df


@pytest.fixture
def plan_of(capsys):
    def get_executed_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("\n+- == Initial Plan ==")[0]

    return get_executed_plan


@pytest.fixture
def as_if_large(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )


def test_filters_and_projections_are_pushed_down(spark, handmade, plan_of):
    assert "LessThan(id,10)" in plan_of(
        lookups.authors_id_range(spark, handmade.folder)
    )
    assert "ReadSchema: struct<src:bigint,dest:bigint>" in plan_of(
        lookups.adjacency(spark, handmade.folder)
    )


def test_feed_page_is_parsed_once(spark, handmade, plan_of):
    assert (
        plan_of(feeds.feed_page_stats(spark, handmade.folder)).count("from_xml(") == 1
    )


def test_papers_are_partially_deduplicated_before_shuffle(handmade, plan_of):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        plan_of(unique_papers(handmade.papers())),
    )


@pytest.mark.parametrize(
    "query", [searching.search_totals, lookups.joint_papers, building.collab_table]
)
def test_queries_use_equi_joins_and_no_python_udfs(
    spark, handmade, plan_of, as_if_large, query
):
    assert not re.search(
        "Cartesian|NestedLoop|Python", plan_of(query(spark, handmade.folder))
    )


def test_small_frontier_is_broadcast_without_shuffle(spark, handmade, plan_of):
    plan = plan_of(handmade.network().send(spark.range(3), at_most=3, repeats_ok=True))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_frontier_does_not_reshuffle_cached_edges(spark, handmade, plan_of):
    with handmade.network() as network:
        network.send(spark.range(3)).count()
        plan_above_edge_scan = plan_of(network.send(spark.range(3))).partition(
            "InMemoryTableScan"
        )[0]
    assert "SortMergeJoin" in plan_above_edge_scan and not re.search(
        r"Exchange|Sort \[", plan_above_edge_scan
    )


def test_build_graph_uses_skew_join_for_hot_author_name(spark, plan_of, as_if_large):
    id_hash = md5(col("id").cast("string"))
    papers = spark.range(20_000, numPartitions=8).select(
        "id", id_hash, id_hash, array(lit("Everyone"), id_hash)
    )
    papers = materialize(papers.toDF("seq", "paper_id", "title", "authors"))
    assert "skew=true" in plan_of(build_graph(papers).collabs)


def test_named_edges_uses_skew_join_for_hot_author_id(spark, plan_of, as_if_large):
    authors = spark.range(30_000, numPartitions=8).withColumn(
        "name", md5(col("id").cast("string"))
    )
    collabs = authors.select(
        when(col("id") % 3 == 0, 0).otherwise(col("id")), "id", "name", "name"
    )
    graph = Graph(
        materialize(authors),
        materialize(collabs.toDF("src", "dest", "paper_id", "title")),
    )
    assert "skew=true" in plan_of(named_edges(graph))


def test_small_search_set_and_single_query_avoid_shuffle_by_word(
    handmade, plan_of, as_if_large
):
    searches = saved_searches.SavedSearches(handmade.searches())
    assert "hashpartitioning" not in plan_of(searches.matches(handmade.papers()))
    assert not re.search(
        "Join|Generate",
        plan_of(saved_searches.filter_by_query(handmade.papers(), "ti:graph+OR+all")),
    )


def test_large_search_set_joins_on_salted_word_without_text_columns(
    spark, handmade, capsys, as_if_large, monkeypatch
):
    monkeypatch.setattr(saved_searches, "FEW_CLAUSE_BYTES", -1)
    totals = searching.search_totals(spark, handmade.folder)
    totals.explain("formatted")
    word_shuffles = re.findall(
        r"Input \[\d+\]: (.*)\nArguments: hashpartitioning\((.*_word.*)",
        capsys.readouterr().out,
    )
    assert word_shuffles and all(
        "_salt" in key and not re.search("title|summary", columns)
        for columns, key in word_shuffles
    )
    assert_same_rows(
        totals, brute_force.search_totals(brute_force.ReferenceData(handmade.folder))
    )


def test_pagination_filters_before_shuffle_and_supports_large_pages(
    spark, handmade, plan_of
):
    plan = plan_of(searching.search_page(spark, handmade.folder))
    assert re.search(r"Filter .*graph.*\n(.*ColumnarToRow\n)?.*FileScan", plan)
    assert page(spark.range(6_000).toDF("seq"), max_results=5_000).count() == 5_000


def test_small_batch_does_not_shuffle_stored_table(
    handmade, tmp_path, plan_of, as_if_large
):
    table = BatchTable(handmade.spark, str(tmp_path), schemas.AUTHORS)
    table.add(handmade.authors())
    assert "hashpartitioning" not in plan_of(
        table.like(handmade.authors().where("id < 2"), ["name"], 2)
    )


@pytest.mark.parametrize("n_changed, n_scans", [(3_000, 1), (3, 3)])
def test_large_upserts_merge_in_one_scan_and_small_upserts_avoid_base_shuffle(
    spark, tmp_path, plan_of, n_changed, n_scans
):
    table = BatchTable(
        spark, str(tmp_path), schemas.AUTHORS, key=["id"], key_is_primary=True
    )
    expected = {}
    for batch, ids in enumerate(
        [range(5_000), range(4_999, 4_999 + n_changed), range(5_001 - n_changed, 5_001)]
    ):
        table.add(
            make_df(
                spark,
                [(author_id, f"batch {batch}") for author_id in ids],
                table.schema,
            )
        )
        expected |= dict.fromkeys(ids, f"batch {batch}")
    plan = plan_of(table.read())
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (
        n_scans,
        1,
    )
    assert_same_rows(table.read(), expected.items())
