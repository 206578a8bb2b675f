"""Tests for ranking, running totals and pair generation on skewed data."""

import random
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sequence, spark_partition_id

from collabgraph.operators.catalogue import limit_papers, page
from collabgraph.operators.frames import with_group_totals
from collabgraph.operators.ordering import with_row_index, with_preceding_aggregates
from collabgraph.operators.pairing import explode_pairs, pairs_within_groups
from tests.helpers import assert_same_rows, make_df

GROUPS = {
    "hot": random.Random(1).sample(range(-(10**12), 10**12), 300),
    "pair": [7, 3],
    "single": [0],
}


@pytest.fixture
def rows(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )
    return make_df(
        spark,
        [(group, key, key % 11) for group, keys in GROUPS.items() for key in keys],
        "g string, id long, n long",
    )


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_row_indexes_are_contiguous_within_each_group(rows):
    expected = [
        (group, key, index)
        for group, keys in GROUPS.items()
        for index, key in enumerate(sorted(keys))
    ]
    indexed = with_row_index(rows, "place", ["id"], ["g"])
    assert_same_rows(indexed.drop("n"), expected)
    assert largest_partition_share(indexed) < 0.7


def test_running_totals_carry_across_partitions(rows):
    expected = []
    for keys in map(sorted, GROUPS.values()):
        values = [key % 11 for key in keys]
        expected += zip(
            keys, accumulate(values, initial=0), [None, *accumulate(values, max)]
        )
    result = with_preceding_aggregates(
        rows, ["id"], ["g"], sums={"total": "n"}, maxima={"peak": "n"}
    )
    assert_same_rows(result.select("id", "total", "peak"), expected)


def test_group_totals_are_added_to_every_row(rows):
    totals = with_group_totals(rows, "g", low=(F.min, "id"), size=(F.sum, lit(1)))
    assert_same_rows(
        totals.drop("g", "n"),
        [(key, min(keys), len(keys)) for keys in GROUPS.values() for key in keys],
    )


@pytest.mark.parametrize("block", [1, 16, 1_000])
def test_rows_that_share_a_key_are_paired_once(rows, block):
    expected = [
        (group, *pair)
        for group, keys in GROUPS.items()
        for pair in combinations(sorted(keys), 2)
    ]
    assert_same_rows(pairs_within_groups(rows.drop("n"), "id", block), expected)


@pytest.mark.parametrize("block", [1, 3, 128])
def test_explode_pairs_emits_each_index_pair_once(spark, block):
    arrays = [None, [], [1], [2, 2], [5, 4, 3], list(range(6)), list(range(7))]
    expected = [
        (row_id, i, j, left, right)
        for row_id, items in enumerate(arrays)
        for (i, left), (j, right) in combinations(enumerate(items or []), 2)
    ]
    assert_same_rows(
        explode_pairs(
            make_df(spark, enumerate(arrays), "n int, items array<int>"), "items", block
        ),
        expected,
    )


def test_long_author_list_is_exploded_across_partitions(spark):
    pairs = explode_pairs(
        spark.range(1).select(sequence(lit(1), lit(3_000)).alias("byline")), "byline"
    )
    assert pairs.count() == 3_000 * 2_999 // 2
    assert largest_partition_share(pairs) < 0.3


@pytest.mark.parametrize(
    "requested, kept",
    [(0, 0), (5, 5), (15_000, 15_000), (50_000, 20_000), (-1, 20_000)],
)
def test_limit_papers_is_exact_for_any_limit(spark, requested, kept):
    limited = limit_papers(
        spark.range(0, 60_000, 3).toDF("seq").repartition(5), requested
    )
    assert_same_rows(limited, [(3 * i,) for i in range(kept)])


@pytest.mark.parametrize(
    "start, asked, size",
    [
        (0, -1, 10),
        (2, 4, 4),
        (1, 2_500, 2_500),
        (1, 5_000, 2_999),
        (2_998, 10, 2),
        (10**9, 10, 0),
    ],
)
def test_pagination_uses_requested_or_default_page_size(spark, start, asked, size):
    assert_same_rows(
        page(spark.range(3_000).toDF("seq"), start, asked),
        [(start + i,) for i in range(size)],
    )
