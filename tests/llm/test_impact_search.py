"""Tests for top-k inner product search against a brute-force reference."""

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from collabgraph.llm.impact_search import ImpactIndex, find_top_inner_products
from collabgraph.llm.queries import NEAREST_EMBEDDINGS_SQL, find_nearest_embeddings
from tests.helpers import assert_same_rows, make_df
from tests.llm.samples import run_duckdb_query

VECTOR_SCHEMA = "vec_id long, vector array<long>"
_RNG = np.random.default_rng(0)
VECTOR_DATASETS = {
    "dense": _RNG.normal(0, 32, (1500, 64)).astype(np.int64),
    "ties": _RNG.integers(-1, 2, (600, 4)),
    "sparse": _RNG.integers(0, 999, (600, 40)) * (_RNG.random((600, 40)) < 0.05),
    "large and nearly equal": 10**8 + _RNG.integers(-2, 3, (600, 16)),
    "zero": np.zeros((60, 3), np.int64),
}


def brute_force_top_k(vectors: np.ndarray, query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = (vectors @ vectors[query_id]).tolist()
        top_ids = sorted(
            set(range(len(vectors))) - {query_id},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def test_nearest_embeddings_match_sql_reference(spark, corpus):
    assert_same_rows(
        find_nearest_embeddings(spark, corpus),
        run_duckdb_query(corpus, NEAREST_EMBEDDINGS_SQL),
    )


@pytest.mark.parametrize("vectors", VECTOR_DATASETS.values(), ids=VECTOR_DATASETS)
def test_index_search_matches_brute_force(vectors):
    ids = np.arange(len(vectors))
    actual = np.hstack(
        list(ImpactIndex(ids, vectors).search(ids[::4], vectors[::4], k=5))
    ).T.tolist()
    assert sorted(actual) == sorted(
        [q, v, score] for q, _, v, score in brute_force_top_k(vectors, ids[::4], 5)
    )


def test_search_terminates_early_with_close_neighbours():
    vectors = VECTOR_DATASETS["dense"].copy()
    vectors[:10] = vectors[0]
    index = ImpactIndex(np.arange(len(vectors)), vectors)
    assert next(index.search(np.array([0]), vectors[:1], k=5))[1].tolist() == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert index.postings_read < vectors.size / 2


def test_search_across_shards_and_blocks_matches_brute_force(spark):
    df = make_df(
        spark, list(enumerate(VECTOR_DATASETS["ties"].tolist())), VECTOR_SCHEMA
    )
    df = df.withColumns(
        dict.fromkeys(["shard", "block", "score", "place"], lit("mine"))
    )
    actual = find_top_inner_products(
        df.where("vec_id % 10 = 0"), df, k=3, shard_size=100, block_size=25
    )
    assert_same_rows(
        actual, brute_force_top_k(VECTOR_DATASETS["ties"], range(0, 600, 10), 3)
    )


def test_pads_short_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    df = make_df(spark, [(1, [2, 3]), (2, []), (3, [-1, 0, 9])], VECTOR_SCHEMA)
    assert_same_rows(
        find_top_inner_products(df.where("vec_id = 1"), df, k=5),
        [(1, 1, 2, 0), (1, 2, 3, -2)],
    )


def test_raises_when_scores_could_overflow(spark):
    df = make_df(spark, [(1, [2**40]), (2, [2**40])], VECTOR_SCHEMA)
    with pytest.raises(PythonException, match="too long"):
        find_top_inner_products(df, df, k=1).collect()
