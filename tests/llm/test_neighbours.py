"""Tests that neighbour search prunes candidates while still matching the brute-force ranking."""

import random

import numpy as np
import pytest

from collabgraph.llm import neighbours
from collabgraph.llm.neighbours import CorpusIndex, InvertedIndex, count_terms
from collabgraph.llm.posting_shards import Queries, Shard
from collabgraph.llm.ragged import Ragged

IDF_WEIGHTS = np.linspace(0.5, 3, 410, dtype=np.float32)


def make_topic_passages(n_passages: int) -> Ragged:
    """Generate passages, sampling passage `i` from the 100 terms of topic `i % 4` and 10 terms shared by all topics."""
    rng = random.Random(0)
    vocabularies = [[*range(topic, 400, 4), *range(400, 410)] for topic in range(4)]
    rows = [
        rng.choices(vocabularies[i % 4], k=rng.randint(20, 120))
        for i in range(n_passages)
    ]
    return Ragged.of_rows(rows, np.uint16)


def rank_passages(index: InvertedIndex, terms: np.ndarray) -> list[int]:
    return np.argsort(-index.scores(terms), kind="stable").tolist()


def test_search_prunes_most_pairs(monkeypatch):
    passages = make_topic_passages(2000)
    pair_counts = []
    original_score_table = Shard.score_table

    def score_table_spy(shard, queries, query_indices):
        pair_counts.append(shard.size * len(query_indices))
        return original_score_table(shard, queries, query_indices)

    monkeypatch.setattr(Shard, "score_table", score_table_spy)
    index = InvertedIndex(
        passages, IDF_WEIGHTS, 70, topics=np.arange(2000) % 4, shard_size=100
    )
    seeds, _ = count_terms(passages.take(np.arange(1, 200, 4)), len(IDF_WEIGHTS))
    hits = index.best(Queries(seeds), np.full(50, 10), topic=1)
    assert hits["passage"].reshape(50, 10).tolist() == [
        rank_passages(index, seeds[row])[:10] for row in range(50)
    ]
    assert sum(pair_counts) < 50 * 2000 / 3


def test_ranking_is_exact_beyond_float32_precision():
    idf = np.array([1024, 1, 1 + 2.0**-20], np.float32)
    index = InvertedIndex(Ragged.of_rows([[0, 1], [0, 2]], np.uint16), idf, 2)
    assert index.best(Queries(Ragged.of_rows([[0, 1, 2]], np.uint16)), np.array([1]))[
        "passage"
    ].tolist() == [1]


@pytest.mark.parametrize("depth", [1, 40, 5000])
def test_duplicate_and_unrelated_passages_break_ties_by_position(depth):
    passages = make_topic_passages(30).take(
        np.arange(3000) % 30 * (np.arange(3000) % 3 == 0)
    )
    index = InvertedIndex(passages, IDF_WEIGHTS, 70, shard_size=500)
    seeds = Ragged.of_rows(
        [*(np.unique(passages[row]) for row in range(30)), [399]], np.uint16
    )
    hits = index.best(Queries(seeds), np.full(31, depth))
    assert hits["passage"].reshape(31, -1).tolist() == [
        rank_passages(index, seeds[row])[:depth] for row in range(31)
    ]


@pytest.mark.parametrize("too_short", [False, True])
def test_merged_top_k_is_complete_even_if_segments_return_too_few_hits(
    spark, monkeypatch, too_short
):
    if too_short:
        monkeypatch.setattr(
            neighbours, "_ample_share", lambda depths, fraction: depths // 10
        )
    passages = make_topic_passages(600)
    passage_ids = np.arange(600)
    df = spark.createDataFrame(
        [(row, passages[row].tobytes()) for row in range(600)], "key long, ids binary"
    )
    seeds = passage_ids[:40]
    depths = np.tile([20, 80], 20)
    is_unused = passage_ids % 5 > 0
    results = CorpusIndex(df, passage_ids, passages.lengths, IDF_WEIGHTS, 16).best(
        seeds, depths, is_unused
    )
    full_index = InvertedIndex(passages, IDF_WEIGHTS, passages.lengths.mean())
    for seed, depth, hits in zip(seeds, depths, results, strict=True):
        assert (
            hits.tolist()
            == [
                row
                for row in rank_passages(full_index, np.unique(passages[seed]))
                if is_unused[row]
            ][:depth]
        )


def test_later_segment_computes_few_exact_scores(monkeypatch):
    passages = make_topic_passages(4400)
    pair_counts = []
    original_pair_scores = InvertedIndex._pair_scores

    def pair_scores_spy(index, queries, seeds, rows):
        pair_counts.append(len(rows))
        return original_pair_scores(index, queries, seeds, rows)

    seeds = count_terms(passages.rows(0, 50), len(IDF_WEIGHTS))[0]
    depths = np.full(50, 10)
    top_k = neighbours._PartialTopK(seeds, 0, depths)
    top_k.extend(
        InvertedIndex(passages.rows(0, 4000), IDF_WEIGHTS, 70), np.arange(4000), depths
    )
    monkeypatch.setattr(InvertedIndex, "_pair_scores", pair_scores_spy)
    top_k.extend(
        InvertedIndex(passages.rows(4000, 4400), IDF_WEIGHTS, 70),
        np.arange(4000, 4400),
        depths,
    )
    assert 0 < sum(pair_counts) < depths.sum() / 5
    full_index = InvertedIndex(passages, IDF_WEIGHTS, 70)
    assert top_k.hits["passage"].reshape(50, 10).tolist() == [
        rank_passages(full_index, seeds[row])[:10] for row in range(50)
    ]


@pytest.mark.parametrize("size", [4, 30])
def test_partial_top_k_across_segments_is_exact_up_to_first_truncation(size):
    passages = make_topic_passages(100).take(np.arange(600) % 100)
    seeds = count_terms(passages.rows(0, 20), len(IDF_WEIGHTS))[0]
    full_index = InvertedIndex(passages, IDF_WEIGHTS, 70)
    top_k = neighbours._PartialTopK(seeds, 0, np.full(20, 30))
    for step, passage_ids in enumerate(
        np.sort(np.random.default_rng(0).permutation(600).reshape(5, -1))
    ):
        top_k.extend(
            InvertedIndex(passages.take(passage_ids), IDF_WEIGHTS, 70),
            passage_ids,
            np.full(20, min(size + 3 * step, 30)),
        )
    for row in range(20):
        seed_hits = top_k.hits[top_k.hits["seed"] == row]
        n_exact = seed_hits["cut"].argmax() + 1 if seed_hits["cut"].any() else 30
        assert seed_hits["cut"].any() == (size < 30)
        assert (
            seed_hits["passage"][:n_exact].tolist()
            == rank_passages(full_index, seeds[row])[:n_exact]
        )


@pytest.mark.parametrize("most_terms", [1, 300, 20_000])
def test_quantized_scores_are_tight_upper_bounds(most_terms):
    rng = np.random.default_rng(0)
    sizes = [*[most_terms] * 5, *rng.integers(1, most_terms + 1, 102)]
    terms = Ragged.of_rows(
        [np.sort(rng.permutation(most_terms + 200)[:size]) for size in sizes], np.uint16
    )
    weights = Ragged(rng.uniform(1, 1.3, len(terms.values)), terms.offsets)
    weight_matrix = np.zeros((len(terms), most_terms + 200))
    weight_matrix[terms.owners(), terms.values] = weights.values
    shard = Shard(terms, weights)
    queries = Queries(terms)
    query_indices = np.arange(len(terms))
    scores = (weight_matrix > 0) @ weight_matrix.T
    slack = shard.score_table(queries, query_indices) - scores / shard.unit
    assert slack.min() > 0 and slack.max() <= most_terms / 2 + 2
    assert (shard.ceilings(queries, query_indices) >= scores.max(axis=1)).all()
