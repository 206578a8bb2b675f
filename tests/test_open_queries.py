"""Tests for queries with no unique result: check estimates against exact values and models against held-out data."""

import math
import random
from collections import Counter
from functools import cache
from itertools import pairwise

import pytest

from collabgraph.plans import distances, estimates, models
from tests import brute_force
from tests.brute_force import group_by, bfs_distances, build_adjacency, drop_nulls
from tests.helpers import parametrize_queries, collect_rows


def share(checks) -> float:
    checks = list(checks)
    return sum(checks) / len(checks) if checks else 1.0


def by_id(result, ids) -> dict:
    """Index rows by their first column, asserting that it contains each of `ids` exactly once."""
    assert Counter(result[0].to_pylist()) == Counter(set(ids))
    return {row[0]: row[1:] for row in collect_rows(result)}


@cache
def shell_sizes(data) -> dict:
    """Count the other vertices at each distance from every non-isolated vertex, sampling at most 1,000 sources."""
    vertices = random.Random(0).sample(
        sorted(data.neighbours), min(len(data.neighbours), 1_000)
    )
    return {
        vertex: Counter(filter(None, bfs_distances(data.neighbours, vertex).values()))
        for vertex in vertices
    }


def count_within_depth(distance_counts: Counter, depth: int) -> int:
    return sum(
        count for distance, count in distance_counts.items() if distance <= depth
    )


@parametrize_queries(distances.strongest_chain)
def test_strongest_chain_is_minimum_cost_path_within_depth_limit(result, data):
    chains = by_id(result, dict(data.found(data.by_name)))
    for request_id, source, target, limit in (
        request for request in data.by_name if request[0] in chains
    ):
        cost, path = chains[request_id][0], [
            int(vertex) for vertex in chains[request_id][1].split(">")
        ]
        assert (path[0], path[-1]) == (source, target) and len(path) - 1 <= limit
        assert cost == pytest.approx(
            sum(brute_force.link_cost(data, *edge) for edge in pairwise(path))
        )
        assert cost == pytest.approx(
            brute_force.least_cost(data, source, target, limit)
        )


@parametrize_queries(estimates.approx_category_authors)
def test_category_author_estimates_are_within_five_percent(result, data):
    names_by_group = {}
    for paper in (
        paper for paper in data.papers if paper.published and drop_nulls(paper.authors)
    ):
        for category in drop_nulls(paper.categories):
            for group in [
                (category, paper.published.year),
                (category, None),
                (None, paper.published.year),
                (None, None),
            ]:
                names_by_group.setdefault(group, set()).update(
                    drop_nulls(paper.authors)
                )
    assert Counter(row[:2] for row in collect_rows(result)) == Counter(
        set(names_by_group)
    )
    for category, year, estimate in collect_rows(result):
        assert estimate == pytest.approx(
            len(names_by_group[category, year]), rel=0.05, abs=2
        )


@parametrize_queries(estimates.approx_reach)
def test_reach_estimates_are_within_twenty_percent(result, data):
    rows = by_id(result, data.neighbours)
    assert all(
        len(data.neighbours[vertex]) == reach_1 <= reach_2 <= reach_3
        for vertex, (reach_1, reach_2, reach_3) in rows.items()
    )
    for depth in (2, 3):
        expected = {
            vertex: count_within_depth(counts, depth)
            for vertex, counts in shell_sizes(data).items()
        }
        assert (
            share(
                rows[v][depth - 1] == pytest.approx(exact, rel=0.2, abs=2)
                for v, exact in expected.items()
            )
            >= 0.95
        )


@parametrize_queries(estimates.approx_closeness)
def test_closeness_estimates_are_within_fifteen_percent(result, data):
    rows = by_id(result, data.neighbours)
    expected = {
        v: sum(counts[depth] / depth for depth in range(1, 11))
        for v, counts in shell_sizes(data).items()
    }
    assert (
        share(
            rows[vertex][0] == pytest.approx(exact, rel=0.15, abs=1)
            for vertex, exact in expected.items()
        )
        >= 0.95
    )


@parametrize_queries(estimates.approx_distance_distribution)
def test_distance_distribution_is_within_five_percentage_points(result, data):
    distance_counts = sum(shell_sizes(data).values(), Counter())
    cdf = [fraction for _, (fraction,) in sorted(by_id(result, range(1, 11)).items())]
    assert cdf == sorted(cdf) and 0 <= cdf[0] and cdf[-1] <= 1
    assert cdf == pytest.approx(
        [
            count_within_depth(distance_counts, depth) / (distance_counts.total() or 1)
            for depth in range(1, 11)
        ],
        abs=0.05,
    )


@parametrize_queries(estimates.approx_betweenness)
def test_betweenness_estimates_are_within_tolerance_and_preserve_zeros(result, data):
    rows = by_id(result, data.neighbours)
    exact = brute_force.betweenness(data.neighbours)
    for vertex, (estimate,) in rows.items():
        assert estimate >= 0 and abs(estimate - exact[vertex]) <= (
            0.015 + exact[vertex] / 4 if exact[vertex] else 0
        )
    assert sum(estimate for (estimate,) in rows.values()) == pytest.approx(
        exact.total(), rel=0.15
    )


@parametrize_queries(estimates.approx_pair_distances)
def test_pair_distance_estimates_are_upper_bounds_and_exact_for_short_paths(
    result, data
):
    pairs = {
        label.label_id: (data.id_of.get(label.name_1), data.id_of.get(label.name_2))
        for label in data.name_labels
    }
    errors = []
    for label_id, (connected, estimate) in by_id(
        result, (key for key, pair in pairs.items() if None not in pair)
    ).items():
        exact = bfs_distances(data.neighbours, pairs[label_id][0], limit=estimate).get(
            pairs[label_id][1]
        )
        assert connected == (estimate is not None) == (exact is not None)
        if connected:
            assert estimate == exact or exact > 2
            errors.append(estimate - exact)
    assert share(error <= 3 for error in errors) >= 0.8


@parametrize_queries(models.predict_collaborations)
def test_predicted_collaborations_are_new_and_meet_hit_rate_threshold(result, data):
    dated_papers = [paper for paper in data.catalogue if paper.published]
    train_author_lists = [
        paper.names for paper in dated_papers if paper.published.year < 2022
    ]
    known_authors = {name for names in train_author_lists for name in names}
    train_adjacency = build_adjacency(train_author_lists)
    test_adjacency = build_adjacency(
        paper.names for paper in dated_papers if paper.published.year >= 2022
    )
    predicted = {}
    for name, rows in group_by(
        sorted(collect_rows(result)), lambda row: row[0]
    ).items():
        _, ranks, candidates, scores = zip(*rows)
        predicted[name] = set(candidates)
        assert (
            list(ranks) == list(range(1, len(predicted[name]) + 1)) and len(ranks) <= 10
        )
        assert list(scores) == sorted(filter(math.isfinite, scores), reverse=True)
        assert predicted[name] <= known_authors and predicted[name].isdisjoint(
            {name, *train_adjacency[name]}
        )
    new_coauthors = {
        name: (test_adjacency.get(name, set()) & known_authors) - coauthors
        for name, coauthors in train_adjacency.items()
    }
    if len(train_author_lists) >= 100:
        assert (
            share(
                bool(new & predicted.get(name, set()))
                for name, new in new_coauthors.items()
                if new
            )
            >= 0.35
        )


@parametrize_queries(models.predict_category)
def test_predicted_categories_are_training_labels_and_meet_accuracy_threshold(
    result, data
):
    labels = {
        paper.paper_id: (paper.categories or [None])[0] for paper in data.catalogue
    }
    pre_cutoff_ids = (
        paper.paper_id
        for paper in data.catalogue
        if paper.published and paper.published.year < 2022
    )
    train_labels = {
        paper_id: labels[paper_id]
        for paper_id in pre_cutoff_ids
        if labels[paper_id] is not None
    }
    rows = by_id(result, labels.keys() - train_labels.keys())
    allowed = set(train_labels.values()) or {None}
    assert all(
        predicted in allowed and 0 <= confidence <= 1
        for predicted, confidence in rows.values()
    )
    if len(train_labels) >= 1_000:
        assert (
            share(
                row[0] == labels[paper_id]
                for paper_id, row in rows.items()
                if labels[paper_id]
            )
            >= 0.55
        )


@parametrize_queries(models.match_author_names)
def test_name_matches_are_symmetric_and_meet_accuracy_threshold(result, data):
    held_out = [label for label in data.name_labels if label.held_out]
    rows = by_id(result, (label.label_id for label in held_out))
    assert all(
        0 <= probability <= 1 and predicted == (probability >= 0.5)
        for probability, predicted in rows.values()
    )
    for labels in group_by(
        held_out, lambda label: frozenset((label.name_1, label.name_2))
    ).values():
        assert len({rows[label.label_id] for label in labels}) == 1
    if len(data.name_labels) - len(held_out) >= 200:
        assert (
            share(
                rows[x.label_id][1] == x.same_person
                for x in held_out
                if x.same_person is not None
            )
            >= 0.8
        )


@parametrize_queries(models.author_embeddings)
def test_embeddings_have_unit_norm_and_are_closer_for_coauthors(result, data):
    vectors = {
        vertex: vector for vertex, (vector,) in by_id(result, data.neighbours).items()
    }
    assert all(
        len(vector) == 32 and math.hypot(*vector) == pytest.approx(1, abs=1e-3)
        for vector in vectors.values()
    )
    if len(vectors) > 300:
        rng, vertices = random.Random(0), sorted(vectors)
        positives = rng.choices(
            [(u, v) for u in vertices for v in data.neighbours[u]], k=5_000
        )
        random_pairs = (rng.sample(vertices, 2) for _ in positives)
        negatives = [(u, v) for u, v in random_pairs if v not in data.neighbours[u]]
        pair_distances = (
            [math.dist(vectors[u], vectors[v]) for u, v in pairs]
            for pairs in (positives, negatives)
        )
        assert (
            share(
                positive_dist < negative_dist
                for positive_dist, negative_dist in zip(*pair_distances)
            )
            >= 0.9
        )


@parametrize_queries(models.split_namesakes)
def test_every_author_mention_gets_a_person_id_not_shared_across_names(result, data):
    rows = collect_rows(result)
    assert Counter(row[:2] for row in rows) == Counter(
        {(p.paper_id, name) for p in data.catalogue for name in p.names}
    )
    persons = {(name, person_id) for _, name, person_id, _ in rows}
    assert len(persons) == len({person_id for _, person_id in persons})
    counts = Counter(name for name, _ in persons)
    assert all(n_persons == counts[name] for _, name, _, n_persons in rows)
