"""Test the per-step shuffle cost of author embeddings."""

import math

import pytest

from collabgraph.learning.embeddings import compute_author_embeddings
from tests.costs import N_MEMBERS, TEAMS, run_with_stage_metric
from tests.helpers import make_graph, collect_rows


def test_extra_step_shuffles_less_than_one_row_per_author(spark):
    network = make_graph(spark, TEAMS).network
    assert network.max_degree == 21
    (_, n_shuffled_one_step), (vectors, n_shuffled_two_steps) = (
        run_with_stage_metric(
            spark, lambda: compute_author_embeddings(network, steps=n)
        )
        for n in (1, 2)
    )
    assert n_shuffled_two_steps - n_shuffled_one_step < N_MEMBERS
    assert [
        math.hypot(*vector) for _, vector in collect_rows(vectors)
    ] == pytest.approx([1] * N_MEMBERS, abs=1e-5)
