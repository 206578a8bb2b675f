"""Tests for blockwise aggregation of vertex values over neighbours."""

import numpy as np
import pytest

from collabgraph.analytics.reach import approx_closeness
from collabgraph.operators import vertex_values
from collabgraph.operators.vertex_values import VertexValues
from tests.brute_force import build_adjacency
from tests.costs import N_MEMBERS, TEAMS, run_with_stage_metric
from tests.helpers import assert_same_rows, make_graph


@pytest.mark.parametrize("factors", [1, [1, -2]], ids=["numbers", "vectors"])
def test_each_neighbour_is_aggregated_once_across_blocks_with_hub_vertex(
    spark, monkeypatch, factors
):
    def init_values(vertices):
        return {"value": np.multiply.outer(vertices["id"].to_numpy(), factors)}

    monkeypatch.setattr(vertex_values, "BLOCK_BYTES", 40_000)
    edges = [
        *TEAMS,
        *((-(2**40), member_id) for member_id in range(N_MEMBERS)),
        (900, 901),
    ]
    values = VertexValues(make_graph(spark, edges).network, init_values, value_bytes=16)
    values.step(np.add, lambda arrays, sums: arrays.update(value=sums) or 0)
    sums_df = values.finish("value", "long" if factors == 1 else "array<long>")
    assert_same_rows(
        sums_df,
        [
            (v, np.multiply(sum(neighbours), factors).tolist())
            for v, neighbours in build_adjacency(edges).items()
        ],
    )


def test_extra_closeness_iterations_shuffle_fewer_rows_than_author_count(spark):
    network = make_graph(spark, TEAMS).network
    assert network.max_degree == 21
    (_, shallow_shuffle_rows), (_, deep_shuffle_rows) = (
        run_with_stage_metric(spark, lambda: approx_closeness(network, depth))
        for depth in (2, 4)
    )
    assert deep_shuffle_rows - shallow_shuffle_rows < N_MEMBERS
