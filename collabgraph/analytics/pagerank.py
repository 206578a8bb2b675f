"""PageRank on the undirected graph, with a guaranteed error bound."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from collabgraph.operators.network import Network
from collabgraph.operators.vertex_values import Arrays, VertexValues


def compute_pagerank(
    network: Network, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return `id` and PageRank `score`, within relative `tolerance` of the exact scores, which average 1.

    Iteration stops once no residual exceeds `tolerance * (1 - damping)`, which bounds every error by
    `tolerance` times the true score. An undirected graph has real eigenvalues, which allows Chebyshev
    acceleration: it converges in about a third of the steps of plain power iteration.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "PageRank needs a damping from 0 to below 1 and a positive tolerance."
        )
    scores = VertexValues(network, _init_scores, value_bytes=8)
    max_residual = tolerance * (1 - damping)
    for weight in _generate_chebyshev_weights(damping):
        if (
            scores.step(np.add, partial(_update_scores, damping, weight, max_residual))
            <= max_residual
        ):
            return scores.finish("update", "double").toDF("id", "score")


def _init_scores(vertices: pa.Table) -> Arrays:
    """Initialize all scores to 1. A vertex's `value` is its contribution to each neighbour: score / degree."""
    degree = vertices["degree"].to_numpy()
    return {"degree": degree, "value": 1 / degree, "previous": np.ones(len(degree))}


def _update_scores(
    damping: float, weight: float, allowed: float, scores: Arrays, shares: np.ndarray
) -> float:
    """Apply one Chebyshev step in place and return the maximum residual of the plain power iteration `update`.

    `update` is the final result only if every block's residual is within `allowed`, so blocks above it drop the array.
    """
    score = scores["value"] * scores["degree"]
    previous = scores["previous"]
    update = 1 - damping + damping * shares
    residual = np.abs(update - score).max()
    scores.update(
        value=(previous + weight * (update - previous)) / scores["degree"],
        previous=score,
    )
    scores["update"] = update if residual <= allowed else update[:0]
    return residual


def _generate_chebyshev_weights(spectral_radius: float):
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight
