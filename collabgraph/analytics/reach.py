"""Approximate neighbourhood sizes at each distance, computed for all authors at once (HyperBall).

The ball of radius d around a vertex is the union of its own and its neighbours' balls of radius d - 1. Each ball is
stored as a fixed-size HyperLogLog sketch, so the cost of a step does not depend on the size of the balls.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import element_at, least, lit, size, xxhash64

from collabgraph.operators.network import Network
from collabgraph.operators.vertex_values import Arrays, VertexValues

# 2^10 registers give a standard error of about 3%, and small neighbourhoods are counted exactly.
SKETCH_BITS = 10
# Capacity and overflow sentinel of the member hash list stored after the registers (ascending, left-padded with zeros).
_LISTED, _TOO_MANY = 96, 2**32 - 1


def estimate_neighbourhood_sizes(
    network: Network, max_depth: int, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return `id` and the array `within`, whose d-th element estimates the number of other vertices within d hops.

    The first element is exact and the array is non-decreasing. It is shorter than `max_depth` if all sketches
    converge early.
    """
    n_bytes = (1 << sketch_bits) + 4 * _LISTED
    balls = VertexValues(
        network,
        partial(_init_sketches, sketch_bits),
        n_bytes,
        lot=xxhash64("id", lit(0)),
    )
    for depth in range(1, max_depth + 1):
        if not balls.step(
            _union_sketches, partial(_merge_neighbour_sketches, depth, max_depth)
        ):
            break
    return balls.finish("within", "array<long>")


def approx_reach(network: Network, depths: tuple[int, ...] = (2, 3)) -> DataFrame:
    """Return the exact `n_coauthors` and an estimated `within_<d>` for each of `depths`, per non-isolated `id`."""
    sizes = estimate_neighbourhood_sizes(network, max(depths))
    return sizes.select(
        "id",
        _reach_at_depth(1).alias("n_coauthors"),
        *(_reach_at_depth(depth).alias(f"within_{depth}") for depth in depths),
    )


def approx_closeness(network: Network, max_depth: int = 10) -> DataFrame:
    """Estimate `harmonic` closeness per non-isolated `id`: the sum of 1/distance to all others within `max_depth`."""
    harmonic_terms = (
        (_reach_at_depth(depth) - _reach_at_depth(depth - 1)) / depth
        for depth in range(2, max_depth + 1)
    )
    return estimate_neighbourhood_sizes(network, max_depth).select(
        "id", sum(harmonic_terms, _reach_at_depth(1).cast("double")).alias("harmonic")
    )


def _reach_at_depth(depth: int) -> Column:
    return element_at("within", least(lit(depth), size("within")))


def _init_sketches(sketch_bits: int, vertices: pa.Table) -> Arrays:
    """Build a singleton sketch for each vertex from its hash (`lot`).

    The low bits select the register, which stores the position of the lowest set bit among the remaining bits.
    """
    hashes = vertices["lot"].to_numpy()
    high_bits = hashes >> sketch_bits | 1 << 64 - sketch_bits
    sketches = np.zeros((len(hashes), (1 << sketch_bits) + 4 * _LISTED), np.uint8)
    sketches[np.arange(len(hashes)), hashes % (1 << sketch_bits)] = np.frexp(
        high_bits & -high_bits
    )[1]
    _get_sketch_members(sketches)[:, -1] = hashes % (_TOO_MANY - 1) + 1
    return {"value": sketches, "within": vertices["degree"].to_numpy()[:, None]}


def _get_sketch_members(sketches: np.ndarray) -> np.ndarray:
    return sketches[:, -4 * _LISTED :].view(np.uint32)


def _union_sketches(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Union sketches row by row. The element-wise maximum suffices if either member list is empty or has overflowed."""
    union = np.maximum(one, other)
    needs_merge = (_get_sketch_members(one)[:, -1] % _TOO_MANY > 0) & (
        _get_sketch_members(other)[:, -1] % _TOO_MANY > 0
    )
    merged = np.sort(
        np.hstack(
            [
                _get_sketch_members(one)[needs_merge],
                _get_sketch_members(other)[needs_merge],
            ]
        )
    )
    merged[:, :-1][merged[:, :-1] == merged[:, 1:]] = 0
    merged.sort()
    merged[merged[:, _LISTED - 1] > 0] = _TOO_MANY
    _get_sketch_members(union)[needs_merge] = merged[:, _LISTED:]
    return union


def _merge_neighbour_sketches(
    depth: int, max_depth: int, balls: Arrays, arrived: np.ndarray
) -> bool:
    """Merge the neighbours' sketches (`arrived`) into `balls` in place and return whether any sketch changed."""
    sketches = _union_sketches(balls["value"], arrived)
    changed = (sketches != balls.pop("value")).any(axis=1)
    if depth > 1:
        sizes = balls["within"][:, -1].copy()
        sizes[changed] = np.maximum(sizes[changed], _sizes(sketches[changed]) - 1)
        balls["within"] = np.column_stack([balls["within"], sizes])
    if depth < max_depth:
        balls["value"] = sketches
    return changed.any()


def _sizes(sketches: np.ndarray) -> np.ndarray:
    sizes = np.count_nonzero(_get_sketch_members(sketches), axis=1)
    overflowed = _get_sketch_members(sketches)[:, -1] == _TOO_MANY
    sizes[overflowed] = np.maximum(
        _estimate_cardinalities(sketches[overflowed, : -4 * _LISTED]), _LISTED + 1
    )
    return sizes


def _estimate_cardinalities(registers: np.ndarray) -> np.ndarray:
    """Estimate each sketch's cardinality with Ertl's estimator, which needs no correction for small or medium sets."""
    n_registers = registers.shape[1]
    weights = np.append(0, 0.5 ** np.arange(1, 65)).astype(np.float32)
    chunks = np.array_split(registers, len(registers) // 256 + 1)
    nonzero_sum = np.concatenate([weights.take(chunk).sum(axis=1) for chunk in chunks])
    zero_fraction = 1 - np.count_nonzero(registers, axis=1) / n_registers
    sigma = zero_fraction + sum(
        zero_fraction ** (2**power) * 2 ** (power - 1)
        for power in range(1, n_registers.bit_length() + 6)
    )
    return np.rint(
        n_registers**2 / (2 * np.log(2)) / (n_registers * sigma + nonzero_sum)
    ).astype(np.int64)
