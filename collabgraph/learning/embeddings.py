"""Author embeddings that place collaborators close together."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, xxhash64

from collabgraph.operators.network import Network
from collabgraph.operators.vertex_values import Arrays, VertexValues


def compute_author_embeddings(
    network: Network, dimensions: int = 32, steps: int = 4, seed: int = 0
) -> DataFrame:
    """Compute a unit-length `embedding` for each `id` that has a link.

    Every vertex starts with a random vector, which is repeatedly replaced by the normalised mean of itself and its
    neighbours. This is power iteration on the random-walk matrix with early stopping: differences within a
    neighbourhood decay first, while those between communities remain.
    """
    initial_vector = array(
        *(
            xxhash64("id", lit(seed), lit(axis)).cast("double")
            for axis in range(dimensions)
        )
    )
    vectors = VertexValues(
        network, _init_embeddings, 8 * dimensions, direction=initial_vector
    )
    for _ in range(steps):
        vectors.step(np.add, _update_embeddings)
    return vectors.finish("value", "array<double>").select(
        "id", col("value").cast("array<float>").alias("embedding")
    )


def _init_embeddings(vertices: pa.Table) -> Arrays:
    initial_vectors = vertices["direction"].combine_chunks().flatten().to_numpy()
    return {"value": _l2_normalise(initial_vectors.reshape(len(vertices), -1))}


def _update_embeddings(vectors: Arrays, neighbours: np.ndarray) -> float:
    vectors["value"] = _l2_normalise(vectors["value"] + neighbours)
    return 0


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
