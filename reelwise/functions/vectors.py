"""Expressions for a ``vector`` column containing fixed-length arrays of doubles."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwise.functions.numbers import ROUNDING_SCALE, double_literal


def squared_norm() -> Column:
    """Return the squared L2 norm of the vector."""
    return F.expr("aggregate(vector, 0D, (total, value) -> total + value * value)")


def squared_distance_to(point: Sequence[float]) -> Column:
    """Return the squared Euclidean distance from the vector to ``point``."""
    diffs = (
        f"(vector[{dim}] - {double_literal(value)})" for dim, value in enumerate(point)
    )
    return F.expr(" + ".join(f"{diff} * {diff}" for diff in diffs))


def dot_product(direction: Sequence[float]) -> Column:
    """Return the dot product of the vector and the constant vector ``direction``."""
    terms = (
        f"vector[{dim}] * {double_literal(value)}"
        for dim, value in enumerate(direction)
    )
    return F.expr(" + ".join(terms))


def mean_vector(n_dims: int) -> Column:
    """Return an aggregate expression for the element-wise mean of the vectors."""
    return F.expr(f"array({', '.join(f'avg(vector[{dim}])' for dim in range(n_dims))})")


def as_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert a non-empty Arrow batch to a matrix with one vector per row. Runs on executors."""
    return pc.list_flatten(rows["vector"]).to_numpy().reshape(rows.num_rows, -1)


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid index and squared distance. Runs on executors.

    Distances are compared at nine decimal places, with ties broken by lowest centroid index.
    """
    sq_distances = vectors @ (-2 * centroids.T)
    sq_distances += np.einsum("ij,ij->i", vectors, vectors)[:, None]
    sq_distances += np.square(centroids).sum(axis=1)
    labels = np.floor(sq_distances * ROUNDING_SCALE + 0.5).argmin(axis=1)
    return labels, np.maximum(sq_distances[np.arange(len(vectors)), labels], 0.0)
