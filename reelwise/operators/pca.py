"""Principal component analysis (PCA) for centred, low-dimensional vectors."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.vectors import as_matrix


@dataclass(frozen=True)
class PrincipalComponent:
    """A unit-length loading vector and its explained variance ratio."""

    loadings: list[float]
    variance_share: float


def compute_second_moments(points: DataFrame, dimensions: int) -> np.ndarray:
    """Compute the mean outer product of the ``vector`` column in a single Spark pass."""

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram_matrix = np.zeros((dimensions, dimensions))
        row_count = 0
        for vectors in map(as_matrix, filter(len, batches)):
            gram_matrix = gram_matrix + vectors.T @ vectors
            row_count = row_count + len(vectors)
        columns = [
            np.arange(gram_matrix.size),
            gram_matrix.ravel(),
            np.full(gram_matrix.size, row_count),
        ]
        yield pa.record_batch(columns, names=["cell", "total", "rows"])

    partial_sums = points.select("vector").mapInArrow(
        sum_outer_products, "cell bigint, total double, rows bigint"
    )
    means = partial_sums.groupBy("cell").agg(
        F.expr("sum(total) / greatest(sum(rows), 1)")
    )
    moments = np.zeros((dimensions, dimensions))
    for flat_index, mean in means.collect():
        moments.flat[flat_index] = mean
    return moments


def compute_principal_components(
    points: DataFrame, dimensions: int, count: int
) -> list[PrincipalComponent]:
    """Return the top ``count`` principal components of a zero-mean ``vector`` column.

    Each component's sign is chosen so its largest-magnitude loading (the first, if tied) is positive.
    """
    variances, eigenvectors = np.linalg.eigh(compute_second_moments(points, dimensions))
    components = []
    for index in np.argsort(-variances, kind="stable")[:count]:
        eigenvector = eigenvectors[:, index]
        sign = np.sign(eigenvector[np.argmax(np.abs(eigenvector).round(9))])
        variance_share = (
            variances[index] / variances.sum() if variances.sum() > 0 else 0.0
        )
        components.append(
            PrincipalComponent((eigenvector * sign).tolist(), float(variance_share))
        )
    return components
