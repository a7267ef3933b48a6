"""Approximate Euclidean silhouette scores, computed in time linear in the number of points.

Each cluster is split into small cells, and each cell is summarized by the count, mean and
covariance of its points. These give a point's mean squared distance to a cell exactly, and a
second-order approximation of its mean distance. The mean silhouette is typically within 0.001 of
the exact value.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.vectors import as_matrix, find_nearest_centroids
from reelwise.operators.arrays import sum_rows_by_label
from reelwise.operators.sampling import sample_pivots
from reelwise.session import full_width

# A cell contains the points of one cluster that share the same nearest pivot.
NUM_PIVOTS = 512
_ROWS_PER_BLOCK = 256


def compute_silhouettes(points: DataFrame, seed: int) -> DataFrame:
    """Return ``id, cluster, silhouette`` for materialized ``id, vector, cluster`` points.

    The silhouette is null if there is only one cluster.
    """
    pivots = sample_pivots(points, NUM_PIVOTS, seed)
    cells = _Cells.of(points, pivots) if len(pivots) else None
    if cells is None or len(cells.labels) < 2:
        return points.selectExpr("id", "cluster", "double(NULL) AS silhouette")
    repartitioned_df = points.repartition(full_width(points.sparkSession), "id")
    return repartitioned_df.mapInArrow(
        cells.score, "id string, cluster int, silhouette double"
    )


@dataclass(frozen=True)
class _Cells:
    """Summary statistics for each cell.

    ``members[cell, j]`` is the cell's point count if it belongs to cluster ``labels[j]``, else 0.
    """

    labels: np.ndarray
    members: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def of(cls, points: DataFrame, pivots: np.ndarray) -> "_Cells":
        partial_sums = points.select("cluster", "vector").mapInArrow(
            partial(_compute_cell_moments, pivots=pivots),
            "cell long, sums array<double>",
        )
        grouped_sums = partial_sums.select("cell", F.posexplode("sums")).groupBy(
            "cell", "pos"
        )
        totals_table = grouped_sums.agg(F.sum("col")).toArrow()
        cell_ids, positions, totals = (
            column.to_numpy() for column in totals_table.columns
        )
        augmented_dim = pivots.shape[1] + 1
        moments = totals[np.lexsort((positions, cell_ids))].reshape(
            -1, augmented_dim, augmented_dim
        )
        counts = moments[:, :1, :1]
        means = moments[:, :1, 1:] / counts
        covariances = moments[:, 1:, 1:] / counts - means * means.transpose(0, 2, 1)
        cluster_ids = np.unique(cell_ids) // len(pivots)
        labels = np.unique(cluster_ids)
        return cls(
            labels,
            counts[:, 0] * (cluster_ids[:, None] == labels),
            means[:, 0],
            covariances,
        )

    def mean_distances(self, vectors: np.ndarray) -> np.ndarray:
        """Estimate the mean distance from each vector to the points of each cluster."""
        cell_variances = np.trace(self.covariances, axis1=1, axis2=2)
        mean_sq_dist = (
            np.square(vectors).sum(axis=1)[:, None] - 2 * vectors @ self.means.T
        )
        mean_sq_dist += np.square(self.means).sum(axis=1) + cell_variances
        mean_sq_dist[mean_sq_dist < 1e-12] = 0.0
        # RMS distance overestimates the mean, so correct it by the squared distance's variance per cell.
        cov_dot_means = np.einsum("cij,cj->ci", self.covariances, self.means)
        quadratic_form = (
            _outer_products(vectors)
            @ self.covariances.reshape(len(cov_dot_means), -1).T
        )
        quadratic_form += (cov_dot_means * self.means).sum(
            axis=1
        ) - 2 * vectors @ cov_dot_means.T
        variance = np.maximum(4 * quadratic_form, 0.0)
        relative_variance = np.divide(
            variance,
            mean_sq_dist**2,
            out=np.zeros_like(mean_sq_dist),
            where=mean_sq_dist > 0,
        )
        distances = np.sqrt(mean_sq_dist / (1 + np.minimum(relative_variance, 4) / 4))
        return distances @ self.members / self.members.sum(axis=0)

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            blocks = np.array_split(as_matrix(batch), len(batch) // _ROWS_PER_BLOCK + 1)
            distances = np.vstack([self.mean_distances(block) for block in blocks])
            is_own_cluster = batch["cluster"].to_numpy()[:, None] == self.labels
            cluster_sizes = is_own_cluster @ self.members.sum(axis=0)
            intra_dist = (
                distances[is_own_cluster]
                * cluster_sizes
                / np.maximum(cluster_sizes - 1, 1)
            )
            inter_dist = np.where(is_own_cluster, np.inf, distances).min(axis=1)
            max_dist = np.maximum(intra_dist, inter_dist)
            is_defined = (cluster_sizes > 1) & (max_dist > 0)
            silhouettes = np.divide(
                inter_dist - intra_dist,
                max_dist,
                out=np.zeros(len(batch)),
                where=is_defined,
            )
            yield batch.select(["id", "cluster"]).append_column(
                "silhouette", pa.array(silhouettes)
            )


def _outer_products(vectors: np.ndarray) -> np.ndarray:
    return (vectors[:, :, None] * vectors[:, None, :]).reshape(len(vectors), -1)


def _compute_cell_moments(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of the augmented vectors ``[1, *vector]`` for each cell."""
    for batch in filter(len, batches):
        vectors = as_matrix(batch)
        cell_ids = (
            batch["cluster"].to_numpy() * len(pivots)
            + find_nearest_centroids(vectors, pivots)[0]
        )
        unique_cells, cell_indices = np.unique(cell_ids, return_inverse=True)
        sums = sum_rows_by_label(
            cell_indices,
            _outer_products(np.insert(vectors, 0, 1, axis=1)),
            len(unique_cells),
        )
        yield pa.record_batch({"cell": unique_cells, "sums": list(sums)})
