"""Distributed k-means that is deterministic for a given dataset and seed, regardless of partitioning.

MLlib initialises from per-partition samples and scans the data separately for every run. Here,
sampling is based on ids, and one scan serves all initialisations and cluster counts: each task
aggregates its points into per-cluster totals, and only those are collected to the driver. Every
point contributes to initialisation and to every iteration of every run.

``points`` always has an ``id`` and a standardised ``vector``, and should be materialized.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.numbers import round_half_up
from reelwise.functions.vectors import (
    as_matrix,
    find_nearest_centroids,
    squared_distance_to,
)
from reelwise.operators.arrays import sum_rows_by_label
from reelwise.operators.sampling import sample_pivots

NUM_INITS = 10
MAX_ITERATIONS = 300
# Initialisation pre-aggregates all points into this many cells, and at least four per cluster.
SEEDING_CELLS = 384
# A run has converged when another iteration would reassign at most this fraction of the points.
REASSIGNMENT_TOLERANCE = 0.004
# Lloyd iterations from given centroids stop when the sum of squared centroid shifts is at most this.
SHIFT_TOLERANCE = 1e-4
# Above this many tasks, partial totals are merged with a shuffle before being collected.
GATHERED_TASKS = 64


@dataclass(frozen=True)
class ClusteringStats:
    """Statistics from one pass that assigns every point to its nearest centroid in ``centres``."""

    centres: np.ndarray
    sizes: np.ndarray
    sums: np.ndarray
    cost: float
    moved: float
    farthest_cost: float
    farthest_point: np.ndarray

    @property
    def means(self) -> np.ndarray:
        """The mean of each cluster. An empty cluster keeps its centroid."""
        sizes = self.sizes[:, None]
        return np.where(sizes > 0, self.sums / np.maximum(sizes, 1), self.centres)

    @property
    def inertia(self) -> float:
        """The sum of squared distances from the points to their cluster's mean."""
        cost_reduction = self.sizes @ np.square(self.means - self.centres).sum(axis=1)
        return round(max(self.cost - float(cost_reduction), 0.0), 6)

    @property
    def wastes_a_cluster(self) -> bool:
        """Whether a cluster is empty while some point has a nonzero distance to its centroid."""
        return not self.sizes.all() and self.farthest_cost > 0

    def next_centres(self) -> np.ndarray:
        """Return the sorted means, relocating one empty cluster to the farthest point if needed."""
        centres = self.means
        if self.wastes_a_cluster:
            centres[np.argmin(self.sizes)] = self.farthest_point
        return _sort_centroids(centres)


def fit(
    points: DataFrame, cluster_counts: Iterable[int], seed: int
) -> dict[int, ClusteringStats]:
    """Run ``NUM_INITS`` initialisations to convergence and return the best for each cluster count.

    Inertia never increases with the cluster count. The result is empty if there are no points.
    """
    initial_centres = _generate_initial_centroids(points, sorted(cluster_counts), seed)
    best_by_k: dict[int, ClusteringStats] = {}
    for clustering in _run_until_converged(points, initial_centres):
        k = len(clustering.centres)
        if k not in best_by_k or clustering.inertia < best_by_k[k].inertia * (1 - 1e-6):
            best_by_k[k] = clustering

    for smaller_k, larger_k in zip(best_by_k, list(best_by_k)[1:]):
        if best_by_k[larger_k].inertia > best_by_k[smaller_k].inertia:
            padded_centres = np.resize(
                best_by_k[smaller_k].means, best_by_k[larger_k].centres.shape
            )
            (best_by_k[larger_k],) = _run_until_converged(points, [padded_centres])
    return best_by_k


def run_lloyd(points: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, int]:
    """Run Lloyd's algorithm from ``centres`` and return the final centroids and iteration count."""
    for iteration in range(1, MAX_ITERATIONS + 1):
        previous = centres
        centres = evaluate_centroids(points, [centres])[0].means
        if np.square(centres - previous).sum() <= SHIFT_TOLERANCE:
            return centres, iteration
    return centres, MAX_ITERATIONS


def assign(
    points: DataFrame, centres: Sequence[Sequence[float]], squared: bool = True
) -> DataFrame:
    """Add the index of the nearest centroid as ``cluster`` and the ``distance`` to it.

    Distances, squared or not, are compared at nine decimals; ties go to the lower index.
    """
    if len(centres) == 0:
        return points.selectExpr(
            "*", "int(NULL) AS cluster", "double(NULL) AS distance"
        )
    distance_cols = {}
    for index, centre in enumerate(centres):
        squared_distance = squared_distance_to(centre)
        distance_cols[f"_gap{index}"] = (
            squared_distance if squared else F.sqrt(squared_distance)
        )
    candidates = [
        F.struct(
            round_half_up(name).alias("key"),
            F.lit(index).alias("number"),
            F.col(name).alias("gap"),
        )
        for index, name in enumerate(distance_cols)
    ]
    with_nearest = points.withColumns(distance_cols).withColumn(
        "_nearest", F.array_min(F.array(*candidates))
    )
    distance_sql = "sqrt(_nearest.gap)" if squared else "_nearest.gap"
    return with_nearest.selectExpr(
        *points.columns, "_nearest.number AS cluster", f"{distance_sql} AS distance"
    )


def evaluate_centroids(
    points: DataFrame,
    trials: Sequence[np.ndarray],
    earlier: Sequence[np.ndarray] | None = None,
) -> list[ClusteringStats]:
    """Evaluate several sets of centroids in one pass over the points.

    If ``earlier`` provides each trial's previous centroids, also count the reassigned points.
    """
    if not trials:
        return []
    partial_stats = points.select("vector").mapInArrow(
        partial(_compute_partial_stats, trials=trials, earlier=earlier),
        "trial int, totals array<double>, farthest array<double>",
    )
    if points.rdd.getNumPartitions() > GATHERED_TASKS:
        partial_stats = partial_stats.groupBy("trial").applyInArrow(
            _merge_partial_stats, partial_stats.schema
        )
    collected = partial_stats.toArrow()
    trial_ids = collected["trial"].to_numpy()

    clusterings = []
    for trial, centres in enumerate(trials):
        (merged,) = _merge_partial_stats(
            collected.filter(trial_ids == trial)
        ).to_pylist()
        totals = np.reshape(merged["totals"], (len(centres), -1))
        clusterings.append(
            ClusteringStats(
                centres=centres,
                sizes=totals[:, 0],
                cost=float(totals[:, 1].sum()),
                moved=float(totals[:, 2].sum()),
                sums=totals[:, 3:],
                farthest_cost=merged["farthest"][0],
                farthest_point=np.array(merged["farthest"][1:]),
            )
        )
    return clusterings


def _run_until_converged(
    points: DataFrame, initial_centres: Sequence[np.ndarray]
) -> list[ClusteringStats]:
    """Run each initialisation to convergence, sharing one scan per iteration."""
    clusterings = evaluate_centroids(points, initial_centres)
    active_trials = list(range(len(initial_centres)))
    for _ in range(MAX_ITERATIONS):
        if not active_trials:
            break
        current = [clusterings[trial] for trial in active_trials]
        updated = evaluate_centroids(
            points,
            [stats.next_centres() for stats in current],
            [stats.centres for stats in current],
        )
        for trial, before, after in zip(list(active_trials), current, updated):
            if (
                after.moved <= REASSIGNMENT_TOLERANCE * after.sizes.sum()
                and not before.wastes_a_cluster
            ):
                active_trials.remove(trial)
            else:
                clusterings[trial] = after
    return clusterings


def _generate_initial_centroids(
    points: DataFrame, cluster_counts: Sequence[int], seed: int
) -> list[np.ndarray]:
    """Return deduplicated initial centroid sets for all runs by clustering pre-aggregated cells."""
    pivots = sample_pivots(points, max(SEEDING_CELLS, 4 * cluster_counts[-1]), seed)
    if not len(pivots):
        return []
    (cells,) = evaluate_centroids(points, [pivots])
    initial_centres = (
        _cluster_cells(cells, k, np.random.default_rng([seed % 2**32, k, init_idx]))
        for k in cluster_counts
        for init_idx in range(NUM_INITS)
    )
    return list({centres.tobytes(): centres for centres in initial_centres}.values())


def _sort_centroids(centres: np.ndarray) -> np.ndarray:
    """Sort centroids lexicographically so that identical clusterings get identical labels."""
    return centres[np.lexsort(centres.round(6).T[::-1])]


def _compute_partial_stats(
    batches: Iterator[pa.RecordBatch],
    trials: Sequence[np.ndarray],
    earlier: Sequence[np.ndarray] | None,
) -> Iterator[pa.RecordBatch]:
    """Aggregate one partition into size, cost, reassignments and coordinate sums per trial and cluster."""
    totals = [np.zeros((len(centres), 3 + centres.shape[1])) for centres in trials]
    farthest = [[0.0, *centres[0]] for centres in trials]
    for batch in filter(len, batches):
        vectors = as_matrix(batch)
        for trial, centres in enumerate(trials):
            labels, costs = find_nearest_centroids(vectors, centres)
            previous_labels = (
                find_nearest_centroids(vectors, earlier[trial])[0]
                if earlier
                else labels
            )
            point_stats = np.column_stack(
                [np.ones(len(labels)), costs, labels != previous_labels, vectors]
            )
            totals[trial] += sum_rows_by_label(labels, point_stats, len(centres))
            costs = costs.round(9)
            farthest_point = _sort_centroids(vectors[costs == costs.max()])[-1]
            farthest[trial] = max(farthest[trial], [costs.max(), *farthest_point])
    yield pa.record_batch(
        {
            "trial": pa.array(range(len(trials)), pa.int32()),
            "totals": [total.ravel() for total in totals],
            "farthest": farthest,
        }
    )


def _merge_partial_stats(tallies: pa.Table) -> pa.Table:
    """Merge one trial's partial statistics into a single row."""
    return pa.table(
        {
            "trial": tallies["trial"][:1],
            "totals": [np.sum(tallies["totals"].to_pylist(), axis=0)],
            "farthest": [max(tallies["farthest"].to_pylist())],
        }
    )


def _cluster_cells(
    cells: ClusteringStats, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means++ and Lloyd iterations on the cell means, weighted by cell size."""
    vectors = cells.means.round(9)
    weights = cells.sizes
    weighted = np.column_stack([weights, vectors * weights[:, None]])
    centres = _init_kmeans_plus_plus(vectors, weights, count, rng)
    for _ in range(MAX_ITERATIONS):
        totals = sum_rows_by_label(
            find_nearest_centroids(vectors, centres)[0], weighted, count
        )
        cluster_sizes, previous = totals[:, :1], centres
        centres = np.where(
            cluster_sizes > 0, totals[:, 1:] / np.maximum(cluster_sizes, 1), centres
        )
        if np.square(centres - previous).sum() <= SHIFT_TOLERANCE:
            break
    return _sort_centroids(centres)


def _init_kmeans_plus_plus(
    vectors: np.ndarray, weights: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++: each additional centroid is the best of a few distance-weighted samples."""
    centre_indices = [rng.choice(len(vectors), p=weights / weights.sum())]
    costs = np.square(vectors - vectors[centre_indices[0]]).sum(axis=1)
    while len(centre_indices) < count and costs @ weights > 0:
        weighted_costs = weights * costs
        candidates = rng.choice(
            len(vectors),
            size=2 + int(np.log(count)),
            p=weighted_costs / weighted_costs.sum(),
        )
        candidate_costs = [
            np.minimum(costs, np.square(vectors - vectors[i]).sum(axis=1))
            for i in candidates
        ]
        best_idx = np.argmin(
            [round(point_costs @ weights, 6) for point_costs in candidate_costs]
        )
        centre_indices.append(candidates[best_idx])
        costs = candidate_costs[best_idx]
    return vectors[np.resize(centre_indices, count)]
