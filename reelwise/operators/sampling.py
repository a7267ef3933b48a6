"""Deterministic sampling based on row id hashes, independent of row order and partitioning."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.vectors import as_matrix, find_nearest_centroids

_HASH_RANGE = 1 << 52
_PIVOT_PASSES = 2


def hash_uniform(key: str, seed: int) -> Column:
    """Hash ``key`` to a deterministic uniform value in the open interval (0, 1)."""
    return F.expr(
        f"(pmod(xxhash64({key}, {seed}L), {_HASH_RANGE}L) + 0.5D) / {_HASH_RANGE}L"
    )


def sample_pivots(points: DataFrame, count: int, seed: int) -> np.ndarray:
    """Sample up to ``count`` distinct pivots so that every ``id, vector`` point has one nearby.

    Uses k-means|| sampling (Bahmani et al., 2012). Each pass weights all points by their squared
    distance to the nearest existing pivot, or to the origin in the first pass.
    """
    pivots_per_pass = max(count // _PIVOT_PASSES, 1)
    pivots = np.empty((0, 0))
    for pass_index in range(_PIVOT_PASSES):
        draws_df = points.select(
            "vector", hash_uniform(f"id, {pass_index}", seed).alias("draw")
        )
        candidates_df = draws_df.mapInArrow(
            partial(_sample_pivot_candidates, pivots=pivots, count=pivots_per_pass),
            "vector array<double>, priority double",
        )
        sampled_rows = (
            candidates_df.orderBy(F.desc("priority")).limit(pivots_per_pass).collect()
        )
        pivots = np.unique([*pivots, *(row.vector for row in sampled_rows)], axis=0)
    return pivots


def _sample_pivot_candidates(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, count: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        vectors = as_matrix(batch)
        _, squared_distances = find_nearest_centroids(
            vectors, pivots if len(pivots) else np.zeros_like(vectors[:1])
        )
        priority = (squared_distances.round(9) + 1e-30) / batch["draw"].to_numpy()
        top_indices = np.argsort(-priority)[:count]
        yield pa.record_batch(
            {
                "vector": batch["vector"].take(top_indices),
                "priority": priority[top_indices],
            }
        )
