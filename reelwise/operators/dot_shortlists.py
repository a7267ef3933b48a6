"""Approximate top-k dot product search, with cost linear in the number of queries and items.

Queries with similar directions rank items similarly, so they are clustered into cells by direction.
Every item is scored against each cell's mean direction to build a shortlist, and each query is
scored only against the shortlists of its nearest cells.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.vectors import as_matrix, squared_norm
from reelwise.operators import dot_search, kmeans, tiles
from reelwise.operators.ranking import score_desc_order, top_k
from reelwise.operators.sampling import sample_pivots
from reelwise.operators.tiles import TILE
from reelwise.session import run_concurrently, materialize


def approximate_top_dot_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    excluded: DataFrame,
    seed: int,
    cells: int = 256,
    shortlist: int = 400,
    probes_per_query: int = 2,
) -> DataFrame:
    """Approximate ``dot_search.top_dot_products`` using ``probes_per_query * shortlist`` items per query.

    More cells, longer shortlists and more probes all improve recall. The few queries whose
    shortlists yield fewer than ``k`` items fall back to exact search.
    """
    directions = _compute_cell_directions(queries, cells, seed)
    if not len(directions):
        return dot_search.top_dot_products(queries, items, k, excluded)
    scored_items = items.select("item", "vector").mapInArrow(
        partial(_top_items_per_cell, directions=directions, count=shortlist),
        f"{TILE} long, item string, score double",
    )
    candidates = top_k(
        scored_items, [TILE], score_desc_order("score", "item"), shortlist
    ).drop("score")
    routed_queries = queries.select("query", "vector").mapInArrow(
        partial(_route_queries_to_cells, directions=directions, count=probes_per_query),
        f"query string, vector array<double>, {TILE} long",
    )
    members, probes, num_queries = run_concurrently(
        queries.sparkSession,
        partial(materialize, candidates.join(items, "item")),
        partial(materialize, routed_queries.withColumn("floor", F.lit(-np.inf))),
        queries.count,
    )
    matches = dot_search.score_tile_probes(
        probes, num_queries * probes_per_query, members, k, excluded
    )
    merged = tiles.merge_matches(matches, num_queries * probes_per_query, k)
    complete_matches = materialize(merged.filter(F.size("items") == k))
    fallback_queries = materialize(queries.join(complete_matches, "query", "left_anti"))
    if fallback_queries.isEmpty():
        return tiles.explode_matches(complete_matches)
    return tiles.explode_matches(complete_matches).union(
        dot_search.top_dot_products(fallback_queries, items, k, excluded)
    )


def _compute_cell_directions(queries: DataFrame, cells: int, seed: int) -> np.ndarray:
    unit_vector_sql = (
        "transform(vector, value -> coalesce(try_divide(value, length), 0D)) AS vector"
    )
    with_norms = queries.withColumn("length", F.sqrt(squared_norm()))
    points = materialize(with_norms.selectExpr("query AS id", unit_vector_sql))
    pivots = sample_pivots(points, cells, seed)
    if not len(pivots):
        return pivots
    means = kmeans.evaluate_centroids(points, [pivots])[0].means
    return (means / np.maximum(np.linalg.norm(means, axis=1), 1e-12)[:, None]).round(9)


def _top_items_per_cell(
    batches: Iterator[pa.RecordBatch], directions: np.ndarray, count: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        batch = batch.sort_by("item")
        scores = (directions @ as_matrix(batch).T).round(9)
        top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :count]
        cell_idx = np.arange(len(directions)).repeat(top_idx.shape[1])
        row_idx = top_idx.ravel()
        items = batch["item"].take(row_idx)
        yield pa.record_batch(
            {TILE: cell_idx, "item": items, "score": scores[cell_idx, row_idx]}
        )


def _route_queries_to_cells(
    batches: Iterator[pa.RecordBatch], directions: np.ndarray, count: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        similarities = (as_matrix(batch) @ directions.T).round(9)
        nearest_cells = np.argsort(-similarities, axis=1, kind="stable")[:, :count]
        replicated = batch.take(np.arange(len(batch)).repeat(nearest_cells.shape[1]))
        yield replicated.append_column(TILE, pa.array(nearest_cells.ravel()))
