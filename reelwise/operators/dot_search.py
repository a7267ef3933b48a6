"""Exact top-k dot product search between two tables of low-dimensional dense vectors.

Items are tiled by descending norm. A dot product is bounded by the product of the two norms,
so a query terminates early once its k-th best score exceeds the upper bound for the remaining
items (Teflioudi et al., "LEMP", 2015).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelwise.functions.numbers import TIE_MARGIN, double_literal
from reelwise.functions.vectors import as_matrix, squared_norm
from reelwise.operators import tiles
from reelwise.operators.arrays import list_lengths
from reelwise.operators.pca import compute_second_moments
from reelwise.operators.ranking import top_k
from reelwise.operators.skew import enable_skew_split
from reelwise.operators.tiles import TILE
from reelwise.session import materialize
from reelwise.sources.sinks import literal_frame

TILE_SIZE = 8192


def top_dot_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    excluded: DataFrame | None = None,
    positive_only: bool = False,
) -> DataFrame:
    """Return the top ``k`` items for each query as ``query, item, rank, score``.

    ``queries`` has ``query`` and ``vector``, ``items`` has ``item`` and ``vector``, and both should
    be saved. The ``query, item`` pairs in ``excluded`` are skipped and do not count towards ``k``.
    """
    if excluded is None:
        # Among items with identical vectors, only the k lowest ids can reach the top k.
        items = top_k(items, ["vector"], ["item"], k)
    norm = F.sqrt(squared_norm())
    norm_desc_order = [F.desc("length"), "item"]
    members = tiles.assign_tiles(
        items.withColumn("length", norm), norm_desc_order, TILE_SIZE
    )

    active_queries = queries.withColumns({"length": norm, "floor": F.lit(-np.inf)})
    top_matches = literal_frame(
        queries.sparkSession, [], from_arrow_schema(tiles.MATCHES_SCHEMA)
    )
    for first_tile, last_tile, max_norm in _plan_search_rounds(members):
        if first_tile:
            active_queries = _filter_active_queries(
                active_queries, top_matches, k, max_norm
            )
        num_probes = active_queries.count() * (last_tile - first_tile + 1)
        if not num_probes:
            break
        round_members = members.where(F.col(TILE).between(first_tile, last_tile))
        probes = active_queries.withColumn(
            TILE, F.expr(f"explode(sequence({first_tile}L, {last_tile}L))")
        )
        matches = score_tile_probes(
            probes, num_probes, round_members, k, excluded, positive_only
        )
        if first_tile:
            matches = tiles.merge_matches(
                top_matches.union(matches), top_matches.count() + num_probes, k
            )
        top_matches = materialize(matches)
    return tiles.explode_matches(top_matches)


def score_tile_probes(
    probes: DataFrame,
    num_probes: int,
    members: DataFrame,
    k: int,
    excluded: DataFrame | None = None,
    positive_only: bool = False,
) -> DataFrame:
    """Return the top ``k`` matches for each probe (``query, vector, floor, tile``) within its tile."""
    if excluded is not None:
        exclusions = _get_exclusions_by_probe(excluded, probes, members)
        probes = probes.join(exclusions, ["query", TILE], "left")
        probes = probes.withColumn("barred", F.expr("coalesce(barred, array())"))
    kernel = partial(_score_block, k=k, above=0.0 if positive_only else -np.inf)
    return tiles.visit_tiles(probes, num_probes, members, kernel)


def whiten(
    queries: DataFrame, items: DataFrame, dimensions: int
) -> tuple[DataFrame, DataFrame]:
    """Whiten the item vectors and transform the queries so that dot products are preserved.

    Learned vectors often have large components in directions that few queries use. Rescaling
    those makes the norms a much tighter bound on the scores, so the search terminates sooner.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        compute_second_moments(items, dimensions)
    )
    scales = np.sqrt(eigenvalues + 1e-6 * (eigenvalues.max() or 1.0))

    def transform_vectors(df: DataFrame, matrix: np.ndarray) -> DataFrame:
        def transform_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                vectors = pa.array(
                    list(as_matrix(batch) @ matrix), batch["vector"].type
                )
                yield batch.set_column(
                    batch.schema.get_field_index("vector"), "vector", vectors
                )

        return materialize(df.mapInArrow(transform_batches, df.schema))

    return transform_vectors(queries, eigenvectors * scales), transform_vectors(
        items, eigenvectors / scales
    )


def _plan_search_rounds(members: DataFrame) -> list[tuple[int, int, float]]:
    """Return each round's first tile, last tile and maximum norm. Rounds grow eightfold in size."""
    round_id = F.expr(f"ceil(log(8, {TILE} + 1))").alias("wave")
    rounds = (
        members.groupBy(round_id)
        .agg(F.min(TILE), F.max(TILE), F.max("length"))
        .drop("wave")
    )
    return sorted(tuple(row) for row in rounds.collect())


def _get_exclusions_by_probe(
    excluded: DataFrame, probes: DataFrame, members: DataFrame
) -> DataFrame:
    """Collect excluded items per query and tile, which bounds each list by the tile size."""
    item_tiles = members.groupBy("item").agg(F.collect_set(TILE).alias("homes"))
    query_tiles = probes.groupBy("query").agg(F.collect_set(TILE).alias("route"))
    tile_exclusions = (
        excluded.join(enable_skew_split(query_tiles), "query")
        .join(enable_skew_split(item_tiles), "item")
        .withColumn(TILE, F.explode(F.array_intersect("homes", "route")))
    )
    return tile_exclusions.groupBy("query", TILE).agg(
        F.collect_set("item").alias("barred")
    )


def _filter_active_queries(
    queries: DataFrame, top_matches: DataFrame, k: int, max_norm: float
) -> DataFrame:
    """Keep queries whose top ``k`` could still be changed by an item with norm at most ``max_norm``."""
    kth_scores = top_matches.selectExpr(
        "query", f"try_element_at(scores, {k}) AS score"
    )
    return materialize(
        queries.join(kth_scores, "query", "left")
        .selectExpr("query", "vector", "length", "coalesce(score, floor) AS floor")
        .where(f"length * {double_literal(max_norm)} >= floor - {TIE_MARGIN}")
    )


def _score_block(
    visitors: pa.Table, members: pa.Table, k: int, above: float
) -> pa.Table:
    return tiles.select_top_matches(
        _iter_dot_products(visitors, members), visitors, members, k, above
    )


def _iter_dot_products(visitors: pa.Table, members: pa.Table) -> Iterator[np.ndarray]:
    """Yield the score matrix one row stripe at a time, with excluded pairs masked to ``-inf``."""
    query_matrix = as_matrix(visitors)
    item_matrix = as_matrix(members).T.copy()
    excluded_rows = excluded_cols = np.empty(0, int)
    if "barred" in visitors.column_names:
        excluded_rows = np.repeat(
            np.arange(visitors.num_rows), list_lengths(visitors["barred"])
        )
        excluded_cols = pc.index_in(
            pc.list_flatten(visitors["barred"]), members["item"]
        ).to_numpy()
    for stripe in tiles.split_into_stripes(visitors, members):
        scores = query_matrix[stripe] @ item_matrix
        in_stripe = slice(*np.searchsorted(excluded_rows, [stripe.start, stripe.stop]))
        scores[excluded_rows[in_stripe] - stripe.start, excluded_cols[in_stripe]] = (
            -np.inf
        )
        yield scores
