"""Top-k search over tiles: size-limited ranges of sorted items that are scored with NumPy.

A search sorts its items into tiles and uses joins and score bounds to select the tiles each query
must probe. A probe, or visit, is one query-tile pair. Spark cogroups each tile with its probes. The
full scores never leave that task, and each probe produces one row with at most k matches.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.numbers import TIE_MARGIN
from reelwise.operators.arrays import encode, leaders, list_lengths, find_key_runs
from reelwise.operators.blocks import (
    BUCKET,
    compute_bucket_count,
    map_block_pairs,
    map_blocks,
    with_bucket,
)
from reelwise.operators.packed import PACKED, PACKED_TYPE, FlattenedLists, pack, unpack
from reelwise.operators.ranking import with_global_index
from reelwise.operators.skew import SHARD, shard_hot_keys
from reelwise.session import full_width, materialize

TILE = "tile"
# Each block of probes needs its own copy of the tile, so blocks are as large as parallelism allows.
VISITS_PER_BLOCK = 16_384
_MIN_PROBES_PER_BLOCK = 1024
# Scores are computed in stripes of about this size so that they fit in the CPU cache.
_SCORES_PER_STRIPE = 65_536
# With this many member groups per match, two top-k members rarely fall in the same group.
_GROUPS_PER_MATCH = 8

MATCHES_SCHEMA = pa.schema(
    {
        "query": pa.string(),
        "items": pa.list_(pa.string()),
        "scores": pa.list_(pa.float64()),
    }
)
PACKED_MATCHES_SCHEMA = pa.schema(
    {"query": pa.string(), "kth_score": pa.float64(), PACKED: PACKED_TYPE}
)


def assign_tiles(
    members: DataFrame, order_by: Sequence[Column | str], size: int
) -> DataFrame:
    """Sort members into equal tiles of at most ``size`` rows, adding a 0-based ``tile`` column."""
    indexed_df, row_count = with_global_index(members, order_by, TILE)
    num_tiles = ceil(row_count / size)
    return indexed_df.withColumn(
        TILE, F.expr(f"{TILE} * {num_tiles} DIV {max(row_count, 1)}")
    )


def assign_tiles_by_section(
    members: DataFrame,
    section_cols: Sequence[str],
    order_by: Sequence[str],
    size: int,
    largest: int,
) -> DataFrame:
    """Sort by ``section_cols`` and ``order_by``, and add a ``tile`` that keeps sections together.

    Small sections share a tile of about ``size`` rows. Only sections with more than ``largest`` rows
    are split, into equal parts. This keeps a section's probe count from multiplying as it grows.
    """
    indexed_df, _ = with_global_index(members, [*section_cols, *order_by], TILE)
    keyed_df = indexed_df.withColumn("_section", F.struct(*section_cols))
    section_aggs = F.min(TILE).alias("_first"), F.count("*").alias("_rows")
    large_sections = materialize(
        keyed_df.groupBy("_section").agg(*section_aggs).filter(f"_rows > {size // 4}")
    )
    chunk_size = f"ceil(_rows / ceil(_rows / {largest}))"
    chunk_start = f"coalesce({TILE} - ({TILE} - _first) % {chunk_size}, {TILE})"
    joined_df = keyed_df.join(large_sections, "_section", "left")
    return joined_df.selectExpr(*members.columns, f"{chunk_start} DIV {size} AS {TILE}")


def visit_tiles(
    visits: DataFrame,
    visit_count: int,
    members: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: pa.Schema = MATCHES_SCHEMA,
) -> DataFrame:
    """Run ``compare(probes, members)`` for every probed tile.

    ``visits`` must have ``query`` and ``tile``, and ``members`` must have ``item`` and ``tile``.
    Other columns are passed through to ``compare``, which receives the members deduplicated and
    sorted by id. The probes of a hot tile are sharded across multiple blocks.
    """

    def compare_block(probes: pa.Table, tile: pa.Table) -> pa.Table:
        if not tile.num_rows:
            return schema.empty_table()
        _, unique_indices = np.unique(encode(tile["item"])[1], return_index=True)
        return compare(probes, tile.take(unique_indices))

    num_partitions = full_width(visits.sparkSession)
    probes_per_block = min(
        max(ceil(visit_count / num_partitions), _MIN_PROBES_PER_BLOCK), VISITS_PER_BLOCK
    )
    sharded_dfs = shard_hot_keys(visits, members, [TILE], "query", probes_per_block)
    bucket = F.expr(f"int(({TILE} + {SHARD}) % {num_partitions})")
    left, right = (df.withColumn(BUCKET, bucket) for df in sharded_dfs)
    return map_block_pairs(
        left, right, num_partitions, compare_block, schema, [TILE, SHARD]
    )


def pack_matches(matches: pa.Table, k: int) -> pa.Table:
    """Encode matches as ``PACKED_MATCHES_SCHEMA``.

    ``kth_score`` is null for probes with fewer than ``k`` matches.
    """
    items, scores = (matches[name].combine_chunks() for name in ("items", "scores"))
    kth_scores = pc.list_slice(scores, k - 1, k, return_fixed_size_list=True).flatten()
    return pa.table(
        [matches["query"], kth_scores, pack(items, scores)], PACKED_MATCHES_SCHEMA.names
    )


def merge_matches(matches: DataFrame, visit_count: int, k: int) -> DataFrame:
    """Merge each query's probe results into one row of its top ``k`` distinct items, best first.

    The input may be packed; the output is always unpacked.
    """
    num_buckets = compute_bucket_count(matches.sparkSession, visit_count * k)
    bucketed_df = with_bucket(matches, "query", num_buckets)
    return map_blocks(bucketed_df, num_buckets, partial(_merge, k=k), MATCHES_SCHEMA)


def explode_matches(matches: DataFrame) -> DataFrame:
    """Explode merged matches into ``query, item, rank, score`` rows."""
    exploded_df = matches.selectExpr(
        "query", "scores", "posexplode(items) AS (place, item)"
    )
    return exploded_df.selectExpr(
        "query", "item", "place + 1 AS rank", "scores[place] AS score"
    )


def split_into_stripes(probes: pa.Table, members: pa.Table) -> list[slice]:
    """Split probes into cache-sized row slices, each scored against all members in one step."""
    stripe_size = max(_SCORES_PER_STRIPE // members.num_rows, 16)
    return [
        slice(start, start + stripe_size)
        for start in range(0, probes.num_rows, stripe_size)
    ]


def kth_best(scores: np.ndarray, k: int) -> np.ndarray:
    """Return each row's k-th highest score, or ``-inf`` if there are fewer than k columns."""
    if scores.shape[1] < k:
        return np.full(len(scores), -np.inf)
    return np.partition(scores, -k, axis=1)[:, -k]


def kth_best_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Compute a close lower bound on ``kth_best`` in a single pass over long rows.

    The columns are grouped round-robin. If k group maxima reach a score, so do at least k columns.
    """
    num_groups = _GROUPS_PER_MATCH * k
    group_size = scores.shape[1] // num_groups
    if group_size < 2:
        return kth_best(scores, k)
    return kth_best(
        scores[:, : group_size * num_groups]
        .reshape(-1, group_size, num_groups)
        .max(axis=1),
        k,
    )


def select_top_matches(
    striped_scores: Iterable[np.ndarray],
    probes: pa.Table,
    members: pa.Table,
    k: int,
    above: float = -np.inf,
    is_new: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> pa.Table:
    """Select each probe's top ``k`` members among those that exceed or tie with its ``floor``.

    ``striped_scores`` has one matrix per slice from ``split_into_stripes``. Only scores greater than
    ``above`` qualify. ``is_new`` takes row and column indices and flags the pairs that no earlier
    probe has scored. Previously scored pairs are excluded and do not need to be backfilled.
    """
    min_scores = probes["floor"].to_numpy()
    candidates = []
    for stripe, scores in zip(
        split_into_stripes(probes, members), striped_scores, strict=True
    ):
        thresholds = np.maximum(min_scores[stripe] - TIE_MARGIN, above)
        is_candidate = scores > thresholds[:, None]
        if np.count_nonzero(is_candidate) > 2 * k * len(scores):
            is_candidate &= (
                scores > (kth_best_lower_bound(scores, k) - TIE_MARGIN)[:, None]
            )
        flat_indices = np.flatnonzero(is_candidate)
        if len(flat_indices) > 2 * k * len(scores):
            # Break ties per stripe; otherwise a block could accumulate all its scores in memory.
            flat_indices = np.sort(
                flat_indices[
                    leaders(
                        flat_indices // members.num_rows,
                        scores.ravel()[flat_indices],
                        k,
                    )[0]
                ]
            )
        candidates.append(
            (
                flat_indices + stripe.start * members.num_rows,
                scores.ravel()[flat_indices],
            )
        )
    flat_indices, candidate_scores = map(np.concatenate, zip(*candidates))
    if is_new:
        new_mask = is_new(*np.divmod(flat_indices, members.num_rows))
        flat_indices = flat_indices[new_mask]
        candidate_scores = candidate_scores[new_mask]
    rows, columns = np.divmod(flat_indices, members.num_rows)
    items = members["item"].combine_chunks()
    return _build_match_table(
        probes["query"], rows, items, columns, candidate_scores, k
    )


def _build_match_table(
    queries: pa.Array,
    rows: np.ndarray,
    items: pa.Array,
    columns: np.ndarray,
    scores: np.ndarray,
    k: int,
) -> pa.Table:
    """Build a table of each row's top ``k`` entries. The input must be sorted by row and column."""
    top_indices, _ = leaders(rows, scores, k)
    starts, _ = find_key_runs(rows[top_indices])
    offsets = pa.array(np.append(starts, len(top_indices)), pa.int32())
    return pa.table(
        {
            "query": queries.take(rows[top_indices][starts]),
            "items": pa.ListArray.from_arrays(
                offsets, items.take(columns[top_indices])
            ),
            "scores": pa.ListArray.from_arrays(offsets, scores[top_indices]),
        }
    )


def _merge(matches: pa.Table, k: int) -> pa.Table:
    sizes, item_ids, scores = _flatten_matches(matches)
    queries, (rows,) = encode(matches["query"])
    items, (columns,) = encode(item_ids)
    pair_keys = np.repeat(rows, sizes) * len(items) + columns
    order = np.argsort(pair_keys)
    unique_indices = order[find_key_runs(pair_keys[order])[0]]
    return _build_match_table(
        queries,
        pair_keys[unique_indices] // len(items),
        items,
        columns[unique_indices],
        scores[unique_indices],
        k,
    )


def _flatten_matches(matches: pa.Table) -> FlattenedLists:
    if PACKED in matches.column_names:
        return unpack(matches[PACKED])
    items, scores = (pc.list_flatten(matches[name]) for name in ("items", "scores"))
    return FlattenedLists(list_lengths(matches["items"]), items, scores.to_numpy())
