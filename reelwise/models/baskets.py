"""Audience neighbours for items whose viewers' combined histories fit in one block.

Each user history is packed into one row (a basket) and replicated to the buckets of its items. A
task then has all the data for those items' similarities, so it sums and ranks them in local arrays
without shuffling any item pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.columns import ITEM, NEIGHBOR_COLUMNS, USER
from reelwise.operators.arrays import (
    factorize,
    leaders,
    list_lengths,
    ranges,
    find_key_runs,
    batch_by_group,
)
from reelwise.operators.blocks import compute_bucket_count, map_blocks, with_bucket
from reelwise.operators.packed import PACKED, PACKED_DDL, pack, unpack
from reelwise.session import full_width

_NEIGHBOR_SCHEMA = pa.schema(
    zip(NEIGHBOR_COLUMNS, (pa.string(), pa.string(), pa.int32(), pa.float64()))
)
# Reinterpreted as doubles, integers below this are far smaller than any weight, so cannot collide.
_COMPACT_ENCODING_LIMIT = 2**52


def find_basket_neighbors(
    weights: DataFrame, predicate: str, n_products: int, k: int
) -> DataFrame:
    """Return the neighbour lists of the items whose rows in ``weights`` satisfy ``predicate``.

    ``n_products`` is the total history length of those rows.
    """
    spark = weights.sparkSession
    entry_expr = f"struct(weight, {ITEM}, {predicate} AS wanted)"
    item_baskets = (
        weights.repartition(full_width(spark), USER)
        .groupBy(USER)
        .agg(F.expr(f"sort_array(collect_list({entry_expr})) AS basket"))
        .selectExpr(
            f"basket.{ITEM} AS items", "basket.weight AS weights", "basket.wanted"
        )
        .mapInArrow(
            _pack_baskets, f"items array<string>, wanted array<boolean>, {PACKED_DDL}"
        )
        .selectExpr(PACKED, "wanted", f"posexplode(items) AS (place, {ITEM})")
        .filter("wanted[place]")
    )
    n_buckets = compute_bucket_count(spark, n_products)
    bucketed = with_bucket(item_baskets, ITEM, n_buckets).drop("wanted", ITEM)
    return map_blocks(
        bucketed, n_buckets, partial(_compute_bucket_neighbors, k=k), _NEIGHBOR_SCHEMA
    )


def _pack_baskets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        offsets = np.append(0, np.cumsum(list_lengths(batch["weights"])))
        weights = _encode_weights(batch["weights"].flatten().to_numpy())
        packed = pack(batch["items"], pa.ListArray.from_arrays(offsets, weights))
        yield batch.select(["items", "wanted"]).append_column(PACKED, packed)


def _encode_weights(weights: np.ndarray) -> np.ndarray:
    """Losslessly encode weights so that they pack into fewer bytes.

    The weight of one or two views is ``2 / sqrt(n)`` for a small integer n, so n is stored instead.
    """
    codes = np.clip(np.rint(4 / np.square(weights)), 1, _COMPACT_ENCODING_LIMIT - 1)
    is_exact = 2 / np.sqrt(codes) == weights
    return np.where(is_exact, codes.astype(np.uint64), weights.view(np.uint64)).view(
        float
    )


def _decode_weights(encoded: np.ndarray) -> np.ndarray:
    codes = encoded.view(np.uint64)
    is_compact = (codes > 0) & (codes < _COMPACT_ENCODING_LIMIT)
    return np.divide(2, np.sqrt(codes), out=encoded.copy(), where=is_compact)


def _compute_bucket_neighbors(baskets: pa.Table, k: int) -> pa.Table:
    """Sum a bucket's products per item pair and keep each query item's top ``k`` neighbours.

    Each basket's ``place`` is the position of its query item. Query items are processed a few at a
    time and are never split across batches.
    """
    sizes, items, encoded_weights = unpack(baskets[PACKED])
    candidate_weights = _decode_weights(encoded_weights)
    ids, (candidates,) = factorize(items)
    starts = np.cumsum(sizes) - sizes
    query_indices = starts + baskets["place"].to_numpy()
    query_order = np.argsort(candidates[query_indices])
    query_indices = query_indices[query_order]
    starts = starts[query_order]
    sizes = sizes[query_order]
    queries = candidates[query_indices]
    query_weights = candidate_weights[query_indices]

    results = []
    for rows in batch_by_group(queries, sizes):
        entry_indices = ranges(starts[rows], sizes[rows])
        pair_keys = (
            np.repeat(queries[rows], sizes[rows]) * len(ids) + candidates[entry_indices]
        )
        products = (
            np.repeat(query_weights[rows], sizes[rows])
            * candidate_weights[entry_indices]
        )
        order = np.argsort(pair_keys)
        run_starts, _ = find_key_runs(pair_keys[order])
        query, candidate = np.divmod(pair_keys[order[run_starts]], len(ids))
        scores = np.add.reduceat(products[order], run_starts)
        non_self = np.flatnonzero(query != candidate)
        top_indices, ranks = leaders(
            query[non_self], scores[non_self], k, (ids, candidate[non_self])
        )
        top_pairs = non_self[top_indices]
        columns = [
            ids.take(query[top_pairs]),
            ids.take(candidate[top_pairs]),
            ranks,
            scores[top_pairs],
        ]
        results.append(pa.table(columns, names=NEIGHBOR_COLUMNS))
    return pa.concat_tables(results).combine_chunks()
