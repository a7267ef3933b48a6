"""Item neighbours by shared audience: cosine similarity of item strengths across all users.

Most items are computed entirely within one task (``baskets.py``). The rest have a very large
audience or a very heavy viewer, so their products are distributed across the cluster.

A user with d items contributes to d^2 dot products, which is cheap for a typical user but
prohibitive for an account that has seen most of the catalogue. The dot product is therefore split
into two parts.

* For nearly all users, products are summed per item pair, with long histories split into chunks.
* The heaviest users generate no pairs. Their weights are stored as a short dense vector per item.
  For a pair linked by another user, the vectors' dot product is added after aggregation. Any other
  pair's similarity comes entirely from these vectors, so it can only be a neighbour if it is also
  in the item's top k by the vectors alone. Those candidates are found by a pruned search.

Both parts are exact, and no user or view is dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.columns import ITEM, NEIGHBOR, USER
from reelwise.models import co_viewing
from reelwise.models.baskets import find_basket_neighbors
from reelwise.models.interactions import get_distinct_users
from reelwise.models.neighbor_tables import select_top_neighbors
from reelwise.operators import blocks
from reelwise.operators.dot_search import top_dot_products
from reelwise.session import run_concurrently, materialize
from reelwise.sources.sinks import saved

# Of the users with more than HEAVY_ITEMS items, the top DENSE_USERS go into the dense vectors.
HEAVY_ITEMS = 2000
DENSE_USERS = 32


def find_audience_neighbors(
    strengths: DataFrame, k: int, only: DataFrame | None = None
) -> DataFrame:
    """Return each item's ``k`` most similar other items among those that share a user with it.

    ``strengths`` is read several times and should be saved. ``only`` restricts which items get a
    neighbour list; all items remain candidate neighbours.
    """
    history_lengths = saved(strengths.groupBy(USER).agg(F.count("*").alias("length")))
    heavy_users = history_lengths.filter(f"length > {HEAVY_ITEMS}")
    with_lengths, heaviest_users = run_concurrently(
        strengths.sparkSession,
        lambda: materialize(strengths.join(history_lengths.hint("merge"), USER)),
        heavy_users.orderBy(F.desc("length"), USER).limit(DENSE_USERS).collect,
    )
    fits_expr = f"max(length) <= {HEAVY_ITEMS} AND sum(length) <= {blocks.VALUES_PER_BLOCK // 4} AS fits"
    aggregates = (
        F.expr(co_viewing.NORM_EXPR),
        F.sum("length").alias("products"),
        F.expr(fits_expr),
    )
    item_stats = materialize(with_lengths.groupBy(ITEM).agg(*aggregates))
    if only is not None:
        target_stats = _filter_to_items(item_stats.drop("norm"), only)
        item_stats = materialize(
            item_stats.select(ITEM, "norm").join(target_stats, ITEM, "left")
        )
    product_counts = dict(item_stats.groupBy("fits").sum("products").collect())
    with_stats = with_lengths.join(item_stats, ITEM)
    weights = materialize(
        with_stats.selectExpr(USER, ITEM, "length", co_viewing.WEIGHT_EXPR, "fits")
    )

    regular_weights = weights.filter(f"length <= {HEAVY_ITEMS}")
    neighbors = find_basket_neighbors(
        regular_weights, "fits", product_counts.get(True, 0), k
    )
    if False not in product_counts:
        return neighbors
    large_items = saved(item_stats.filter("NOT fits").select(ITEM))
    return neighbors.union(
        _find_neighbors_by_pairs(
            weights, [row[USER] for row in heaviest_users], k, large_items
        )
    )


def find_stale_items(
    batch: DataFrame, merged: DataFrame, neighbors: DataFrame
) -> DataFrame:
    """Return the items whose saved neighbour lists may be invalidated by a batch of new strengths.

    A dot product increases only between items of a user in the batch, and a norm only for an item
    in the batch. A larger norm lowers similarities, which affects only lists containing that item.
    """
    affected_by_users = merged.join(
        materialize(get_distinct_users(batch)), USER, "left_semi"
    )
    updated_items = materialize(batch.select(F.col(ITEM).alias(NEIGHBOR)).distinct())
    affected_by_norms = neighbors.join(updated_items, NEIGHBOR, "left_semi")
    return (
        affected_by_users.select(ITEM).union(affected_by_norms.select(ITEM)).distinct()
    )


def _find_neighbors_by_pairs(
    weights: DataFrame, dense_users: list[str], k: int, large_items: DataFrame
) -> DataFrame:
    """Return the neighbours of ``large_items``, whose rows in ``weights`` have ``fits = false``."""
    partial_products = co_viewing.products(
        weights.filter(~F.col(USER).isin(dense_users)), "fits <=> false"
    )
    if dense_users:
        pairs = _add_dense_user_similarity(
            partial_products,
            _build_dense_profiles(weights, dense_users),
            k,
            large_items,
        )
    else:
        pairs = co_viewing.sum_by_pair(partial_products)
    return select_top_neighbors(
        _filter_to_items(co_viewing.symmetrise_pairs(pairs), large_items), k
    )


def _filter_to_items(df: DataFrame, items: DataFrame | None) -> DataFrame:
    return df if items is None else df.join(items, ITEM, "left_semi")


def _build_dense_profiles(weights: DataFrame, users: list[str]) -> DataFrame:
    """Build a dense ``profile`` vector of these users' weights for each item in their histories."""
    components = (
        F.sum(F.when(F.col(USER) == user, F.col("weight")).otherwise(0.0))
        for user in users
    )
    user_weights = weights.filter(F.col(USER).isin(users))
    return materialize(
        user_weights.groupBy(ITEM).agg(F.array(*components).alias("profile"))
    )


def _add_dense_user_similarity(
    parts: DataFrame, vectors: DataFrame, k: int, only: DataFrame | None
) -> DataFrame:
    queries = _filter_to_items(vectors, only).toDF("query", "vector")
    matches = top_dot_products(
        queries, vectors.toDF("item", "vector"), k + 1, positive_only=True
    )
    pairs = co_viewing.sum_by_pair(
        parts.union(co_viewing.to_candidate_pairs(matches, "query", "item"))
    )
    terms = (
        f"coalesce(get(of_a, {i}) * get(of_b, {i}), 0)" for i in range(DENSE_USERS)
    )
    return co_viewing.add_profile_similarity(pairs, vectors, " + ".join(terms))
