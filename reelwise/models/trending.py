"""Trending scores from time-decayed qualified views, and top-k lists of unseen items."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.columns import DAY, ITEM, RANK, SCORE, USER
from reelwise.functions.engagement import time_decay_weight
from reelwise.models.calendar import latest_day_column
from reelwise.operators.ranking import (
    score_desc_order,
    rank_within,
    top_k,
    global_top_k,
)
from reelwise.operators.stacking import union_by_name
from reelwise.session import materialize

VIEW_COUNT = "qualified_view_count"
POOL_RANK = "pool_rank"

# A user's seen pool ranks are collected in pages of this many ranks to bound the size of each set.
PAGE_SIZE = 8192


def count_daily_views(
    qualified_views: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``views`` per group, item and day. Undated views are counted under a null day."""
    valid_views = qualified_views.dropna(subset=[*group_cols, ITEM])
    return valid_views.groupBy(*group_cols, ITEM, DAY).agg(F.count("*").alias("views"))


def scores(
    qualified_views: DataFrame,
    half_life_days: float | Column,
    group_cols: Sequence[str] = (),
    today: Column | None = None,
) -> DataFrame:
    """Compute each item's time-decayed score and raw view count, optionally per group.

    ``today`` defaults to the latest day across all views, including those with null ids.
    """
    if today is None:
        today = latest_day_column(qualified_views)
    return (
        qualified_views.dropna(subset=[*group_cols, ITEM])
        .withColumn("weight", time_decay_weight(today, half_life_days))
        .groupBy(*group_cols, ITEM)
        .agg(F.sum("weight").alias(SCORE), F.count("*").alias(VIEW_COUNT))
    )


def update_decayed_scores(
    previous_scores: DataFrame,
    previous_day: int | None,
    new_views: DataFrame,
    today: int | None,
    half_life_days: float,
) -> DataFrame:
    """Decay scores from ``previous_day`` to ``today`` and add the scores of new qualified views."""
    decay_factor = (
        1.0
        if previous_day is None
        else 0.5 ** ((today - previous_day) / half_life_days)
    )
    decayed_scores = previous_scores.select(
        ITEM,
        (F.col(SCORE) * decay_factor).alias(SCORE),
        VIEW_COUNT,
        F.col(SCORE).alias("previous_score"),
    )
    new_scores = scores(new_views, half_life_days, today=F.lit(today))
    return (
        union_by_name([decayed_scores, new_scores])
        .groupBy(ITEM)
        .agg(
            *(F.sum(name).alias(name) for name in (SCORE, VIEW_COUNT, "previous_score"))
        )
    )


def build_candidate_pool(
    item_scores: DataFrame, size: int | None, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the top ``size`` items, optionally per group, and number them as ``pool_rank``.

    All items are kept if ``size`` is None or not positive.
    """
    order = score_desc_order(SCORE, ITEM)
    limit = size if size and size > 0 else None
    if not group_cols:
        ranked = global_top_k(item_scores, order, limit, POOL_RANK)
    elif limit:
        ranked = top_k(item_scores, group_cols, order, limit, POOL_RANK)
    else:
        ranked = rank_within(materialize(item_scores), group_cols, order, POOL_RANK)
    return ranked.select(*group_cols, POOL_RANK, ITEM, SCORE)


def top_k_unseen(
    users: DataFrame,
    pool: DataFrame,
    seen: DataFrame,
    k: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` unseen items in ``pool`` for each row of ``users``.

    To avoid a cross join of users and pool, the distinct user-item pairs in ``seen`` are mapped to
    pool ranks, the first unseen ranks are derived from those, and only these are joined back. With
    ``group_cols``, ``pool`` holds one saved pool per group and ``users`` specifies which applies.
    """
    page_size = max(PAGE_SIZE, k)
    user_keys = [USER, *group_cols]
    join_keys = [ITEM, *(name for name in group_cols if name in seen.columns)]
    seen_ranks = seen.select(USER, *join_keys).join(pool.drop(SCORE), join_keys)
    # The first k unseen ranks are on page 0 or on a page that follows an almost fully seen one.
    page = f"int(({POOL_RANK} - 1) DIV {page_size})"
    page_end_ranks = seen_ranks.filter(
        f"({POOL_RANK} - 1) % {page_size} >= {page_size - k}"
    )
    page_rows = union_by_name(
        [
            seen_ranks.selectExpr(*user_keys, f"{page} AS page", POOL_RANK),
            page_end_ranks.selectExpr(*user_keys, f"{page} + 1 AS page"),
            users.selectExpr(*user_keys, "0 AS page"),
        ]
    )
    offset = f"page * {page_size}"
    candidate_ranks = (
        f"sequence({offset} + 1, {offset} + least({k} + size(taken), {page_size}))"
    )
    unseen_ranks = (
        page_rows.groupBy(*user_keys, "page")
        .agg(F.collect_set(POOL_RANK).alias("taken"))
        .withColumn(
            "free", F.expr(f"slice(array_except({candidate_ranks}, taken), 1, {k})")
        )
        .groupBy(*user_keys)
        .agg(F.expr(f"slice(sort_array(flatten(collect_list(free))), 1, {k}) AS free"))
    )
    selected_ranks = (
        unseen_ranks.join(users, user_keys)
        .select(*users.columns, F.posexplode("free").alias(RANK, POOL_RANK))
        .withColumn(RANK, F.expr(f"{RANK} + 1"))
    )
    return selected_ranks.join(pool, [*group_cols, POOL_RANK]).drop(POOL_RANK)
