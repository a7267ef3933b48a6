"""Score and rank recommendations from user histories and an item neighbour table."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.columns import ITEM, LIST_COLUMNS, RANK, SCORE, SIMILARITY, STRENGTH, USER
from reelwise.models.votes import KIND, VoteTotals, aggregate_votes, get_votes_for_items
from reelwise.operators.arrays import leaders
from reelwise.operators.ranking import score_desc_order, with_row_number, top_k
from reelwise.session import materialize

_RECOMMENDATION_SCHEMA = pa.schema(
    {USER: pa.string(), RANK: pa.int32(), ITEM: pa.string(), SCORE: pa.float64()}
)


def recommend(
    history: DataFrame, neighbors: DataFrame, k: int, per_kind: int | None = None
) -> DataFrame:
    """Return each user's top ``k`` items outside their history, by ``sum(similarity * strength)``.

    If ``per_kind`` is set, ``neighbors`` must have a ``kind`` column, and only a user's top
    ``per_kind`` candidates of each kind are eligible.
    """
    return aggregate_votes(
        history,
        neighbors,
        _RECOMMENDATION_SCHEMA,
        partial(_top_k_from_vote_totals, k=k, per_kind=per_kind),
        partial(_top_k_from_vote_rows, k=k, per_kind=per_kind),
    )


def top_k_per_user(candidates: DataFrame, k: int) -> DataFrame:
    """Rank scored candidates and keep each user's top ``k``."""
    return top_k(candidates, [USER], score_desc_order(SCORE, ITEM), k, RANK)


def exclude_seen_items(lists: DataFrame, seen: DataFrame) -> DataFrame:
    """Remove seen user-item pairs and re-rank, keeping the old rank as ``original_rank``."""
    unseen = lists.join(seen, [USER, ITEM], "left_anti").withColumnRenamed(
        RANK, "original_rank"
    )
    return with_row_number(unseen, [USER], ["original_rank"], RANK)


def pivot_top_two(lists: DataFrame, *group_cols: str) -> DataFrame:
    """Pivot each list's top two items into ``rec1`` and ``rec2``, dropping shorter lists."""
    aggs = (
        F.expr(f"max({ITEM}) FILTER (WHERE {RANK} = {rank}) AS rec{rank}")
        for rank in (1, 2)
    )
    return lists.filter(f"{RANK} <= 2").groupBy(*group_cols, USER).agg(*aggs).dropna()


def get_recommendation_sources(
    lists: DataFrame, history: DataFrame, neighbors: DataFrame
) -> DataFrame:
    """Return one row per recommendation and history item that contributed to its score."""
    ranked_items = F.expr(
        f"sort_array(collect_list(struct({RANK}, {ITEM}))).{ITEM} AS picks"
    )
    history_with_recs = history.join(
        materialize(lists.groupBy(USER).agg(ranked_items)), USER
    )
    return (
        get_votes_for_items(history_with_recs, neighbors, "picks")
        .withColumn(RANK, F.expr(f"int(array_position(picks, {ITEM}))"))
        .drop("picks")
    )


def _top_k_from_vote_totals(
    tally: VoteTotals, k: int, per_kind: int | None
) -> pa.Table:
    users = tally.user
    items = tally.item
    scores = tally.score
    if per_kind:
        group_keys = users * len(tally.item_ids) + tally.kind
        order = np.argsort(group_keys, kind="stable")
        tiebreaker = tally.item_ids, items[order]
        eligible = np.sort(
            order[leaders(group_keys[order], scores[order], per_kind, tiebreaker)[0]]
        )
        users = users[eligible]
        items = items[eligible]
        scores = scores[eligible]
    top_idx, ranks = leaders(users, scores, k, (tally.item_ids, items))
    columns = [
        tally.user_ids.take(users[top_idx]),
        ranks,
        tally.item_ids.take(items[top_idx]),
        scores[top_idx],
    ]
    return pa.table(columns, names=LIST_COLUMNS)


def _top_k_from_vote_rows(
    votes: DataFrame, history: DataFrame, k: int, per_kind: int | None
) -> DataFrame:
    group_cols = [USER, ITEM, KIND] if per_kind else [USER, ITEM]
    scores = votes.groupBy(*group_cols).agg(
        F.expr(f"sum({SIMILARITY} * {STRENGTH}) AS {SCORE}")
    )
    candidates = scores.join(history, [USER, ITEM], "left_anti")
    if per_kind:
        candidates = top_k(
            candidates, [USER, KIND], score_desc_order(SCORE, ITEM), per_kind
        )
    return top_k_per_user(candidates, k).select(*LIST_COLUMNS)
