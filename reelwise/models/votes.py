"""Item-based vote aggregation: each item in a user's history votes for its neighbours.

A history has one row per user and item, with a ``strength``. All its items are excluded from the
user's recommendations, and those with positive strength cast votes worth strength times similarity.
An item that was seen but not liked can therefore be given strength 0.

Votes outnumber history rows by a factor of the neighbour count, so shuffling them is avoided where
possible. Regular users are hashed into buckets, each bucket is joined with one copy of the neighbour
lists it needs, and a task sums and ranks its votes in arrays. A long history would skew its bucket,
so its votes are distributed across the cluster with a standard join and aggregation.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.columns import ITEM, NEIGHBOR, NEIGHBOR_RANK, SIMILARITY, STRENGTH, USER
from reelwise.models.neighbor_lists import collect_neighbor_lists
from reelwise.operators.arrays import (
    encode,
    factorize,
    ranges,
    find_key_runs,
    batch_by_group,
)
from reelwise.operators.blocks import (
    BUCKET,
    compute_bucket_count,
    map_block_pairs,
    with_bucket,
)
from reelwise.operators.packed import PACKED, unpack
from reelwise.operators.skew import salted_join
from reelwise.session import run_concurrently, materialize

SOURCE = "source_content_id"
# Optional neighbour table column holding each neighbour's item type.
KIND = "kind"

LONG_HISTORY = 5000


class VoteTotals(NamedTuple):
    """Complete vote totals for a batch of users. Users and items are indices into the id arrays."""

    user_ids: pa.Array
    item_ids: pa.Array
    # One entry per candidate not in the user's history, sorted by user.
    user: np.ndarray
    item: np.ndarray
    kind: np.ndarray
    score: np.ndarray
    voters: np.ndarray
    # One entry per history row: its user, and whether it voted for another of that user's items.
    history_user: np.ndarray
    is_linked: np.ndarray


def aggregate_votes(
    history: DataFrame,
    neighbors: DataFrame,
    schema: pa.Schema,
    from_tally: Callable[[VoteTotals], pa.Table],
    from_vote_rows: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Aggregate each user's votes into rows matching ``schema``.

    Both inputs should be saved, with each item's neighbours contiguous, as they are when written.
    ``from_tally`` builds the output for regular users within a task. ``from_vote_rows`` builds it
    for users with long histories, given one row per vote and those histories.
    """
    spark = history.sparkSession
    voter_count = F.expr(f"count_if({STRENGTH} > 0) AS voting")
    history_sizes = history.groupBy(USER).agg(F.count("*").alias("count"), voter_count)
    (num_rows, num_voters, max_history_size), (max_neighbors,) = run_concurrently(
        spark,
        history_sizes.agg(F.sum("count"), F.sum("voting"), F.max("count")).first,
        neighbors.agg(F.max(NEIGHBOR_RANK)).first,
    )
    num_buckets = compute_bucket_count(
        spark, (num_rows or 0) + (num_voters or 0) * (max_neighbors or 0)
    )

    def aggregate_by_bucket(df: DataFrame) -> DataFrame:
        df = with_bucket(df.select(USER, ITEM, STRENGTH), USER, num_buckets)
        voting_items = df.filter(f"{STRENGTH} > 0").select(BUCKET, ITEM).distinct()
        lists = collect_neighbor_lists(neighbors.drop(NEIGHBOR_RANK), packed=True).join(
            voting_items.hint("merge"), ITEM
        )
        kernel = partial(_aggregate_bucket, from_tally=from_tally)
        return map_block_pairs(df, lists, num_buckets, kernel, schema)

    if not num_rows or max_history_size <= LONG_HISTORY:
        return aggregate_by_bucket(history)
    heavy_users = materialize(
        history_sizes.filter(f"count > {LONG_HISTORY}").select(USER)
    )
    long_history = materialize(history.join(heavy_users, USER, "left_semi"))
    regular_history = history.join(heavy_users, USER, "left_anti")
    return aggregate_by_bucket(regular_history).unionByName(
        from_vote_rows(_build_vote_rows(long_history, neighbors), long_history)
    )


def get_votes_for_items(
    history: DataFrame, neighbors: DataFrame, items: str
) -> DataFrame:
    """Return one row per vote for any item in the history's array column ``items``.

    Neighbour lists are filtered before the explode, so other votes never become rows.
    """
    lists = collect_neighbor_lists(neighbors.drop(NEIGHBOR_RANK))
    joined = salted_join(history.filter(f"{STRENGTH} > 0"), lists, ITEM, USER)
    similarity_sql = f"{SIMILARITY}[array_position({NEIGHBOR}, {ITEM}) - 1]"
    return (
        joined.withColumnRenamed(ITEM, SOURCE)
        .withColumn(ITEM, F.explode(F.array_intersect(NEIGHBOR, items)))
        .withColumn(SIMILARITY, F.expr(similarity_sql))
        .drop(NEIGHBOR)
    )


def _build_vote_rows(history: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Return one row per vote from ``source_content_id`` to ``content_id``, with both inputs' columns."""
    votes = neighbors.join(history.filter(f"{STRENGTH} > 0"), ITEM)
    return votes.withColumnRenamed(ITEM, SOURCE).withColumnRenamed(NEIGHBOR, ITEM)


def _aggregate_bucket(
    history: pa.Table, lists: pa.Table, from_tally: Callable[[VoteTotals], pa.Table]
) -> pa.Table:
    return pa.concat_tables(
        map(from_tally, _iter_vote_totals(history, lists))
    ).combine_chunks()


def _iter_vote_totals(history: pa.Table, lists: pa.Table) -> Iterator[VoteTotals]:
    """Sum a bucket's votes by user and candidate, in batches that never split a user."""
    lists = lists.sort_by(ITEM)
    user_ids, (users,) = encode(history[USER])
    sizes, neighbors, similarities = unpack(lists[PACKED])
    # Encode the source items first so that their codes follow the order of their neighbour lists.
    item_ids, (sources, items, targets) = factorize(
        lists[ITEM], history[ITEM], neighbors
    )
    kinds = np.zeros(len(item_ids), int)
    if KIND in lists.column_names:
        kinds[targets] = encode(pc.list_flatten(lists[KIND]))[1][0]
    list_sizes = np.bincount(sources, sizes, len(item_ids)).astype(int)
    list_offsets = np.cumsum(list_sizes) - list_sizes

    history_keys = users * len(item_ids) + items
    order = np.argsort(history_keys)
    users = users[order]
    items = items[order]
    history_keys = history_keys[order]
    strengths = history[STRENGTH].to_numpy()[order]
    votes_per_row = list_sizes[items] * (strengths > 0)

    for batch in batch_by_group(users, votes_per_row):
        edge_idx = ranges(list_offsets[items[batch]], votes_per_row[batch])
        voter_idx = np.repeat(np.arange(batch.start, batch.stop), votes_per_row[batch])
        vote_keys = users[voter_idx] * len(item_ids) + targets[edge_idx]
        order = np.argsort(vote_keys)
        edge_idx = edge_idx[order]
        voter_idx = voter_idx[order]
        vote_keys = vote_keys[order]
        run_starts, vote_counts = find_key_runs(vote_keys)
        scores = np.add.reduceat(
            similarities[edge_idx] * strengths[voter_idx], run_starts
        )

        seen_starts = np.searchsorted(vote_keys, history_keys[batch])
        seen_idx = ranges(
            seen_starts,
            np.searchsorted(vote_keys, history_keys[batch], "right") - seen_starts,
        )
        is_unseen = np.ones(len(vote_keys), bool)
        is_unseen[seen_idx] = False
        is_candidate = is_unseen[run_starts]
        candidates = targets[edge_idx[run_starts[is_candidate]]]
        yield VoteTotals(
            user_ids,
            item_ids,
            user=users[voter_idx[run_starts[is_candidate]]],
            item=candidates,
            kind=kinds[candidates],
            score=scores[is_candidate],
            voters=vote_counts[is_candidate],
            history_user=users[batch],
            is_linked=np.bincount(
                voter_idx[seen_idx] - batch.start, minlength=len(seen_starts)
            )
            > 0,
        )
