"""History coherence: how often a user's items are neighbours or have neighbours in common."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.columns import ITEM, USER
from reelwise.models.votes import SOURCE, VoteTotals, aggregate_votes
from reelwise.operators.stacking import union_by_name

_COUNT_COLUMNS = ("history_items", "linked_items", "candidates", "shared_candidates")
_SCHEMA = pa.schema({USER: pa.string()} | dict.fromkeys(_COUNT_COLUMNS, pa.int64()))


def compute_coherence(strengths: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Compute history coherence metrics, one row per user.

    An item is linked if another of the user's items is its neighbour. A candidate is a neighbour
    outside the history, and it is shared if it is a neighbour of at least two history items.
    """
    counts = aggregate_votes(
        strengths, neighbors, _SCHEMA, _counts_from_tally, _counts_from_rows
    )
    coherence_expr = "linked_items / history_items AS coherence"
    return counts.selectExpr(
        USER, *_COUNT_COLUMNS[:2], coherence_expr, *_COUNT_COLUMNS[2:]
    )


def _counts_from_tally(tally: VoteTotals) -> pa.Table:
    first, last = tally.history_user[[0, -1]]
    user_indices = (
        tally.history_user,
        tally.history_user[tally.is_linked],
        tally.user,
        tally.user[tally.voters > 1],
    )
    counts = [
        np.bincount(users - first, minlength=last - first + 1) for users in user_indices
    ]
    return pa.table([tally.user_ids[first : last + 1], *counts], names=_SCHEMA.names)


def _counts_from_rows(votes: DataFrame, history: DataFrame) -> DataFrame:
    linked = (
        votes.join(history, [USER, ITEM], "left_semi").select(USER, SOURCE).distinct()
    )
    candidates = (
        votes.groupBy(USER, ITEM).count().join(history, [USER, ITEM], "left_anti")
    )
    flags = union_by_name(
        [
            history.selectExpr(USER, "true AS history_items"),
            linked.selectExpr(USER, "true AS linked_items"),
            candidates.selectExpr(
                USER, "true AS candidates", "count > 1 AS shared_candidates"
            ),
        ]
    )
    return flags.groupBy(USER).agg(
        *(F.count_if(name).alias(name) for name in _COUNT_COLUMNS)
    )
