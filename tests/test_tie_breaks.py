"""Ties are broken by ascending ID while sorting only a few IDs. All IDs are synthetic."""

import random
from collections import Counter
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc

from reelwise.models import scoring, votes
from reelwise.operators.packed import PACKED, pack


def test_only_top_k_candidate_ids_are_sorted(monkeypatch):
    rng = random.Random(1)
    ids = [
        f"{prefix}{index}"
        for prefix in ("a", "Z", "￮", "\U0001f600")
        for index in range(900)
    ]
    neighbors_by_item = {f"own{index}": rng.sample(ids, 100) for index in range(40)}
    similarities = [1 - rank // 4 / 32 for rank in range(100)]
    packed = pack(
        pa.array(neighbors_by_item.values()),
        pa.array([similarities] * len(neighbors_by_item)),
    )
    neighbor_lists = pa.table({"content_id": list(neighbors_by_item), PACKED: packed})
    history = pa.Table.from_pylist(
        [
            {"adventurer_id": content_id[-1], "content_id": content_id, "strength": 1}
            for content_id in neighbors_by_item
        ]
    )
    sort_sizes, sort_indices = [], pc.sort_indices

    def sort_indices_spy(values, *args, **kwargs):
        sort_sizes.append(len(values))
        return sort_indices(values, *args, **kwargs)

    monkeypatch.setattr(pc, "sort_indices", sort_indices_spy)
    actual = votes._aggregate_bucket(
        history,
        neighbor_lists,
        partial(scoring._top_k_from_vote_totals, k=10, per_kind=None),
    )

    scores = {user: Counter() for user in "0123456789"}
    for content_id, neighbors in neighbors_by_item.items():
        scores[content_id[-1]].update(dict(zip(neighbors, similarities)))
    expected = [
        (user, rank, *rec)
        for user, user_scores in scores.items()
        for rank, rec in enumerate(
            sorted(user_scores.items(), key=lambda kv: (-kv[1], kv[0]))[:10], 1
        )
    ]
    assert [tuple(row.values()) for row in actual.to_pylist()] == expected
    assert sum(sort_sizes) < 400
