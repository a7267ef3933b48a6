"""Top-k matches in a large tile are selected without sorting every score."""

import numpy as np
import pyarrow as pa
import pytest

from reelwise.operators import tiles


@pytest.mark.parametrize("decimals", [1, 8])
def test_only_max_score_per_group_is_ranked(monkeypatch, decimals):
    ids = [f"{index:04}" for index in range(5003)]
    scores = np.random.default_rng(1).random((40, len(ids))).round(decimals)
    scores[0].sort()
    scores[1, 3:] = -np.inf
    queries = pa.table({"query": ids[:40], "floor": np.zeros(40)})
    candidates = pa.table({"item": ids})
    widths, kth_best = [], tiles.kth_best

    def kth_best_spy(rows, k):
        widths.append(rows.shape[1])
        return kth_best(rows, k)

    monkeypatch.setattr(tiles, "kth_best", kth_best_spy)
    score_stripes = (
        scores[stripe] for stripe in tiles.split_into_stripes(queries, candidates)
    )
    matches = tiles.select_top_matches(score_stripes, queries, candidates, 10)
    expected = [
        [
            ids[index]
            for index in np.argsort(-row, kind="stable")[:10]
            if row[index] >= 0
        ]
        for row in scores
    ]
    assert matches["items"].to_pylist() == expected
    assert max(widths) <= 100
