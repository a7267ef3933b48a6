"""Tile search does not keep every score in memory when scores are tied."""

import tracemalloc

import numpy as np
import pyarrow as pa

from reelwise.operators import tiles


def test_peak_memory_is_bounded_with_tied_scores():
    ids = [f"{index:04}" for index in range(2000)]
    queries = pa.table({"query": ids, "floor": np.zeros(2000)})
    candidates = pa.table({"item": ids})
    scores = (
        np.ones((len(ids[stripe]), 2000))
        for stripe in tiles.split_into_stripes(queries, candidates)
    )
    tracemalloc.start()
    try:
        matches = tiles.select_top_matches(scores, queries, candidates, 3)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert matches["items"].to_pylist() == [ids[:3]] * 2000
    assert peak_bytes < 30_000_000
