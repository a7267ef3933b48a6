"""Tests that audience neighbors are exact and item pairs are shuffled only for large audiences."""

import random

from reelwise.models import co_viewing
from reelwise.operators import blocks
from reelwise.plans import collaborative
from tests.made_up import view, write_tables
from tests.support import assert_matches_definition, connect_duckdb


def test_only_hot_item_pairs_are_shuffled(spark, tmp_path, output, monkeypatch):
    rng = random.Random(2)
    views = [
        view(f"u{user}", item_id)
        for user in range(200)
        for item_id in ("hit", *(f"i{rng.randrange(120)}" for _ in range(5)))
    ]
    shuffled_pairs = []
    sum_by_pair = co_viewing.sum_by_pair

    def spy_sum_by_pair(partials_df):
        shuffled_pairs.extend(partials_df.select("a", "b").collect())
        return sum_by_pair(partials_df)

    monkeypatch.setattr(blocks, "VALUES_PER_BLOCK", 2000)
    monkeypatch.setattr(co_viewing, "sum_by_pair", spy_sum_by_pair)
    source = write_tables(tmp_path, train_views=views)
    neighbors_df = collaborative.cf_neighbors(spark, source, output)
    assert_matches_definition(neighbors_df, connect_duckdb(source), "cf_neighbors")
    assert shuffled_pairs and all("hit" in (pair.a, pair.b) for pair in shuffled_pairs)
