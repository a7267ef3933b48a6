"""Matches found in a query's own categories are not duplicated by the second search pass."""

import random

import numpy as np
import pytest

from reelwise import Settings
from reelwise.models import content_neighbors
from reelwise.operators import tiles
from reelwise.operators.packed import PACKED, unpack
from reelwise.plans import content
from tests.made_up import item, write_tables
from tests.support import assert_same_rows
from tests.test_neighbors import exact_neighbors


@pytest.mark.parametrize("studios", [1, 3])
def test_second_pass_excludes_first_pass_matches(
    spark, tmp_path, output, monkeypatch, studios
):
    rng = random.Random(4)
    titles = [f"w{rng.randrange(40)} v{rng.randrange(40)}" for _ in range(150)]
    rows = [
        item(f"i{index}", title, f"s{index % studios}", seconds=1.0)
        for index, title in enumerate(titles)
    ]
    pairs_by_pass, visit_tiles = [], tiles.visit_tiles

    def visit_tiles_spy(*args):
        matches = visit_tiles(*args)
        table = matches.toArrow()
        sizes, ids, _ = unpack(table[PACKED])
        pairs_by_pass.append(
            set(zip(np.repeat(table["query"].to_numpy(), sizes), ids.to_pylist()))
        )
        return matches

    monkeypatch.setattr(content_neighbors, "TILE_SIZE", 24)
    monkeypatch.setattr(tiles, "visit_tiles", visit_tiles_spy)
    source = write_tables(tmp_path, content_metadata=rows)
    actual = content.content_neighbors(
        spark, source, output, Settings(content_neighbors=5)
    )
    assert_same_rows(actual, exact_neighbors(source, "content_neighbors", 5))
    first_pass_pairs, second_pass_pairs = pairs_by_pass
    assert first_pass_pairs and not first_pass_pairs & second_pass_pairs
