"""Items with long titles are not replicated once per word. All titles are synthetic."""

import random
from collections import Counter

from reelwise import Settings
from reelwise.models import content_neighbors
from reelwise.operators import tiles
from reelwise.plans import content
from tests.made_up import item, write_tables
from tests.support import assert_same_rows
from tests.test_neighbors import exact_neighbors


def test_long_titles_are_matched_with_bounded_replication(
    spark, tmp_path, output, monkeypatch
):
    rng = random.Random(6)
    vocabulary = [f"w{index}" for index in range(400)]
    titles = {
        f"usual{index}": rng.sample(vocabulary, 1 + index % 22) for index in range(200)
    }
    for index in range(4):
        tokens = rng.sample(vocabulary, 150)
        titles |= {
            f"wordy{index}": tokens,
            f"wordy{index}b": tokens[9:],
            f"part{index}": tokens[:8],
        }
    # Half of the items share no category, so their matches depend only on title similarity.
    rows = [
        item(
            id_, " ".join(title), *(rng.choices("ab", k=3) if index % 2 else [id_] * 3)
        )
        for index, (id_, title) in enumerate(titles.items())
    ]
    replica_counts = Counter()
    visit_tiles = tiles.visit_tiles

    def visit_tiles_spy(probes, count, candidates, *args):
        replica_counts.update(
            id_ for (id_,) in candidates.select("item").collect() if "wordy" in id_
        )
        return visit_tiles(probes, count, candidates, *args)

    monkeypatch.setattr(content_neighbors, "TILE_SIZE", 24)
    monkeypatch.setattr(tiles, "visit_tiles", visit_tiles_spy)
    source = write_tables(tmp_path, content_metadata=rows)
    actual = content.content_neighbors(
        spark, source, output, Settings(content_neighbors=5)
    )
    assert_same_rows(actual, exact_neighbors(source, "content_neighbors", 5))
    assert max(replica_counts.values()) <= 8
