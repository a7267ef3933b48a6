"""Tests that content search shuffles little data, even when many items share their categories."""

import random

from reelwise import Settings
from reelwise.models import content_neighbors
from reelwise.operators import tiles
from reelwise.plans import content
from tests.made_up import item, write_tables
from tests.support import assert_same_rows
from tests.test_neighbors import exact_neighbors


def test_tile_visits_are_bounded_for_large_category(
    spark, tmp_path, output, monkeypatch
):
    rng = random.Random(3)
    rows = [
        item(f"i{i}", f"w{rng.randrange(90)} v{rng.randrange(90)}") for i in range(480)
    ]
    visit_counts, visit_tiles = [], tiles.visit_tiles

    def spy_visit_tiles(visits_df, num_visits, *args):
        visit_counts.append(num_visits)
        return visit_tiles(visits_df, num_visits, *args)

    monkeypatch.setattr(content_neighbors, "TILE_SIZE", 24)
    monkeypatch.setattr(tiles, "visit_tiles", spy_visit_tiles)
    source = write_tables(tmp_path, content_metadata=rows)
    neighbors_df = content.content_neighbors(
        spark, source, output, Settings(content_neighbors=5)
    )
    assert_same_rows(neighbors_df, exact_neighbors(source, "content_neighbors", 5))
    assert sum(visit_counts) <= 8 * len(rows)


def test_only_oversized_sections_are_split(spark):
    df = spark.range(330).selectExpr(
        "id", "CASE WHEN id < 20 THEN id WHEN id < 80 THEN 20 END AS section"
    )
    tiled_df = tiles.assign_tiles_by_section(
        df, ["section"], ["id"], size=10, largest=100
    )
    sizes = [size for _, size in sorted(tiled_df.groupBy(tiles.TILE).count().collect())]
    assert sizes == [84, 84, 82, 10, 10, 60]
