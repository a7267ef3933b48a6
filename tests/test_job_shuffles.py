"""Tests that rows which cannot affect a result are not shuffled. All IDs are synthetic."""

import random

import pytest
from reelwise.models import content_neighbors, scoring
from reelwise.operators import blocks
from reelwise.plans import collaborative, tables
from reelwise.sources.sinks import literal_frame, saved
from tests.made_up import view, write_tables
from tests.test_shuffle_sizes import (
    IDS,
    ITEMS,
    make_histories,
    make_neighbors,
    collect_with_shuffle_bytes,
)

pytestmark = pytest.mark.usefixtures("without_broadcasts")

RECOMMENDATION_SCHEMA = (
    "model string, adventurer_id string, rec_rank int, content_id string, score double"
)
USER_ITEM_SCHEMA = "adventurer_id string, content_id string"
USERS = IDS[:500]
RECOMMENDATION_ROWS = [
    (model, user, rank, item_id, 1 / rank)
    for model in tables.MODELS
    for user in USERS
    for rank, item_id in enumerate(random.Random(model + user).sample(ITEMS, 10), 1)
]
RELEVANT_PAIRS = {(user, random.Random(user).choice(ITEMS)) for user in USERS}


@pytest.fixture
def lists(spark):
    return saved(literal_frame(spark, RECOMMENDATION_ROWS, RECOMMENDATION_SCHEMA))


@pytest.fixture
def pairs(spark):
    return saved(
        literal_frame(spark, RELEVANT_PAIRS, USER_ITEM_SCHEMA).selectExpr(
            "*", "true AS relevant"
        )
    )


def test_extra_shuffle_partitions_do_not_replicate_neighbor_lists(
    spark, set_conf, monkeypatch
):
    monkeypatch.setattr(blocks, "VALUES_PER_BLOCK", 40_000)
    history = make_histories(spark, IDS, 10)
    model = make_neighbors(spark, 1)
    set_conf("spark.sql.shuffle.partitions", "64")
    rows, shuffle_bytes = collect_with_shuffle_bytes(
        scoring.recommend(history, model, 10)
    )
    assert len(rows) == len(IDS) * 10
    assert shuffle_bytes / (len(IDS) * 10 * 100) < 3


def test_probes_without_matching_tile_are_not_shuffled(spark):
    constant_cols = "n_categories slack radius norm".split()
    probes_df = spark.range(50_000).selectExpr(
        "id AS query",
        "xxhash64(id) AS key",
        "1 AS pattern",
        *(f"1D AS {name}" for name in constant_cols),
    )
    constant_cols = "titled least_radius greatest_radius tile_slack".split()
    tile_index_df = spark.range(500).selectExpr(
        "xxhash64(id) key", *(f"1D {name}" for name in constant_cols)
    )
    rows, shuffle_bytes = collect_with_shuffle_bytes(
        content_neighbors._with_similarity_bounds(probes_df, saved(tile_index_df))
    )
    assert sorted(row.query for row in rows) == list(range(500))
    assert shuffle_bytes / 50_000 < 4


def test_never_viewed_filter_does_not_shuffle_completed_views(spark, tmp_path, output):
    completed_views = [
        view(user, item_id, 1.0) for user in USERS for item_id in ITEMS[:40]
    ]
    train_views = [
        view(user, item_id, 1.0) for user, item_id in zip("uuuuuv", "abcdea")
    ]
    train_views += [view("v", "b", 0.0), view("v", "c", None), *completed_views]
    source = write_tables(
        tmp_path, train_views=train_views, test_views=[view("v", "d", 1.0)]
    )
    rows, shuffle_bytes = collect_with_shuffle_bytes(
        collaborative.cf_recs_never_viewed(spark, source, output)
    )
    assert [(*row[:3], row.original_rank) for row in rows] == [("v", 1, "e", 4)]
    assert shuffle_bytes / len(completed_views) < 2
