"""Tests of neighbor search against brute force. Low thresholds force small tables to split."""

import random

import pytest

from reelwise import Settings
from reelwise.models import audience_neighbors, co_viewing, content_neighbors
from reelwise.operators import dot_search, tiles
from reelwise.plans import collaborative, content
from tests.made_up import item, view, write_tables
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    connect_duckdb,
    data_folder,
    run_sql_definition,
)


def exact_neighbors(source: str, name: str, k: int) -> list[tuple]:
    return [
        row for row in run_sql_definition(connect_duckdb(source), name) if row[2] <= k
    ]


@pytest.fixture(scope="module")
def heavy_users(tmp_path_factory) -> str:
    """Write a view log in which 80 accounts each viewed a large share of the catalog."""
    rng = random.Random(5)
    views = [
        view(f"shared{account}", f"i{i}")
        for account in range(80)
        for i in rng.sample(range(300), 20 + 260 // (account + 1))
        for _ in range(rng.choice([1, 1, 1, 2, 5]))
    ]
    views += [
        view(f"u{rng.randrange(150)}", f"i{int(330 * rng.random() ** 2)}")
        for _ in range(600)
    ]
    test_views = [
        view(rng.choice(["shared3", "u1", "new"]), f"i{rng.randrange(340)}")
        for _ in range(9)
    ]
    return write_tables(
        tmp_path_factory.mktemp("heavy"), train_views=views, test_views=test_views
    )


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(content_neighbors, "TILE_SIZE", 24)
    monkeypatch.setattr(content_neighbors, "CROWD_SIZE", 10)
    monkeypatch.setattr(tiles, "VISITS_PER_BLOCK", 60)


@pytest.mark.parametrize("dense_users", [0, 3, 32])
def test_neighbors_are_exact_with_heavy_users(
    spark, heavy_users, output, monkeypatch, dense_users
):
    monkeypatch.setattr(audience_neighbors, "HEAVY_ITEMS", 15)
    monkeypatch.setattr(co_viewing, "CHUNK_ITEMS", 15)
    monkeypatch.setattr(audience_neighbors, "DENSE_USERS", dense_users)
    monkeypatch.setattr(dot_search, "TILE_SIZE", 40)
    neighbors_df = collaborative.cf_neighbors(
        spark, heavy_users, output, Settings(cf_neighbors=6)
    )
    assert_same_rows(neighbors_df, exact_neighbors(heavy_users, "cf_neighbors", 6))


def test_merge_with_heavy_users_matches_full_rebuild(
    spark, heavy_users, output, monkeypatch
):
    monkeypatch.setattr(audience_neighbors, "HEAVY_ITEMS", 60)
    merged_df = collaborative.cf_neighbors_merge(spark, heavy_users, output)
    assert_matches_definition(
        merged_df, connect_duckdb(heavy_users), "cf_neighbors_merge"
    )


def test_merge_reranks_when_only_neighbor_audience_grows(spark, tmp_path, output):
    train_views = [view("u1", "a"), view("u1", "b"), view("u2", "a"), view("u2", "c")]
    train_views += [view("u3", "x"), view("u3", "y")]
    source = write_tables(
        tmp_path, train_views=train_views, test_views=[view("u4", "b")]
    )
    merged_df = collaborative.cf_neighbors_merge(spark, source, output)
    assert_same_rows(
        merged_df.filter("content_id IN ('a', 'x')"),
        [("a", "c", 1, 0.5**0.5, 2), ("a", "b", 2, 0.5, 1), ("x", "y", 1, 1.0, 1)],
    )


def test_item_without_shared_viewers_has_no_neighbors(spark, tmp_path, output):
    source = write_tables(
        tmp_path, train_views=[view("u1", "a"), view("u2", "b"), view(None, "a")]
    )
    assert collaborative.cf_neighbors(spark, source, output).isEmpty()


@pytest.mark.parametrize("job", [content.content_neighbors, content.new_item_neighbors])
@pytest.mark.parametrize("tables", ["awkward", "sf0.01"])
def test_pruned_content_search_is_exact(
    spark, awkward, output, small_tiles, tables, job
):
    source = awkward if tables == "awkward" else data_folder(tables)
    neighbors_df = job(spark, source, output, Settings(content_neighbors=5))
    assert_same_rows(neighbors_df, exact_neighbors(source, job.__name__, 5))


def test_content_search_is_exact_with_many_duplicate_items(
    spark, tmp_path, output, small_tiles
):
    rng = random.Random(6)
    rows = [item(f"copy{i}", "same old title") for i in range(100)]
    for i in range(200):
        title = f"old w{rng.randrange(40)}"
        minutes = float(rng.randrange(1, 4))
        rows.append(item(f"i{i}", title, rng.choice("st"), minutes=minutes))
    source = write_tables(tmp_path, content_metadata=rows)
    neighbors_df = content.content_neighbors(
        spark, source, output, Settings(content_neighbors=4)
    )
    assert_same_rows(neighbors_df, exact_neighbors(source, "content_neighbors", 4))


def test_each_tile_is_searched_at_most_once_per_item(
    spark, awkward, output, small_tiles, monkeypatch
):
    passes, visit_tiles = [], tiles.visit_tiles

    def spy_visit_tiles(visits_df, *args):
        passes.append(visits_df.select("query", tiles.TILE).collect())
        return visit_tiles(visits_df, *args)

    monkeypatch.setattr(tiles, "visit_tiles", spy_visit_tiles)
    content.content_neighbors(spark, awkward, output, Settings(content_neighbors=5))
    first_pass, second_pass = passes
    assert (
        first_pass
        and second_pass
        and len({*first_pass, *second_pass}) == len(first_pass) + len(second_pass)
    )


def test_identical_items_are_neighbors_and_unrelated_items_are_not(
    spark, tmp_path, output
):
    zero_duration = {"minutes": 0.0, "seconds": 0.0}
    rows = [
        item("a", **zero_duration),
        item("b", **zero_duration),
        item("c", "", "t", "h", "fr", **zero_duration),
    ]
    neighbors_df = content.content_neighbors(
        spark, write_tables(tmp_path, content_metadata=rows), output
    )
    assert_same_rows(neighbors_df, [("a", "b", 1, 1.0), ("b", "a", 1, 1.0)])
