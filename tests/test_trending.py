import random

import pytest
from reelwise.plans import trends
from tests.made_up import view, write_tables
from tests.support import assert_matches_definition, assert_same_rows, connect_duckdb


def test_scores_halve_with_each_half_life(spark, tmp_path, output):
    views = [
        view("u", "a", day=100),
        view(None, "a", day=52),
        view("u", "b", day=None),
        view("u", None, day=148),
        view("u", "c", ratio=0.59, day=500),
    ]
    scores = trends.trending_scores(
        spark, write_tables(tmp_path, train_views=views), output
    )
    assert_same_rows(scores, [("a", 0.75, 2), ("b", 0.0, 1)])


def test_backfill_handles_gaps_where_all_scores_decay_to_ties(spark, tmp_path, output):
    rng = random.Random(8)
    days = [
        -30_000,
        -3,
        0,
        1,
        2,
        40,
        1400,
        1500,
        12_280,
        12_287,
        12_288,
        12_300,
        2_000_000,
    ]
    views = [
        view("u", f"i{rng.randrange(40)}", day=day)
        for day in days
        for _ in range(rng.choice([1, 3, 60]))
    ]
    source = write_tables(tmp_path, train_views=views, test_views=[])
    daily_rankings = trends.trending_daily_backfill(spark, source, output)
    assert_matches_definition(
        daily_rankings, connect_duckdb(source), "trending_daily_backfill"
    )


def test_backfill_overwrites_only_days_in_range(spark, tmp_path, output):
    old_views = [view("u", "old", day=day) for day in range(5)]
    new_views = [view("u", "new", day=day) for day in (0, 1, 3, 4)]
    for name, views, day_range in [
        ("before", old_views, {}),
        ("after", new_views, {"first_day": 1, "last_day": 3}),
    ]:
        source = write_tables(tmp_path / name, train_views=views, test_views=[])
        trends.trending_daily_backfill(spark, source, output, **day_range)
    stored = spark.read.parquet(f"{output}/trending_daily_half_life48")
    assert_same_rows(
        stored.select("as_of_day", "content_id"),
        [(0, "old"), (1, "new"), (3, "new"), (4, "old")],
    )
