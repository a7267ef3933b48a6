"""Tests of the generic operators against single-machine reference implementations."""

import random
import statistics
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelwise.functions.numbers import round_half_up
from reelwise.operators import arrays, dot_search, medians, ranking, skew, tiles
from reelwise.operators.components import connected_components
from reelwise.operators.dot_shortlists import approximate_top_dot_products
from reelwise.operators.stacking import count_rows
from reelwise.session import materialize
from reelwise.sources.sinks import literal_frame
from tests.support import assert_same_rows


def test_rounding_is_half_up_and_preserves_large_values(spark):
    values = [0.1 + 0.2, 0.5**10, 4e-10, -0.25, 1e15 + 0.5]
    df = literal_frame(spark, zip(values), "x double")
    assert [row[0] for row in df.select(round_half_up("x")).collect()] == [
        0.3,
        0.000976563,
        0.0,
        -0.25,
        1e15 + 0.5,
    ]


def test_ties_at_nine_decimals_are_broken_by_id_in_byte_order(spark):
    rows = [
        ("g", "\U0001f600", 1 + 1e-12),
        ("g", "￮", 1.0),
        ("g", "a", 1 - 1e-12),
        ("g", "Z", 1.0),
    ]
    df = literal_frame(spark, rows, "group string, id string, score double")
    ranked_df = ranking.top_k(
        df, ["group"], ranking.score_desc_order("score", "id"), 3, "rank"
    )
    assert_same_rows(ranked_df.select("rank", "id"), [(1, "Z"), (2, "a"), (3, "￮")])


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_handles_skewed_groups(spark, k):
    df = spark.range(6000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 10) AS group", "id % 97 AS score"
    )
    expected = {}
    for id_, group, _ in sorted(df.collect(), key=lambda row: (-row.score, row.id)):
        expected.setdefault(group, []).append(id_)
    ranked_df = ranking.top_k(df, ["group"], [F.desc("score"), "id"], k, "rank")
    assert_same_rows(
        ranked_df.select("rank", "id"),
        [row for ids in expected.values() for row in enumerate(ids[:k], 1)],
    )


@pytest.mark.parametrize("k", [7, 60_000, None])
def test_global_top_k_ranks_across_partitions(spark, k):
    df = spark.range(70_000).selectExpr("id", "sha2(string(id), 512) AS padding")
    ranked_df = ranking.global_top_k(df, [F.desc("id")], k, "rank")
    assert ranked_df.count() == (k or 70_000)
    assert ranked_df.filter("rank != 70000 - id").isEmpty()


def test_rank_within_splits_groups_exceeding_window_limit(spark, monkeypatch):
    df = spark.range(300).selectExpr("IF(id % 3 = 0, 0, id % 20) AS group", "id")
    expected_df = ranking.rank_within(df, ["group"], [F.desc("id")], "rank")
    monkeypatch.setattr(ranking, "ROWS_PER_WINDOW", 50)
    assert_same_rows(
        ranking.rank_within(df, ["group"], [F.desc("id")], "rank"), expected_df
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, without_broadcasts, how):
    df = spark.range(300).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id % 40, 1)) AS key", "id"
    )
    lookup_df = spark.range(60).selectExpr("id % 30 AS key", "id AS value")
    assert_same_rows(
        skew.salted_join(df, lookup_df, "key", "id", how),
        df.join(lookup_df, "key", how),
    )


def test_aqe_splits_hot_key_when_joining_table_to_its_aggregate(
    spark, without_broadcasts, set_conf, capsys
):
    set_conf("spark.sql.shuffle.partitions", "16")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(30_000).selectExpr(
        "IF(id % 2 = 0, -1, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = df.join(skew.enable_skew_split(df.groupBy("key").count()), "key")
    assert len(joined_df.collect()) == 30_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_only_hot_keys_are_sharded(spark):
    df = spark.range(3000).selectExpr("IF(id % 3 = 0, -1, id) AS key", "id")
    left_df, right_df = skew.shard_hot_keys(
        df, df.select("key").distinct(), ["key"], "id", 100
    )
    assert (
        left_df.groupBy("key", skew.SHARD).count().agg(F.max("count")).first()[0] < 150
    )
    assert right_df.count() == 2000 + 10


@pytest.mark.parametrize("direct_rows", [0, 10**6])
def test_medians_are_exact(spark, monkeypatch, direct_rows):
    monkeypatch.setattr(medians, "DIRECT_ROWS", direct_rows)
    rng = random.Random(1)
    groups = {
        "single": [4.0],
        "pair": [1.0, 10.0],
        "two_halves": [0.0] * 5000 + [9.0] * 5000,
        "mostly_equal": [2.0] * 7000 + [rng.random() for _ in range(3001)],
        "spread": [rng.lognormvariate(0, 3) for _ in range(30_000)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [None, *values]
    ]
    df = materialize(literal_frame(spark, rows, "name string, x double").repartition(5))
    assert_same_rows(
        medians.exact_medians(df, ["x"], ["name"]),
        [(name, "x", statistics.median(values)) for name, values in groups.items()],
    )


def test_connected_components_handles_long_chains(spark):
    nodes = [f"n{i:03d}" for i in range(400)]
    random.Random(2).shuffle(nodes)
    groups = [nodes[:250], sorted(nodes[250:390]), nodes[390:398], nodes[398:]]
    edges = [pair for group in groups for pair in zip(group, group[1:])]
    edges.append((nodes[397], nodes[390]))
    assert_same_rows(
        connected_components(literal_frame(spark, edges, "a string, b string")),
        [(node, min(group)) for group in groups for node in group],
    )


@pytest.mark.parametrize("with_exclusions", [False, True])
def test_dot_search_matches_brute_force(spark, monkeypatch, with_exclusions):
    monkeypatch.setattr(dot_search, "TILE_SIZE", 16)
    rng = np.random.default_rng(3)
    items = {
        f"i{n}": (rng.integers(-2, 3, 3) * (1 + n % 4)).astype(float)
        for n in range(200)
    }
    queries = {f"q{n}": rng.integers(-2, 3, 3).astype(float) for n in range(40)}
    queries["zero"] = np.zeros(3)
    excluded = set()
    if with_exclusions:
        excluded = {(q, i) for q in queries for i in items if rng.random() < 0.3}
        excluded |= {("q0", i) for i in items} | {("q1", i) for i in list(items)[3:]}

    expected = []
    for query, vector in queries.items():
        scored = sorted(
            (-(vector @ v), i) for i, v in items.items() if (query, i) not in excluded
        )
        expected += [
            (query, i, rank, -float(s)) for rank, (s, i) in enumerate(scored[:5], 1)
        ]
    result_df = dot_search.top_dot_products(
        literal_frame(spark, queries.items(), "query string, vector array<double>"),
        literal_frame(spark, items.items(), "item string, vector array<double>"),
        5,
        (
            literal_frame(spark, excluded, "query string, item string")
            if with_exclusions
            else None
        ),
    )
    assert_same_rows(result_df, expected)


def test_approximate_search_bounds_candidates_and_fills_incomplete_results(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    items = rng.normal(size=(3000, 4))
    queries = rng.normal(size=(600, 4))
    scores = queries @ items.T
    excluded = [("0", str(item)) for item in np.argsort(-scores[0])[:2000]]
    scores[0, np.argsort(-scores[0])[:2000]] = -np.inf
    candidate_counts = []
    visit_tiles = tiles.visit_tiles

    def spy_visit_tiles(visits_df, num_visits, members_df, compare):
        candidate_counts.append(visits_df.join(members_df, tiles.TILE).count())
        return visit_tiles(visits_df, num_visits, members_df, compare)

    def make_vector_df(vectors, id_col):
        rows = ((str(i), vector) for i, vector in enumerate(vectors))
        return literal_frame(spark, rows, f"{id_col} string, vector array<double>")

    monkeypatch.setattr(tiles, "visit_tiles", spy_visit_tiles)
    excluded_df = literal_frame(spark, excluded, "query string, item string")
    results = approximate_top_dot_products(
        make_vector_df(queries, "query"),
        make_vector_df(items, "item"),
        5,
        excluded_df,
        1,
        cells=64,
        shortlist=50,
    ).collect()
    assert sum(candidate_counts) == 600 * 2 * 50 + 3000
    assert len({row[:2] for row in results}) == len(results) == 5 * 600
    assert [row.score for row in results] == pytest.approx(
        [scores[int(q), int(i)] for q, i, *_ in results]
    )
    fifth_best = np.sort(scores)[:, -5]
    assert (
        np.mean([row.score >= fifth_best[int(row.query)] - 1e-9 for row in results])
        >= 0.9
    )


_SCORES = st.sampled_from(
    [0.0, 0.3, 0.1 + 0.2, 0.3 + 2e-9, -1.0, 1e-12, 2.5e5]
) | st.floats(-9, 9)


@given(
    st.lists(st.tuples(st.sampled_from([0, 1, 5, 10**9]), _SCORES)), st.integers(1, 4)
)
def test_array_top_k_per_group_matches_stable_sort(rows, k):
    rows.sort(key=lambda row: row[0])
    groups = np.array([g for g, _ in rows], int)
    scores = np.array([s for _, s in rows], float)
    group_counts, expected = Counter(), []
    for index in sorted(
        range(len(rows)), key=lambda i: (groups[i], -np.floor(scores[i] * 1e9 + 0.5))
    ):
        group_counts[groups[index]] += 1
        if group_counts[groups[index]] <= k:
            expected.append((index, group_counts[groups[index]]))
    assert list(zip(*arrays.leaders(groups, scores, k))) == expected


@given(st.lists(st.text(max_size=2)), st.lists(st.text(max_size=2)))
def test_dictionary_encoding_preserves_byte_order(first, second):
    values, codes = arrays.encode(
        *(pa.chunked_array([strings], pa.string()) for strings in (first, second))
    )
    assert values.to_pylist() == sorted({*first, *second}, key=str.encode)
    assert [values.take(indices).to_pylist() for indices in codes] == [first, second]


def test_count_rows_accepts_dataframes_with_different_schemas(spark):
    named_df = spark.range(2).selectExpr("NULL AS name")
    counts = count_rows(some=spark.range(5), none=spark.range(0), named=named_df)
    assert counts == {"some": 5, "none": 0, "named": 2}
