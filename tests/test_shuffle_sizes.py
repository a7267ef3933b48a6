"""Shuffle-heavy steps stay within a per-value byte budget."""

import random
import string

import pyarrow.parquet as pq
import pytest

from reelwise.models import explanations, neighbor_tables, scoring, user_features
from reelwise.models.audience_neighbors import find_audience_neighbors
from reelwise.models.content_similarity import best_in_tile, decompose_similarity
from reelwise.plans import segments, tables
from reelwise.plans.run import Run
from reelwise.sources.sinks import literal_frame, saved, write_parquet
from tests.made_up import item, view, write_tables
from tests.support import assert_matches_definition, assert_same_rows, connect_duckdb
from tests.test_shuffle_files import list_shuffle_files

pytestmark = pytest.mark.usefixtures("without_broadcasts")

# Synthetic IDs for the tests.
ALPHABET = string.ascii_lowercase + string.digits
IDS = ["".join(random.Random(seed).choices(ALPHABET, k=6)) for seed in range(2000)]
ITEMS = IDS[:300]
NEIGHBOR_SCHEMA = "content_id string, neighbor_content_id string, neighbor_rank int, similarity double"


def collect_with_shuffle_bytes(df) -> tuple[list, int]:
    """Collect a DataFrame and return its rows and the shuffle bytes written by its plan.

    The DataFrame keeps its own shuffle files alive; those of earlier steps may be garbage collected.
    """
    files_before = list_shuffle_files(df.sparkSession)
    rows = df.collect()
    return rows, sum(
        path.stat().st_size
        for path in list_shuffle_files(df.sparkSession) - files_before
    )


def generate_neighbor_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (content_id, neighbor_id, rank, 1 - (rank + rng.random()) / 500)
        for content_id in ITEMS
        for rank, neighbor_id in enumerate(rng.sample(IDS[len(ITEMS) :], 100), 1)
    ]


def make_neighbors(spark, seed: int):
    return saved(literal_frame(spark, generate_neighbor_rows(seed), NEIGHBOR_SCHEMA))


def make_histories(spark, users: list[str], length: int):
    rows = [
        (user, content_id, 1)
        for user in users
        for content_id in random.Random(user).sample(ITEMS, length)
    ]
    schema = "adventurer_id string, content_id string, strength bigint"
    return saved(literal_frame(spark, rows, schema))


@pytest.fixture
def catalogue(tmp_path) -> str:
    rng = random.Random(1)
    rows = [
        item(id_, " ".join(rng.sample(ITEMS, 4)), minutes=rng.random()) for id_ in IDS
    ]
    return write_tables(tmp_path, content_metadata=rows)


def test_explanations_are_aggregated_before_shuffle(spark, catalogue, output, set_conf):
    history = make_histories(spark, IDS[:300], 60)
    model = make_neighbors(spark, 1)
    recs = saved(scoring.recommend(history, model, 10))
    vectors = tables.item_vectors(Run(spark, catalogue, output))
    rows, shuffle_bytes = collect_with_shuffle_bytes(
        explanations.decompose_content_scores(recs, history, model, vectors)
    )
    assert_same_rows([row[:4] for row in rows], recs)
    assert shuffle_bytes / len(rows) < 1000

    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sources = scoring.get_recommendation_sources(recs, history, model)
    components = decompose_similarity(sources, vectors, "source_content_id")
    item_partitions = components.selectExpr(
        "content_id", "spark_partition_id()"
    ).distinct()
    assert item_partitions.count() == len({row.content_id for row in rows})
    assert "score" not in sources.columns


def test_recommend_shuffles_packed_neighbor_lists(spark):
    history = make_histories(spark, IDS[:300], 2)
    model = make_neighbors(spark, 1)
    rows, shuffle_bytes = collect_with_shuffle_bytes(
        scoring.recommend(history, model, 10)
    )
    assert len(rows) == 300 * 10
    assert shuffle_bytes / (300 * 2 * 100) < 17


def test_neighbor_ranks_are_joined_per_list(spark):
    current = make_neighbors(spark, 1)
    previous = make_neighbors(spark, 2)
    rows, shuffle_bytes = collect_with_shuffle_bytes(
        neighbor_tables.join_neighbor_rank(current, previous, "earlier")
    )
    ranks = {row[:2]: row[2] for row in generate_neighbor_rows(2)}
    assert sorted(rows) == sorted(
        (*row, ranks.get(row[:2])) for row in generate_neighbor_rows(1)
    )
    assert shuffle_bytes / len(rows) < 20
    unranked = neighbor_tables.join_neighbor_rank(current, previous.limit(0), "earlier")
    assert unranked.filter("earlier IS NULL").count() == len(rows)


def test_write_parquet_uses_zstd_unless_session_sets_codec(spark, tmp_path):
    gzip_session = spark.newSession()
    gzip_session.conf.set("spark.sql.parquet.compression.codec", "gzip")
    for session, codec in ((spark, "ZSTD"), (gzip_session, "GZIP")):
        write_parquet(session.range(9).coalesce(1), str(tmp_path / codec))
        (file,) = (tmp_path / codec).glob("*.parquet")
        assert pq.read_metadata(file).row_group(0).column(0).compression == codec


def test_neighbor_overlap_avoids_per_pair_shuffle(spark):
    left = make_neighbors(spark, 1)
    right = make_neighbors(spark, 2)
    rows, shuffle_bytes = collect_with_shuffle_bytes(
        neighbor_tables.compute_neighbor_overlap(left, right)
    )
    shared_pairs = {row[:2] for row in generate_neighbor_rows(1)} & {
        row[:2] for row in generate_neighbor_rows(2)
    }
    assert sum(row.shared_neighbors for row in rows) == len(shared_pairs)
    assert shuffle_bytes / (len(ITEMS) * 100) < 20


def test_best_in_tile_returns_packed_matches(spark, catalogue, output):
    vectors = tables.item_vectors(Run(spark, catalogue, output)).orderBy("content_id")
    tile = vectors.selectExpr(
        "*", "content_id query", "content_id item", "0D floor"
    ).toArrow()
    matches = best_in_tile(tile, tile, 100)
    assert matches.num_rows == len(IDS)
    assert matches.nbytes / (len(IDS) * 100) < 13
    assert matches["kth_score"].null_count == 0
    assert best_in_tile(tile, tile[:50], 100)["kth_score"].null_count == len(IDS)


def test_neighbor_list_upsert_avoids_per_pair_shuffle(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "1k")
    previous = make_neighbors(spark, 2)
    stale_ids = literal_frame(spark, zip(ITEMS[1:]), "content_id string")
    updates = make_neighbors(spark, 1).filter(f"content_id != '{ITEMS[0]}'")
    rows, shuffle_bytes = collect_with_shuffle_bytes(
        neighbor_tables.upsert_neighbor_lists(previous, stale_ids, updates)
    )
    ranks = {row[:2]: row[2] for row in generate_neighbor_rows(2)}
    expected = generate_neighbor_rows(2)[:100] + generate_neighbor_rows(1)[100:]
    assert sorted(rows) == sorted((*row, ranks.get(row[:2])) for row in expected)
    assert shuffle_bytes / len(rows) < 25


def test_views_are_shuffled_once_for_all_features(spark, tmp_path, output):
    rng = random.Random(1)
    views = [
        view(user, "i", rng.random(), rng.randrange(365), *rng.sample(IDS, 2))
        for user in rng.choices(IDS, k=20_000)
    ]
    source = write_tables(tmp_path, train_views=views, subscriptions=[], app_opens=[])
    logs = map(
        Run(spark, source, output).read, ("train_views", "subscriptions", "app_opens")
    )
    rows, shuffle_bytes = collect_with_shuffle_bytes(
        user_features.build_engagement_features(*logs, 365)
    )
    assert sum(row.views_total for row in rows) == len(views)
    assert shuffle_bytes / len(views) < 45


def test_features_match_definition_for_high_volume_users(
    spark, awkward, output, monkeypatch
):
    monkeypatch.setattr(user_features, "BUSY_ROWS", 30)
    features = segments.persona_features(spark, awkward, output)
    assert_matches_definition(features, connect_duckdb(awkward), "persona_features")


def test_audience_neighbors_shuffle_packed_baskets(spark):
    strengths = make_histories(spark, IDS, 20)
    rows, shuffle_bytes = collect_with_shuffle_bytes(
        find_audience_neighbors(strengths, 5)
    )
    assert len(rows) == len(ITEMS) * 5
    assert shuffle_bytes / (len(IDS) * 20) < 66
