"""Streaming results match batch results regardless of event order, batching and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from reelwise.errors import InputError
from reelwise.jobs import JOBS
from reelwise.models import scoring
from reelwise.streaming import maintained
from reelwise.streaming.maintained import MaintainedTable, keep_latest_by
from reelwise.streaming.views import read_trending_scores, stream_trending_scores
from tests.made_up import append_parquet_file, generate_dirty_tables, view, write_tables
from tests.support import assert_same_rows, connect_duckdb

STREAMED_TABLES = {
    "stream_enriched_views": ["view_feed"],
    "stream_qualified_views": ["train_views"],
    "stream_interaction_strength": ["train_views"],
    "stream_trending_scores": ["train_views"],
    "stream_trending_recs": ["test_views"],
    "stream_cf_recs": ["test_views"],
    "stream_persona_features": [
        "train_views",
        "test_views",
        "subscriptions",
        "app_opens",
    ],
    "stream_current_subscriptions": ["cancellations", "subscriptions"],
}


def test_scores_are_readable_while_stream_is_running(spark, tmp_path, output):
    source = write_tables(tmp_path / "input", train_views=[view("u", "a", day=0)])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_trending_scores, spark, source, output, poll_seconds=0.2
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            assert_same_rows(read_trending_scores(spark, output), [("a", 1.0, 1)])
            append_parquet_file(source, "train_views", [view("u", "b", day=48)])
            query.processAllAvailable()
            assert_same_rows(
                read_trending_scores(spark, output), [("a", 0.5, 1), ("b", 1.0, 1)]
            )
        finally:
            query.stop()
        assert future.result().count() == 2


def test_table_rejects_batches_from_another_checkpoint(spark, output):
    table = MaintainedTable(spark, output, "id bigint", "id", keep_latest_by("id"))
    for batch_id in (0, 1, 1):
        table.apply(spark.range(batch_id + 1), batch_id)
    with pytest.raises(RuntimeError, match="checkpoint"):
        table.apply(spark.range(5), 0)
    assert_same_rows(table.read(), [(0,), (1,)])


def test_table_reads_and_rewrites_only_shards_for_given_keys(
    spark, output, monkeypatch
):
    monkeypatch.setattr(maintained, "BATCHES_PER_SNAPSHOT", 2)
    table = MaintainedTable(
        spark, output, "id bigint, value int", "id", keep_latest_by("id")
    )
    for batch_id, row_count in enumerate((400, 1, 1)):
        table.apply(
            spark.range(row_count).selectExpr("id", f"{batch_id} AS value"), batch_id
        )
    assert 1 < spark.read.parquet(f"{output}/version-*2/rows").count() < 150
    assert len(table.read(spark.range(1)).inputFiles()) == 1
    assert_same_rows(table.read(), [(0, 2), *((id_, 0) for id_ in range(1, 400))])


def test_small_batch_scoring_uses_only_neighbors_of_batch_items(
    spark, tmp_path, output, monkeypatch
):
    train = generate_dirty_tables()["train_views"]
    batch = [view("newcomer", "i3")]
    calls, recommend = [], scoring.recommend

    def recommend_spy(history, neighbors, k):
        calls.append((history.count(), {row.content_id for row in neighbors.collect()}))
        return recommend(history, neighbors, k)

    monkeypatch.setattr(scoring, "recommend", recommend_spy)
    source = write_tables(tmp_path, train_views=train, test_views=batch)
    assert JOBS["stream_cf_recs"](spark, source, output).count() == 10
    assert calls == [(1, {"i3"})]


def test_streams_cast_column_types_or_report_incompatible_column(
    spark, tmp_path, output
):
    views = spark.range(2).selectExpr(
        "'u' AS adventurer_id",
        "id AS content_id",
        "1F AS watch_ratio",
        "id * 48 AS event_day_index",
    )
    views.write.parquet(f"{tmp_path}/wide")
    scores = stream_trending_scores(spark, {"train_views": f"{tmp_path}/wide"}, output)
    assert_same_rows(scores, [("0", 0.5, 1), ("1", 1.0, 1)])
    views.withColumn("watch_ratio", views.adventurer_id).write.parquet(
        f"{tmp_path}/text"
    )
    with pytest.raises(InputError, match="watch_ratio"):
        stream_trending_scores(spark, {"train_views": f"{tmp_path}/text"}, output)
