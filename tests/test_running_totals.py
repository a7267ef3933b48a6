"""Streaming distinct counts are exact without a state store row per value."""

from pathlib import Path

from reelwise.streaming.users import stream_persona_features
from tests.made_up import append_parquet_file, view, write_tables
from tests.support import assert_matches_definition, connect_duckdb


def test_distinct_counts_are_exact_without_state_store(spark, tmp_path, output):
    source = write_tables(
        tmp_path / "input", test_views=[], subscriptions=[], app_opens=[]
    )
    for rows in (
        [view("u", "a", day=1), view("u", "a", day=2), view("v", "a", day=2)],
        [view("u", "b", day=2), view("u", "b", day=0), view(None, "a", day=9)],
    ):
        append_parquet_file(source, "train_views", rows)
        features = stream_persona_features(spark, source, output)
        assert_matches_definition(
            features, connect_duckdb(source), "stream_persona_features"
        )
    assert not list(Path(output).glob("*/checkpoints/*/state"))
