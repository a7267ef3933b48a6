"""Tests for stateful incremental jobs with replayed, interrupted and out-of-order batches."""

from datetime import datetime

import pytest

from reelwise import Settings
from reelwise.models import content_neighbors
from reelwise.plans import content, trends
from reelwise.sources import files
from tests.made_up import generate_dirty_tables, item, view, write_tables
from tests.support import assert_same_rows, connect_duckdb, run_sql_definition


def refuse_to_publish(*_):
    raise OSError("stopped")


def test_named_batches_are_deduplicated_by_batch_id_only(spark, tmp_path, output):
    source_a, source_b = (
        write_tables(
            tmp_path / str(count), train_views=[], test_views=[view("u", "i")] * count
        )
        for count in (1, 2)
    )
    for source, batch_id, expected_views in [
        (source_a, "mon", 1),
        (source_b, "mon", 1),
        (source_a, "tue", 2),
        (source_a, None, 2),
    ]:
        merged = trends.trending_scores_merge(spark, source, output, batch_id=batch_id)
        assert merged.first().qualified_view_count == expected_views


def test_content_model_update_handles_out_of_order_and_replayed_changes(
    spark, awkward, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(content_neighbors, "TILE_SIZE", 24)
    tables = generate_dirty_tables()
    changes = sorted(
        tables["content_changes"], key=lambda change: change[2], reverse=True
    )
    initial_source = write_tables(
        tmp_path / "first",
        content_metadata=tables["content_metadata"],
        content_changes=changes[:60],
    )
    late_source = write_tables(tmp_path / "older", content_changes=changes[50:])

    def update_model(source):
        return content.content_model_update_job(
            spark, source, output, Settings(content_neighbors=4)
        )

    initial_result = update_model(initial_source)
    initial_rows = initial_result.collect()
    expected = [
        (*row[:-1], row[-1] if row[-1] in range(5) else None)
        for row in run_sql_definition(
            connect_duckdb(awkward), "content_model_update_job"
        )
        if row[2] <= 4
    ]
    assert_same_rows(update_model(late_source), expected)
    assert_same_rows(initial_result, initial_rows)
    monkeypatch.setattr(files, "publish_json", refuse_to_publish)
    assert_same_rows(update_model(awkward), expected)


def test_stale_change_does_not_revert_update_or_delete(
    spark, tmp_path, output, monkeypatch
):
    def make_change(change_id, content_id, day, title=None):
        values = item(content_id, title)[1:] if title else [None] * 6
        return change_id, content_id, datetime(2025, 1, day), title is None, *values

    def upsert_and_get_titles(source):
        items = content.catalogue_upsert(spark, source, output)
        return items.select("content_id", "title", "last_change_id")

    initial_source = write_tables(
        tmp_path / "first",
        content_metadata=[
            item(id_, "original") for id_ in ("edited", "removed", "back", "same")
        ],
        content_changes=[
            make_change(1, "edited", 9, "newer"),
            make_change(2, "removed", 9),
            make_change(3, "back", 1),
        ],
    )
    late_changes = [
        make_change(4, "edited", 2, "older"),
        make_change(5, "removed", 2, "older"),
        make_change(6, "back", 2, "again"),
    ]
    late_source = write_tables(tmp_path / "second", content_changes=late_changes)
    expected_initial = [("edited", "newer", 1), ("same", "original", None)]
    initial_result = upsert_and_get_titles(initial_source)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "publish_json", refuse_to_publish)
        upsert_and_get_titles(late_source)
    assert_same_rows(initial_result, expected_initial)
    for source in (late_source, initial_source, late_source):
        assert_same_rows(
            upsert_and_get_titles(source), [*expected_initial, ("back", "again", 6)]
        )
