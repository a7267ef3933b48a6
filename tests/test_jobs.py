"""Tests for job outputs, reports and rerun behavior."""

import csv
from pathlib import Path
from urllib.parse import unquote

import pytest
from reelwise.plans import collaborative, subscribers
from reelwise.sources.sinks import read_csv
from tests.made_up import append_parquet_file, generate_dirty_tables, view, write_tables
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    connect_duckdb,
)


def list_part_files(output: str) -> dict[str, set[str]]:
    """Return each table's part file names. Spark generates new names on every write."""
    return {
        table.name: {part.name for part in table.glob("*.parquet")}
        for table in Path(output).iterdir()
    }


def find_rewritten_tables(before: dict[str, set[str]], output: str) -> set[str]:
    return {
        name
        for name, parts in list_part_files(output).items()
        if parts != before.get(name)
    }


def test_rescoring_reuses_saved_neighbors(spark, tmp_path, output):
    source = write_tables(tmp_path / "input", **generate_dirty_tables())
    collaborative.cf_rescore_job(spark, source, output)
    before = list_part_files(output)
    append_parquet_file(source, "test_views", [view("newcomer", "007")])
    recommendations_df = collaborative.cf_rescore_job(spark, source, output)
    assert find_rewritten_tables(before, output) == {"cf_rescored_top10"}
    assert_matches_definition(
        recommendations_df, connect_duckdb(source), "cf_rescore_job"
    )


def test_picks_round_trip_through_csv_partitioned_by_publisher(spark, awkward, output):
    picks_df = subscribers.publisher_picks_job(spark, awkward, output)
    assert not picks_df.filter("adventurer_id = '12e345'").isEmpty()
    single_publisher_df = subscribers.publisher_picks_job(
        spark, awkward, output, publisher="p/2"
    )
    assert_same_rows(single_publisher_df, picks_df.filter("publisher_id = 'p/2'"))

    exported_rows = []
    for path in Path(output, "csv", "publisher_picks").glob("publisher_id=*/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert header == ["adventurer_id", "rec1", "rec2"]
        exported_rows += [
            (unquote(path.parent.name.partition("=")[2]), *row) for row in rows
        ]
    assert_same_rows(exported_rows, picks_df)
    reloaded_df = read_csv(spark, f"{output}/csv/publisher_picks", picks_df.schema)
    assert_same_rows(reloaded_df.select(*picks_df.columns), picks_df)
