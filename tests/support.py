"""Shared test helpers: DuckDB views over the input tables and result assertions."""

import json
import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from reelwise.plans import definitions


def data_folder(scale: str) -> str:
    """Return the path of the test dataset for a scale factor, such as ``sf0.001``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_report(output: str, job: str) -> dict:
    """Read a job's JSON report from its output directory."""
    return json.loads(Path(output, "reports", f"{job}.json").read_text())


def connect_duckdb(source: str, labels: str | None = None):
    """Connect to DuckDB with a view per table in ``source``, plus saved persona labels if given."""
    connection = duckdb.connect()
    tables = {path.stem: path for path in Path(source).glob("*.parquet")}
    for name, path in tables.items():
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{pattern}'")
    if labels:
        columns = "adventurer_id, cluster"
        connection.execute(
            f"CREATE VIEW {definitions.LABELS_TABLE} AS SELECT {columns} FROM '{labels}/*.parquet'"
        )
    return connection


def run_sql_definition(connection, name: str) -> list[tuple]:
    """Run the named SQL definition and return its rows."""
    return connection.execute(definitions.build_query(name)).fetchall()


def assert_matches_definition(result_df: DataFrame, connection, name: str) -> None:
    """Assert that ``result_df`` has the same columns and rows as the named SQL definition."""
    cursor = connection.execute(definitions.build_query(name))
    assert result_df.columns == [column[0] for column in cursor.description]
    assert_same_rows(result_df, cursor.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))
    return sorted(map(tuple, rows), key=_sort_key)


def _sort_key(row: Sequence) -> tuple:
    exact_keys = [repr(value) for value in row if not isinstance(value, float)]
    float_keys = [
        f"{value + 0.0:.6f}" if isinstance(value, float) else "" for value in row
    ]
    return exact_keys, float_keys


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
