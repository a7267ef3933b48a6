"""Batch and streaming readers for the input tables, with schema validation."""

import os
import threading
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reelwise.errors import InputError
from reelwise.session import run_concurrently
from reelwise.sources import files
from reelwise.sources.schemas import (
    SCHEMAS,
    build_cast_sql,
    get_schema_ddl,
    is_convertible,
)

# Either a folder containing each table as NAME.parquet, or a mapping of table names to paths.
Source = str | os.PathLike | Mapping[str, str]
FILE = "_file"

T = TypeVar("T")


def default_path(folder: str | os.PathLike, table: str) -> str:
    """Return the default path of ``table`` within ``folder``."""
    return f"{os.fspath(folder).rstrip('/')}/{table}.parquet"


class Inputs:
    """Reader for a job's input tables. A table is one Parquet file or a folder of them."""

    def __init__(self, spark: SparkSession, source: Source):
        self._spark = spark
        self._source = source
        self._known: dict[tuple, object] = {}
        self._locks: dict[tuple, threading.Lock] = {}

    def path(self, table: str) -> str:
        """Resolve the table's path without checking that it exists."""
        if not isinstance(self._source, Mapping):
            return default_path(self._source, table)
        if table not in self._source:
            raise InputError(f"no path was given for input table {table}")
        return os.fspath(self._source[table])

    def read(self, table: str, *columns: str) -> DataFrame:
        """Read the given columns (by default all declared ones), cast to their declared types."""
        return _conform_to_schema(self._stored(table), table, columns or SCHEMAS[table])

    def read_whole(self, table: str, *required_columns: str) -> DataFrame:
        """Read all columns, declared ones first, and validate that the required ones exist."""
        raw_df = self._stored(table)
        declared_columns = [
            name
            for name in SCHEMAS[table]
            if name in required_columns or name in raw_df.columns
        ]
        extra_columns = [
            f"`{name}`" for name in raw_df.columns if name not in declared_columns
        ]
        return _conform_to_schema(raw_df, table, declared_columns, extra_columns)

    def read_by_file(self, table: str, *required_columns: str) -> DataFrame:
        """Read like ``read_whole``, adding each row's source file path as ``FILE``."""
        return self.read_whole(table, *required_columns).selectExpr(
            "*", f"_metadata.file_path AS {FILE}"
        )

    def stream(
        self, table: str, *columns: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a file stream, cast to its declared types.

        All files must use the same column types. These are inferred from the existing files, or
        taken from the declared schema if there are none.
        """
        path, columns = self._existing_path(table), columns or SCHEMAS[table]
        is_single_file = files.is_file(self._spark, path)
        schema = get_schema_ddl(table)
        if is_single_file or any(
            name[0] not in "_." for name in files.list_folder(self._spark, path)
        ):
            schema = self._stored(table).schema
        if is_single_file:
            # The file source only accepts folders and globs, so use a glob matching just this file.
            folder, separator, name = path.rpartition("/")
            path = f"{folder}{separator}{{{name}}}"
        reader = self._spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return _conform_to_schema(reader.parquet(path), table, columns)

    def has(self, table: str) -> bool:
        """Return whether an optional table exists."""
        has_path = not isinstance(self._source, Mapping) or table in self._source
        return has_path and files.exists(self._spark, self.path(table))

    def check(self, required_columns: Mapping[str, Iterable[str]]) -> None:
        """Raise ``InputError`` unless every table has its required columns."""
        checks = [
            partial(self.read, table, *columns)
            for table, columns in required_columns.items()
        ]
        run_concurrently(self._spark, *checks)

    def fingerprint(self, table: str) -> str:
        """Return a digest of the table's file metadata, for change detection."""
        return self._once(files.fingerprint, table)

    def _once(self, loader: Callable[[SparkSession, str], T], table: str) -> T:
        """Call ``loader`` on the table's path once and cache the result. Thread-safe."""
        with self._locks.setdefault((loader, table), threading.Lock()):
            if (loader, table) not in self._known:
                self._known[loader, table] = loader(
                    self._spark, self._existing_path(table)
                )
            return self._known[loader, table]

    def _existing_path(self, table: str) -> str:
        path = self.path(table)
        if not files.exists(self._spark, path):
            raise InputError(f"input table {table} is missing: nothing at {path}")
        return path

    def _stored(self, table: str) -> DataFrame:
        try:
            return self._once(_open, table)
        except AnalysisException as error:
            raise InputError(
                f"input table {table} at {self.path(table)} cannot be read"
            ) from error


def read_typed_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read Parquet from ``path``, validated against and cast to the schema of ``table``."""
    return Inputs(spark, {table: path}).read(table)


def _open(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _conform_to_schema(
    frame: DataFrame,
    table: str,
    columns: Iterable[str],
    extra_columns: Iterable[str] = (),
) -> DataFrame:
    stored_types = dict(frame.dtypes)
    expressions = []
    for name in columns:
        if name not in stored_types:
            raise InputError(f"input table {table} is missing column {name}")
        stored_type = stored_types[name]
        declared_type = SCHEMAS[table][name]
        if not is_convertible(stored_type, declared_type):
            raise InputError(
                f"column {name} of {table} has type {stored_type}; expected {declared_type}"
            )
        expressions.append(build_cast_sql(name, stored_type, declared_type))
    return frame.selectExpr(*expressions, *extra_columns)
