"""Versioned Parquet tables for incrementally updated state.

Committed versions are immutable. An update writes a new folder and publishes its commit file last;
a folder without a commit file is ignored and overwritten by the next attempt.
Assumes a single writer at a time.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelwise.session import run_concurrently
from reelwise.sources import files
from reelwise.sources.sinks import write_parquet

_VERSION_PREFIX = "version-"
_COMMIT_FILE = "_commit.json"


@dataclass(frozen=True)
class Version:
    """A committed version: its tables and their commit metadata (``facts``)."""

    spark: SparkSession
    number: int
    folder: str
    schemas: dict
    facts: dict

    def path(self, table: str) -> str:
        """Return the path of a table in this version."""
        return f"{self.folder}/{table}"

    def schema(self, table: str) -> StructType:
        """Return the schema the table was written with."""
        return StructType.fromJson(self.schemas[table])

    def read(self, table: str) -> DataFrame:
        """Read a table from this version."""
        return self.spark.read.schema(self.schema(table)).parquet(self.path(table))


class VersionedFolder:
    """A folder of versions, each containing one or more tables that are committed together."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def version(self, number: int) -> Version | None:
        """Return the given version, or None if it has not been committed."""
        folder = self.folder_of(number)
        commit_info = files.read_json(self.spark, f"{folder}/{_COMMIT_FILE}")
        return (
            Version(self.spark, number, folder, **commit_info) if commit_info else None
        )

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        names = reversed(files.list_folder(self.spark, self.path))
        numbers = (
            int(name.removeprefix(_VERSION_PREFIX))
            for name in names
            if name.startswith(_VERSION_PREFIX)
        )
        return next(filter(None, map(self.version, numbers)), None)

    def folder_of(self, number: int) -> str:
        """Return a version's folder. Files written there before the commit belong to that version."""
        return f"{self.path}/{_VERSION_PREFIX}{number:010d}"

    def commit(
        self, number: int, tables: Mapping[str, DataFrame], **metadata
    ) -> Version:
        """Write the tables and commit them atomically as a new version."""
        folder = self.folder_of(number)
        if files.exists(self.spark, f"{folder}/{_COMMIT_FILE}"):
            raise FileExistsError(
                f"version {number} of {self.path} is already committed"
            )
        writes = (
            partial(write_parquet, frame, f"{folder}/{name}")
            for name, frame in tables.items()
        )
        run_concurrently(self.spark, *writes)
        schemas = {name: frame.schema.jsonValue() for name, frame in tables.items()}
        files.publish_json(
            self.spark,
            f"{folder}/{_COMMIT_FILE}",
            {"schemas": schemas, "facts": metadata},
        )
        return Version(self.spark, number, folder, schemas, metadata)
