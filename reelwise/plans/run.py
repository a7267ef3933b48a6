"""Execution context for a job run: inputs, settings and output folder."""

import json
import logging
import os
import threading
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from reelwise.session import run_concurrently, new_scratch_folder
from reelwise.settings import DEFAULTS, Settings
from reelwise.sources import files
from reelwise.sources.inputs import Inputs, Source
from reelwise.sources.sinks import write_parquet
from reelwise.sources.versions import VersionedFolder

logger = logging.getLogger("reelwise")

_MANIFEST = "_manifest.json"


@dataclass(frozen=True, eq=False)
class SharedTable:
    """A persisted table shared by several jobs. Call it with a run to get its DataFrame."""

    name_pattern: str
    build: Callable[["Run"], DataFrame]
    reads: Mapping[str, frozenset[str]]
    settings: frozenset[str]

    def __call__(self, run: "Run") -> DataFrame:
        return run.table(self)


def shared_table(
    name_pattern: str,
    reads: Mapping[str, Iterable[str]] | None = None,
    uses: Sequence[SharedTable] = (),
    settings: Iterable[str] = (),
) -> Callable[[Callable[["Run"], DataFrame]], SharedTable]:
    """Declare a shared table and the input columns, upstream tables and settings it depends on."""
    return partial(
        SharedTable,
        name_pattern,
        reads=_merge_reads([reads or {}, *(table.reads for table in uses)]),
        settings=frozenset(settings).union(*(table.settings for table in uses)),
    )


def resolve_output_path(output: str, name: str, settings: Settings) -> str:
    """Return a path under ``output``, filling in setting placeholders like ``top{list_length}``."""
    return f"{output}/{name.format(**asdict(settings))}"


class Run:
    """Provides a job's validated inputs and manages its outputs.

    A shared table already in the output folder is reused if it is complete and was built from the
    same files with the same settings. Set ``rebuild`` to force a rebuild.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str | None = None,
        settings: Settings = DEFAULTS,
        rebuild: bool = False,
    ):
        self.spark = spark
        self.inputs = Inputs(spark, source)
        self.output = os.fspath(output or new_scratch_folder(spark)).rstrip("/")
        self.settings = settings
        self._rebuild = rebuild
        self._tables: dict[SharedTable, DataFrame] = {}
        self._lenders: dict[SharedTable, Run] = {}
        self._locks: dict[SharedTable, threading.Lock] = {}

    def read(self, table: str, *columns: str) -> DataFrame:
        """Read the given columns of an input table, defaulting to all declared columns."""
        return self.inputs.read(table, *columns)

    def all_views(self, *columns: str) -> DataFrame:
        """Return the union of the train and test views."""
        return self.read("train_views", *columns).union(
            self.read("test_views", *columns)
        )

    def check(self, *tables: SharedTable, **reads: Iterable[str]) -> None:
        """Validate the inputs of these tables to fail fast, before any processing starts."""
        self.inputs.check(_merge_reads([reads, *(table.reads for table in tables)]))

    def path(self, name: str | SharedTable) -> str:
        """Return the path of one of this run's outputs."""
        pattern = name if isinstance(name, str) else name.name_pattern
        return resolve_output_path(self.output, pattern, self.settings)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet output and read it back."""
        return write_parquet(df, self.path(name))

    def versions(self, name: str) -> VersionedFolder:
        """Return a versioned store in the output folder for state that persists across runs."""
        return VersionedFolder(self.spark, self.path(name))

    def together(self, *steps: SharedTable | Callable[[], object]) -> list:
        """Load shared tables or run other independent steps concurrently."""
        self.check(*(step for step in steps if isinstance(step, SharedTable)))
        calls = [
            partial(step, self) if isinstance(step, SharedTable) else step
            for step in steps
        ]
        return run_concurrently(self.spark, *calls)

    def has_loaded(self, table: SharedTable) -> bool:
        """Return whether this run has already built or reused the table."""
        return table in self._tables

    def borrow(self, table: SharedTable, source_run: "Run") -> None:
        """Delegate requests for the table to ``source_run`` instead of building it in this run."""
        self._lenders[table] = source_run

    def table(self, table: SharedTable) -> DataFrame:
        """Return the table's DataFrame, building it at most once per run."""
        if table in self._lenders:
            return self._lenders[table].table(table)
        with self._locks.setdefault(table, threading.Lock()):
            if table not in self._tables:
                self._tables[table] = self._reuse_or_build(table)
            return self._tables[table]

    def report(self, name: str, **facts) -> dict:
        """Log run metrics and save them as ``reports/NAME.json``.

        Each value may be a Row, a small DataFrame, or a callable that computes it. Values that
        require Spark actions are evaluated concurrently.
        """
        values = run_concurrently(
            self.spark, *(partial(_to_serializable, value) for value in facts.values())
        )
        facts = dict(zip(facts, values))
        files.write_json(self.spark, self.path(f"reports/{name}.json"), facts)
        for key, value in facts.items():
            for entry in value if isinstance(value, list) else [value]:
                logger.info(
                    "%s %s: %s", name, key, json.dumps(entry, ensure_ascii=False)
                )
        return facts

    def _reuse_or_build(self, table: SharedTable) -> DataFrame:
        path = self.path(table)
        self.check(table)
        lineage = {
            "inputs": {
                name: self.inputs.fingerprint(name) for name in sorted(table.reads)
            },
            "settings": {
                name: getattr(self.settings, name) for name in sorted(table.settings)
            },
        }

        def build_manifest(df: DataFrame) -> dict:
            return {
                **lineage,
                "schema": df.schema.simpleString(),
                "parts": self._parts(path),
            }

        saved_manifest = (
            None
            if self._rebuild
            else files.read_json(self.spark, f"{path}/{_MANIFEST}")
        )
        if saved_manifest and saved_manifest["parts"] == self._parts(path):
            df = self.spark.read.parquet(path)
            if saved_manifest == build_manifest(df):
                logger.info("reusing %s", path)
                return df

        logger.info("writing %s", path)
        df = write_parquet(table.build(self), path)
        # Write the manifest last so that a partially written table is never treated as complete.
        files.publish_json(self.spark, f"{path}/{_MANIFEST}", build_manifest(df))
        return df

    def _parts(self, path: str) -> int:
        return files.count_glob_matches(self.spark, f"{path}/*.parquet")


def _to_serializable(fact):
    """Convert a report value to plain Python types for JSON serialisation."""
    if isinstance(fact, DataFrame):
        return [row.asDict() for row in fact.collect()]
    if isinstance(fact, Row):
        return fact.asDict()
    return _to_serializable(fact()) if callable(fact) else fact


def _merge_reads(
    read_specs: Iterable[Mapping[str, Iterable[str]]],
) -> dict[str, frozenset[str]]:
    merged: dict[str, frozenset[str]] = {}
    for read_spec in read_specs:
        for table, columns in read_spec.items():
            merged[table] = merged.get(table, frozenset()).union(columns)
    return merged
