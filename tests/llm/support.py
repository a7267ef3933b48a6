"""Test helpers for generating synthetic text and loading it into Spark."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.sources.sinks import literal_frame
from tests.support import data_folder

SYLLABLES = "ba ko mi ru ten sol dra vin".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "one",
    "É é two",
    "\U0001f600 \x00   x",
    "?!",
]


def generate_text(
    rng: random.Random, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate a single line of random synthetic words."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], *extra_rows: tuple
) -> DataFrame:
    """Build a DataFrame of texts with IDs starting at 0, plus any extra ``doc_id, text`` rows."""
    return literal_frame(
        spark, [*enumerate(texts), *extra_rows], "doc_id long, text string"
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own, and one whose name needs quoting."""
    return df.withColumns({name: F.lit("theirs") for name in (*names, "odd.name")})


def read_fixture_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    """Read the rows of a fixture table without Spark."""
    return pq.read_table(f"{data_folder(scale)}/{table}.parquet").to_pylist()


def read_fixture_texts() -> list[str]:
    """Read the texts of the smallest fixture corpus."""
    return [row["text"] for row in read_fixture_rows("documents")]


def folder_of(folder: Path, **tables: DataFrame) -> str:
    """Write the DataFrames to ``folder`` as Parquet input tables and return its path."""
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
