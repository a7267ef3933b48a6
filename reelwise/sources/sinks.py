"""Parquet and CSV sinks, and a helper for building small DataFrames from local rows."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwise.session import new_scratch_folder, releasing_shuffles
from reelwise.sources import files

# Use RFC 4180 quoting, preserve whitespace and distinguish empty strings from nulls, so that IDs
# round-trip unchanged.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_parquet(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads from it.

    Unless the session sets a codec, use Zstandard, which unlike Snappy also compresses opaque IDs.
    """
    codec = (
        frame.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
        or "zstd"
    )
    with releasing_shuffles(frame.sparkSession):
        frame.write.mode("overwrite").parquet(path, compression=codec)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def saved(frame: DataFrame) -> DataFrame:
    """Write ``frame`` under ``spark.checkpoint.dir`` and return it as read back.

    The table outlives any executor, and the planner knows its size. Joins against a saved table
    also have a plain shuffle on both sides, which adaptive execution needs to split a hot key.
    """
    return write_parquet(frame, new_scratch_folder(frame.sparkSession))


def overwrite_partitions(
    frame: DataFrame,
    path: str,
    partition_column: str,
    lower_bound: int | None,
    upper_bound: int | None,
) -> None:
    """Overwrite an inclusive range of a Parquet table's integer partitions; None means unbounded.

    Existing partitions in the range that have no rows in ``frame`` are emptied.
    """
    spark = frame.sparkSession
    prefix = f"{partition_column}="
    partition_names = [
        name for name in files.list_folder(spark, path) if name.startswith(prefix)
    ]
    stale_partitions = {int(name.removeprefix(prefix)) for name in partition_names}
    if stale_partitions:
        stale_partitions -= {
            value for (value,) in frame.select(partition_column).distinct().collect()
        }

    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_column).parquet(path)
    for value in stale_partitions:
        if (lower_bound is None or value >= lower_bound) and (
            upper_bound is None or value <= upper_bound
        ):
            write_parquet(
                frame.drop(partition_column).limit(0), f"{path}/{prefix}{value}"
            )


def write_csv(frame: DataFrame, path: str, folder_per: Sequence[str] = ()) -> None:
    """Overwrite the CSV table at ``path``, optionally partitioned by the ``folder_per`` columns."""
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.options(**CSV_OPTIONS).partitionBy(*folder_per).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read ``write_csv`` output. The explicit schema keeps IDs such as ``004164`` as strings."""
    return spark.read.schema(schema).options(multiLine=True, **CSV_OPTIONS).csv(path)


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it starts no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
