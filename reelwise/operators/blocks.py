"""Apply Arrow kernels to blocks: size-bounded groups of rows that Spark shuffles into one task.

Pass kernels empty arrays instead of null arrays: Spark converts long runs of nulls very slowly.
"""

from collections.abc import Callable, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

BUCKET = "bucket"
# A block that expands to this many values peaks at about 100 MB of memory.
VALUES_PER_BLOCK = 1_000_000
# A task sorts its blocks before passing them to the kernel; this many fit in memory without spilling.
BLOCKS_PER_TASK = 16


def compute_bucket_count(spark: SparkSession, values: int) -> int:
    """Return a bucket count that bounds the values per bucket and uses all cores."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(ceil(values / VALUES_PER_BLOCK / num_cores), 1)


def with_bucket(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Add a ``bucket`` column by hashing ``key``."""
    return df.withColumn(BUCKET, F.expr(f"int(pmod(xxhash64({key}), {num_buckets}))"))


def map_blocks(
    df: DataFrame,
    num_buckets: int,
    kernel: Callable[[pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Run ``kernel`` on the rows of each ``bucket``."""

    def apply_kernel(block: pa.Table) -> pa.Table:
        return kernel(block).cast(schema)

    return _group_by_block(df, num_buckets).applyInArrow(
        apply_kernel, from_arrow_schema(schema)
    )


def map_block_pairs(
    left: DataFrame,
    right: DataFrame,
    num_buckets: int,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: pa.Schema,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Run ``kernel`` on each ``left`` block and its cogrouped ``right`` block, which may be empty.

    Rows are grouped into blocks by ``bucket`` and any ``extra_keys``.
    """

    def apply_kernel(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        if not left_block.num_rows:
            return schema.empty_table()
        return kernel(left_block, right_block).cast(schema)

    cogrouped = _group_by_block(left, num_buckets, extra_keys).cogroup(
        _group_by_block(right, num_buckets, extra_keys)
    )
    return cogrouped.applyInArrow(apply_kernel, from_arrow_schema(schema))


def _group_by_block(
    df: DataFrame, num_buckets: int, extra_keys: Sequence[str] = ()
) -> GroupedData:
    """Group rows into blocks, minimising the partition count while still using all cores.

    With ``extra_keys``, each bucket gets its own partition. Copies of a row sent to the same
    partition are adjacent, so shuffle compression removes the redundancy.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (
        num_buckets
        if extra_keys
        else min(
            num_buckets, num_cores * ceil(num_buckets / BLOCKS_PER_TASK / num_cores)
        )
    )
    # toDF assigns new column ids, so both sides of a cogroup can derive from the same DataFrame.
    return (
        df.toDF(*df.columns)
        .repartitionById(num_partitions, BUCKET)
        .groupBy(BUCKET, *extra_keys)
    )
