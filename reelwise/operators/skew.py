"""Skew handling for joins whose hot keys adaptive query execution (AQE) cannot balance.

Plain joins are left to Spark: it broadcasts a side that table or shuffle statistics show to be
small, and splits skewed partitions. It does neither for a cogroup, and it decides by input bytes,
which are a poor cost estimate for a join that fans out.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.session import full_width

SHARD = "_shard"

ROWS_PER_SHARD = 10_000
# Only this many keys are sharded. Any key beyond the limit has less than 1/100,000 of the rows.
_MAX_HOT_KEYS = 100_000


def shard_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    rows_per_shard: int,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SHARD`` salt column to both sides, to join or cogroup on along with ``join_keys``.

    A hot key's rows in ``skewed_df`` are distributed over as many shards as needed, by a hash of
    ``salt_by`` so that task retries are deterministic. Matching rows in ``other_df`` are replicated
    to each shard. ``skewed_df`` is read twice, so it should be cheap to recompute.
    """
    hot_keys = F.broadcast(
        skewed_df.groupBy(*join_keys)
        .agg(F.expr(f"ceil(count(*) / {rows_per_shard}) AS _shards"))
        .filter("_shards > 1")
        .orderBy(F.desc("_shards"), *join_keys)
        .limit(_MAX_HOT_KEYS)
    )
    hashed_shard = F.expr(f"pmod(xxhash64({salt_by}), coalesce(_shards, 1))")
    exploded_shards = F.expr("explode(sequence(0L, coalesce(_shards, 1) - 1))")
    return (
        skewed_df.join(hot_keys, list(join_keys), "left")
        .withColumn(SHARD, hashed_shard)
        .drop("_shards"),
        other_df.join(hot_keys, list(join_keys), "left")
        .withColumn(SHARD, exploded_shards)
        .drop("_shards"),
    )


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    on: str | list[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Shuffle join with the hot keys of ``skewed_df`` salted. Right and full joins are unsupported."""
    join_keys = [on] if isinstance(on, str) else on
    sharded_dfs = shard_hot_keys(
        skewed_df, other_df, join_keys, salt_by, ROWS_PER_SHARD
    )
    num_partitions = full_width(skewed_df.sparkSession)
    skewed_df, other_df = (
        df.repartition(num_partitions, *join_keys, SHARD) for df in sharded_dfs
    )
    return skewed_df.join(other_df.hint("merge"), [*join_keys, SHARD], how).drop(SHARD)


def enable_skew_split(lookup_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate so AQE can handle skew when it is joined back on its grouping key.

    AQE splits a skewed partition only if both join sides come directly from a shuffle.
    """
    return lookup_df.hint("rebalance")
