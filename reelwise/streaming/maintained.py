"""A Parquet table updated incrementally by a stream, applying each micro-batch exactly once."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.operators.ranking import top_k
from reelwise.session import full_width
from reelwise.sources import files
from reelwise.sources.sinks import literal_frame
from reelwise.sources.versions import VersionedFolder

BATCH = "_batch"
# Compact a shard into a snapshot after this many writes to keep reads cheap.
BATCHES_PER_SNAPSHOT = 16
_SHARD = "shard"

Transform = Callable[[DataFrame], DataFrame]


def keep_latest_by(*keys: str) -> Transform:
    """Return an upsert merge function that keeps the row from the latest batch for each key."""
    return lambda df: top_k(df, keys, [F.desc(BATCH)], 1)


class MaintainedTable:
    """A merge-on-read table, hash-sharded by ``key``. Each shard holds a snapshot plus deltas.

    ``merge`` combines the snapshot and deltas at read time. It may only combine rows with the same
    ``key``, and the changes within a single batch must already be merged. Each batch writes only
    its delta, versioned by batch ID, and only frequently updated shards are compacted. Writes are
    idempotent: a committed batch that Spark replays after a restart is not applied again. The table
    can be read at any time, including by other applications.

    The shard count is fixed to the number of shuffle partitions at the first write.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: str, merge: Transform
    ):
        self._spark = spark
        self._versions = VersionedFolder(spark, path)
        self._empty = literal_frame(spark, [], f"{schema}, {BATCH} bigint")
        self._columns = self._empty.columns[:-1]
        self._key = key
        self._merge = merge

    @classmethod
    def frozen(cls, path: str, df: DataFrame, key: str) -> "MaintainedTable":
        """Return a static lookup table, writing it only if it does not exist yet."""
        table = cls(
            df.sparkSession, path, df.schema.toDDL(), key, lambda stored_df: stored_df
        )
        if table._versions.latest() is None:
            table.apply(df, 0)
        return table

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write and commit a batch's changes, unless the batch is already committed."""
        last_batch_id, shards = self._state()
        if batch_id == last_batch_id:
            # Force evaluation: a stateful query only saves its state once the batch is computed.
            changes_df.write.format("noop").mode("append").save()
            return
        if batch_id != last_batch_id + 1:
            raise RuntimeError(
                f"{self._versions.path} does not belong to this stream's checkpoint"
            )

        def with_batch_id(df: DataFrame) -> DataFrame:
            return df.selectExpr(*self._columns, f"{batch_id}L AS {BATCH}")

        to_compact = [
            shard
            for shard, batch_ids in enumerate(shards)
            if len(batch_ids) >= BATCHES_PER_SNAPSHOT
        ]
        if to_compact:
            changes_df = self._merge(
                self._stored(shards, to_compact).unionByName(with_batch_id(changes_df))
            )
        folder = f"{self._versions.folder_of(batch_id)}/rows"
        (
            with_batch_id(changes_df)
            .withColumn(_SHARD, self._shard_of(len(shards)))
            .repartitionById(len(shards), _SHARD)
            .sortWithinPartitions(_SHARD, self._key)
            .write.option("partitionOverwriteMode", "static")
            .parquet(folder, mode="overwrite", partitionBy=_SHARD)
        )
        for shard in to_compact:
            shards[shard] = []
        for name in files.list_folder(self._spark, folder):
            if name.startswith(f"{_SHARD}="):
                shards[int(name.partition("=")[2])].append(batch_id)
        self._versions.commit(batch_id, {}, shards=shards)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the table as of the last committed batch.

        Given a materialized ``keys_df``, return only rows with those keys and scan only their shards.
        """
        _, shards = self._state()
        if keys_df is None:
            shard_ids = range(len(shards))
            df = self._stored(shards, shard_ids)
        else:
            shard_ids = keys_df.agg(F.collect_set(self._shard_of(len(shards)))).first()[
                0
            ]
            df = self._stored(shards, shard_ids).join(keys_df, self._key, "left_semi")
        if any(len(shards[shard]) > 1 for shard in shard_ids):
            df = self._merge(df)
        return df.select(*self._columns)

    def _state(self) -> tuple[int, list[list[int]]]:
        """Return the last committed batch ID and the IDs of the batches that make up each shard."""
        latest = self._versions.latest()
        if latest is None:
            return -1, [[] for _ in range(full_width(self._spark))]
        return latest.number, latest.facts["shards"]

    def _shard_of(self, count: int) -> Column:
        return F.expr(f"int(pmod(xxhash64({self._key}), {count}))")

    def _stored(self, shards: list[list[int]], shard_ids: Iterable[int]) -> DataFrame:
        paths = [
            f"{self._versions.folder_of(batch_id)}/rows/{_SHARD}={shard}"
            for shard in shard_ids
            for batch_id in shards[shard]
        ]
        return (
            self._spark.read.schema(self._empty.schema).parquet(*paths)
            if paths
            else self._empty
        )
