"""Spark session setup, checkpointing and concurrent job submission."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
_ROWS_PER_TASK = 100_000

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _ActiveSaveCounter(Counter):
    """Per-session count of threads saving a result. Pickled as an empty counter for executors."""

    def __init__(self) -> None:
        super().__init__()
        self.lock = threading.Lock()

    def __reduce__(self) -> tuple:
        return type(self), ()


_active_saves = _ActiveSaveCounter()


def build_session(
    name: str = "reelwise", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from the deployment."""
    options = {**SESSION_DEFAULTS, **(config or {})}
    return SparkSession.builder.appName(name).config(map=options).getOrCreate()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder shared by all executors"
                )
            folder = tempfile.mkdtemp(prefix="reelwise-")
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/run-{uuid.uuid4().hex}"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query built and run in this context as soon as it ends.

    The files are not needed once a result is saved, but would otherwise remain until the driver
    runs garbage collection. An explicit session value for ``SHUFFLE_CLEANUP_KEY`` is left unchanged.
    """
    with _active_saves.lock:
        manages_cleanup = (
            spark in _active_saves or spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
        )
        if manages_cleanup:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
            _active_saves[spark] += 1
    try:
        yield
    finally:
        if manages_cleanup:
            with _active_saves.lock:
                _active_saves[spark] -= 1
                if not _active_saves[spark]:
                    del _active_saves[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_KEY)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    get_checkpoint_folder(frame.sparkSession)
    with releasing_shuffles(frame.sparkSession):
        return frame.select("*").checkpoint()


def full_width(spark: SparkSession) -> int:
    """Return the partition count for a stage that is compute-heavy relative to its input size.

    Adaptive query execution sizes stages by input bytes, so it would coalesce a fan-out or a
    matrix product into a few tasks. Such stages use an explicit partition count instead.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def compute_partition_count(row_count: int) -> int:
    """Return the partition count for narrow rows in iterative jobs, where task overhead adds up."""
    return row_count // _ROWS_PER_TASK + 1


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
