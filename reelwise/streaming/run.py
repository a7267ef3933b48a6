"""Run context and stream writers for streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelwise.plans.run import Run
from reelwise.settings import Settings
from reelwise.sources.inputs import Source


class StreamRun(Run):
    """A job run that reads inputs as file streams and manages their streaming queries."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str | None,
        settings: Settings,
        files_per_batch: int | None,
        poll_seconds: float | None,
    ):
        super().__init__(spark, source, output, settings)
        self._files_per_batch = files_per_batch
        self._trigger = {"availableNow": True}
        if poll_seconds is not None:
            self._trigger = {"processingTime": f"{poll_seconds} seconds"}

    def stream(self, table: str, *columns: str) -> DataFrame:
        """Stream the given columns of an input table, defaulting to all declared columns."""
        return self.inputs.stream(
            table, *columns, files_per_batch=self._files_per_batch
        )

    def follow(self, folder: str, **writers: DataStreamWriter) -> None:
        """Run the queries concurrently until they terminate, checkpointing each under its name.

        If one fails, the others are stopped and its error is raised.
        """
        queries: list[StreamingQuery] = []
        try:
            for name, writer in writers.items():
                checkpointed_writer = writer.option(
                    "checkpointLocation", f"{folder}/checkpoints/{name}"
                )
                queries.append(checkpointed_writer.trigger(**self._trigger).start())
            active_queries = queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in queries:
                query.stop()


def build_foreach_batch_writer(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` with each batch's new or updated rows and ID."""
    return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)


def build_append_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that appends each row exactly once to a Parquet table."""
    return stream_df.writeStream.format("parquet").option("path", path)
