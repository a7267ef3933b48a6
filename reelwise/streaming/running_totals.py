"""Sums, maxima and exact distinct counts per key over streams.

Spark has no exact distinct count for streams, and its state store is slow with one row per
key-value pair. Each micro-batch is therefore aggregated as a static DataFrame. Its distinct values
are stored in a separate Parquet table, which is used to recompute the counts for the batch's keys.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reelwise.operators.stacking import union_by_name
from reelwise.session import materialize
from reelwise.streaming.maintained import MaintainedTable
from reelwise.streaming.run import build_foreach_batch_writer


@dataclass(frozen=True)
class RunningTotals:
    """Specification of the running aggregates to maintain per ``key``.

    ``totals`` maps each total column to its aggregate function name; all use ``total_type``.
    ``counts`` lists the distinct count columns.
    """

    key: str
    key_type: str
    totals: Mapping[str, str]
    total_type: str
    counts: Sequence[str]

    def table(self, spark: SparkSession, path: str) -> MaintainedTable:
        """Return the aggregate table. Each batch adds partial totals and updated distinct counts."""
        columns = [f"{self.key} {self.key_type}"]
        columns += [f"{name} {self.total_type}" for name in self.totals]
        columns += [f"{name} bigint" for name in self.counts]
        return MaintainedTable(spark, path, ", ".join(columns), self.key, self._combine)

    def records(
        self,
        df: DataFrame,
        amounts: Mapping[str, Column],
        counted: Mapping[str, Column],
    ) -> DataFrame:
        """Explode each row into one record of amounts and one record per counted value.

        Rows with a null key contribute to the null key's totals but not to distinct counts.
        """
        record_structs = [F.expr("struct(int(NULL) AS counter, string(NULL) AS value)")]
        for name, value in counted.items():
            counter = F.lit(self.counts.index(name)).alias("counter")
            record_structs.append(
                F.struct(counter, value.cast("string").alias("value"))
            )
        has_amounts = F.isnull("counter")
        amount_columns = (
            F.when(has_amounts, amount.cast(self.total_type)).alias(name)
            for name, amount in amounts.items()
        )
        return (
            df.select("*", F.inline(F.array(*record_structs)))
            .filter(
                has_amounts | F.expr(f"{self.key} IS NOT NULL AND value IS NOT NULL")
            )
            .select(self.key, "counter", "value", *amount_columns)
        )

    def query(self, record_streams: Sequence[DataFrame], path: str) -> DataStreamWriter:
        """Build a writer that updates the aggregate table at ``path`` from the record streams."""
        spark = record_streams[0].sparkSession
        dedup_columns = [self.key, "counter", "value"]
        totals_table = self.table(spark, path)
        values_table = MaintainedTable(
            spark,
            f"{path}_values",
            f"{self.key} {self.key_type}, counter int, value string",
            self.key,
            lambda df: df.select(*dedup_columns).distinct(),
        )
        count_exprs = [
            f"count_if(counter = {i}) AS {name}" for i, name in enumerate(self.counts)
        ]

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Write the distinct values first so that a replayed batch computes the same counts.
            values_table.apply(
                batch_df.filter("counter IS NOT NULL")
                .select(*dedup_columns)
                .distinct(),
                batch_id,
            )
            totals_df = (
                batch_df.filter("counter IS NULL")
                .groupBy(self.key)
                .agg(*self._totals())
            )
            totals_df = materialize(totals_df)
            grouped_values = values_table.read(totals_df.select(self.key)).groupBy(
                self.key
            )
            changes_df = union_by_name(
                [totals_df, grouped_values.agg(*map(F.expr, count_exprs))]
            )
            totals_table.apply(self._combine(changes_df), batch_id)

        return build_foreach_batch_writer(union_by_name(record_streams), process_batch)

    def _totals(self) -> list[Column]:
        return [
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in self.totals.items()
        ]

    def _combine(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per key. Distinct counts never decrease, so the max is the latest."""
        counts = (F.expr(f"coalesce(max({name}), 0) AS {name}") for name in self.counts)
        return df.groupBy(self.key).agg(*self._totals(), *counts)
