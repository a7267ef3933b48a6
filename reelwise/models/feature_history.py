"""Point-in-time snapshots of user engagement features.

Each row is assigned to the first snapshot on or after its day, and each distinct value to the
snapshot in which it first appears. Features are then derived from running totals over each user's
snapshots, which avoids duplicating a log row for every snapshot that includes it.
"""

from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.columns import DAY, USER
from reelwise.models.user_features import (
    DISTINCT_COUNTS,
    TOTAL_AGGREGATES,
    features_from_totals,
    build_row_increments,
)
from reelwise.operators.stacking import union_by_name, union_with_label
from reelwise.sources.sinks import literal_frame

AS_OF_DAY = "as_of_day"


def build_feature_snapshots(
    views: DataFrame,
    subscriptions: DataFrame,
    app_opens: DataFrame,
    period_days: int,
    first_period: int | None = None,
    last_period: int | None = None,
) -> DataFrame:
    """Build one feature snapshot per period, covering every user active up to that point.

    Each snapshot is taken on the period's last day with views or subscriptions. All three logs
    need a day column; rows with a null day are ignored.
    """
    if period_days < 1:
        raise ValueError(f"period_days must be positive, not {period_days}")
    logs = {"views": views, "subscriptions": subscriptions, "app_opens": app_opens}
    log_days = union_with_label(
        {log: df.select(DAY).dropna() for log, df in logs.items()}, "log"
    )
    distinct_log_days = log_days.distinct().collect()
    candidate_days = sorted(day for log, day in distinct_log_days if log != "app_opens")
    snapshot_days = [
        day
        for period, day in {day // period_days: day for day in candidate_days}.items()
        if (first_period is None or period >= first_period)
        and (last_period is None or period <= last_period)
    ]
    lookup_rows = {
        (day, bisect_left(snapshot_days, day))
        for _, day in distinct_log_days
        if snapshot_days and day <= snapshot_days[-1]
    }
    snapshot_lookup = literal_frame(
        views.sparkSession, lookup_rows, f"{DAY} int, snapshot int"
    )

    deltas = union_by_name(
        delta
        for log, df in logs.items()
        for delta in _compute_snapshot_deltas(
            log, df.dropna(subset=[USER]).join(F.broadcast(snapshot_lookup), DAY)
        )
    )
    agg_funcs = {name: TOTAL_AGGREGATES.get(name, "sum") for name in deltas.columns[2:]}
    agg_exprs = {
        name: F.call_function(func, F.col(name)) for name, func in agg_funcs.items()
    }
    user_window = Window.partitionBy(USER).orderBy("snapshot")
    running_totals = (
        deltas.groupBy(USER, "snapshot")
        .agg(*(total.alias(name) for name, total in agg_exprs.items()))
        .withColumns(
            {name: total.over(user_window) for name, total in agg_exprs.items()}
        )
        .withColumn(
            "lasts",
            F.lead("snapshot", 1, len(snapshot_days)).over(user_window)
            - F.col("snapshot"),
        )
    )
    as_of_days = F.slice(
        F.lit(snapshot_days).cast("array<int>"), F.col("snapshot") + 1, F.col("lasts")
    )
    return features_from_totals(
        running_totals.withColumn(AS_OF_DAY, F.explode(as_of_days)), AS_OF_DAY
    )


def _compute_snapshot_deltas(log: str, df: DataFrame) -> Iterator[DataFrame]:
    """Yield the per-snapshot increments to each user's totals and distinct counts."""
    yield df.select(
        USER,
        "snapshot",
        *(v.alias(name) for name, v in build_row_increments(log).items()),
    )
    for name, column in DISTINCT_COUNTS[log].items():
        grouped = df.dropna(subset=[column]).groupBy(USER, column)
        yield grouped.agg(
            F.min("snapshot").alias("snapshot"), F.lit(1).alias(name)
        ).drop(column)
