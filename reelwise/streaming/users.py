"""Streaming jobs for user engagement features and current subscriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.columns import PUBLISHER, USER
from reelwise.models import subscriptions, user_features
from reelwise.models.calendar import require_day
from reelwise.models.user_features import (
    DISTINCT_COUNTS,
    TOTAL_AGGREGATES,
    VIEW_COLUMNS,
)
from reelwise.settings import DEFAULTS, Settings
from reelwise.sources.inputs import Source
from reelwise.streaming.maintained import MaintainedTable, keep_latest_by
from reelwise.streaming.run import StreamRun, build_foreach_batch_writer
from reelwise.streaming.running_totals import RunningTotals

_FEATURES_FOLDER = "stream_persona_features"
_TOTALS_FOLDER = f"{_FEATURES_FOLDER}/user_totals"
_USER_TOTALS = RunningTotals(
    key=USER,
    key_type="string",
    totals=TOTAL_AGGREGATES,
    total_type="double",
    counts=[name for names in DISTINCT_COUNTS.values() for name in names],
)


def stream_persona_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Maintain each user's 13 engagement features from views, subscriptions and app opens.

    The table stores each user's last activity days, and recency is computed at read time. This
    avoids rewriting rows when the day advances.
    """
    run = StreamRun(spark, source, output, settings, files_per_batch, poll_seconds)

    def stream_records(table: str, log_name: str, *columns: str) -> DataFrame:
        amounts = user_features.build_row_increments(log_name)
        distinct_columns = {
            name: F.col(column) for name, column in DISTINCT_COUNTS[log_name].items()
        }
        return _USER_TOTALS.records(
            run.stream(table, *columns), amounts, distinct_columns
        )

    streams = run.together(
        lambda: stream_records("train_views", "views", *VIEW_COLUMNS),
        lambda: stream_records("test_views", "views", *VIEW_COLUMNS),
        lambda: stream_records("subscriptions", "subscriptions"),
        lambda: stream_records("app_opens", "app_opens"),
    )
    writer = _USER_TOTALS.query(streams, run.path(_TOTALS_FOLDER))
    run.follow(run.path(_FEATURES_FOLDER), user_totals=writer)
    return read_user_features(spark, run.output)


def read_user_features(spark: SparkSession, output: str) -> DataFrame:
    """Read the features as of the last committed batch of ``stream_persona_features``."""
    totals_df = _USER_TOTALS.table(spark, f"{output}/{_TOTALS_FOLDER}").read()
    latest_day = totals_df.selectExpr(
        "bigint(max(greatest(last_view_day, last_sub_day)))"
    ).first()[0]
    as_of_day = require_day(latest_day, "the views or the subscriptions")
    return user_features.features_from_totals(totals_df, as_of_day)


def stream_current_subscriptions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Maintain the table of active subscriptions, handling out-of-order events.

    A cancelled user-publisher pair is retained as a tombstone with its cancellation day, so that
    an older, late-arriving subscription event cannot reactivate it.
    """
    run = StreamRun(spark, source, output, settings, files_per_batch, poll_seconds)
    folder = run.path("stream_current_subscriptions")
    pairs_df = subscriptions.get_latest_events(
        run.stream("subscriptions"), run.stream("cancellations")
    )
    upsert = keep_latest_by(USER, PUBLISHER)
    table = MaintainedTable(
        spark, f"{folder}/pairs", pairs_df.schema.toDDL(), USER, upsert
    )
    run.follow(folder, pairs=build_foreach_batch_writer(pairs_df, table.apply))
    return table.read().filter(subscriptions.is_active()).drop("cancelled_day")
