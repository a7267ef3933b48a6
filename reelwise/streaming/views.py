"""Streaming jobs for view enrichment, qualified views, interaction strength and trending scores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.columns import DAY, ITEM, RATIO, SCORE, STRENGTH, USER
from reelwise.functions.engagement import has_user_and_item_ids, is_qualified_view
from reelwise.models import enrichment
from reelwise.models.calendar import latest_day_column
from reelwise.models.trending import VIEW_COUNT
from reelwise.plans.run import resolve_output_path
from reelwise.plans.views import DURATION_COLUMNS
from reelwise.session import materialize
from reelwise.settings import DEFAULTS, Settings
from reelwise.sources.inputs import Source
from reelwise.sources.schemas import get_schema_ddl
from reelwise.streaming.maintained import MaintainedTable, keep_latest_by
from reelwise.streaming.run import (
    StreamRun,
    build_append_writer,
    build_foreach_batch_writer,
)
from reelwise.streaming.running_totals import RunningTotals

DAILY_COUNTS = RunningTotals(
    key=DAY,
    key_type="int",
    totals={"view_rows": "sum", "qualified_rows": "sum"},
    total_type="bigint",
    counts=("qualified_users", "qualified_items"),
)

_TRENDING_FOLDER = (
    "stream_trending_scores_half_life{half_life_days:g}_threshold{threshold:g}"
)
# Forward decay weights grow daily, so reset them after this many half-lives, well before overflow.
_EPOCH_HALF_LIVES = 64


def stream_enriched_views(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Enrich incoming player reports and upsert them into a table with one row per view.

    Each view keeps the valid report with the highest ID, regardless of arrival order. Invalid
    reports are appended to a quarantine table with the rejection reason.
    """
    run = StreamRun(spark, source, output, settings, files_per_batch, poll_seconds)
    folder = run.path("stream_enriched_views")
    feed_df = run.stream("view_feed")
    metadata_df = run.read("content_metadata", *DURATION_COLUMNS)
    durations_df = materialize(enrichment.item_durations(metadata_df))
    schema = f"report_id bigint, view_id bigint, {get_schema_ddl('train_views')}"
    views_table = MaintainedTable(
        spark, f"{folder}/views", schema, "view_id", enrichment.latest_reports
    )

    def upsert(reports_df: DataFrame, batch_id: int) -> None:
        views_table.apply(
            enrichment.enrich(enrichment.latest_reports(reports_df), durations_df),
            batch_id,
        )

    run.follow(
        folder,
        views=build_foreach_batch_writer(enrichment.good_reports(feed_df), upsert),
        quarantine=build_append_writer(
            enrichment.bad_reports(feed_df), f"{folder}/quarantine"
        ),
    )
    return views_table.read().drop("report_id")


def stream_qualified_views(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Append incoming qualified views to their table and maintain exact daily counts.

    Late rows count toward their event day. Rows with a null day are appended but not counted.
    """
    run = StreamRun(spark, source, output, settings, files_per_batch, poll_seconds)
    folder = run.path("stream_qualified_views_threshold{threshold:g}")
    views_df = run.stream("train_views")
    is_qualified = is_qualified_view(settings.threshold)
    records_df = DAILY_COUNTS.records(
        views_df.dropna(subset=[DAY]),
        amounts={
            "view_rows": F.lit(1),
            "qualified_rows": F.when(is_qualified, 1).otherwise(0),
        },
        counted={
            "qualified_users": F.when(is_qualified, F.col(USER)),
            "qualified_items": F.when(is_qualified, F.col(ITEM)),
        },
    )
    daily_totals_path = f"{folder}/daily_totals"
    run.follow(
        folder,
        daily_totals=DAILY_COUNTS.query([records_df], daily_totals_path),
        views=build_append_writer(views_df.filter(is_qualified), f"{folder}/views"),
    )
    return DAILY_COUNTS.table(spark, daily_totals_path).read()


def stream_interaction_strength(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Maintain the interaction strength and last qualified view day for each user-item pair."""
    run = StreamRun(spark, source, output, settings, files_per_batch, poll_seconds)
    folder = run.path("stream_interaction_strength_threshold{threshold:g}")
    pairs_df = (
        run.stream("train_views", USER, ITEM, RATIO, DAY)
        .filter(is_qualified_view(settings.threshold) & has_user_and_item_ids())
        .groupBy(USER, ITEM)
        .agg(F.count("*").alias(STRENGTH), F.max(DAY).alias("last_day"))
    )
    upsert = keep_latest_by(USER, ITEM)
    table = MaintainedTable(
        spark, f"{folder}/pairs", pairs_df.schema.toDDL(), USER, upsert
    )
    run.follow(folder, pairs=build_foreach_batch_writer(pairs_df, table.apply))
    return table.read()


def stream_trending_scores(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Maintain each item's trending score as views arrive and the latest day advances.

    Uses forward decay: instead of decaying all scores daily, later views get higher weights and the
    sums are normalized to the latest day at read time. Each batch thus updates only its own items.
    """
    run = StreamRun(spark, source, output, settings, files_per_batch, poll_seconds)
    sums_df = (
        run.stream("train_views", ITEM, RATIO, DAY)
        .filter(is_qualified_view(settings.threshold))
        .withColumn(
            "epoch", F.floor(F.col(DAY) / (settings.half_life_days * _EPOCH_HALF_LIVES))
        )
        .groupBy(ITEM, "epoch")
        .agg(
            F.sum(_forward_decay_weight(F.col(DAY), settings)).alias("weight"),
            F.count("*").alias(VIEW_COUNT),
            F.max(DAY).alias(DAY),
        )
    )
    folder = run.path(_TRENDING_FOLDER)
    run.follow(
        folder,
        sums=build_foreach_batch_writer(
            sums_df, _get_trending_sums_table(spark, folder).apply
        ),
    )
    return read_trending_scores(spark, run.output, settings)


def read_trending_scores(
    spark: SparkSession, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the scores as of the last committed batch of ``stream_trending_scores``."""
    sums_df = _get_trending_sums_table(
        spark, resolve_output_path(output, _TRENDING_FOLDER, settings)
    ).read()
    decayed_score = F.zeroifnull(
        F.col("weight") / _forward_decay_weight(latest_day_column(sums_df), settings)
    )
    return (
        sums_df.dropna(subset=[ITEM])
        .withColumn(SCORE, F.least(decayed_score, VIEW_COUNT))
        .groupBy(ITEM)
        .agg(F.sum(SCORE).alias(SCORE), F.sum(VIEW_COUNT).alias(VIEW_COUNT))
    )


def _get_trending_sums_table(spark: SparkSession, folder: str) -> MaintainedTable:
    schema = (
        f"{ITEM} string, epoch bigint, weight double, {VIEW_COUNT} bigint, {DAY} int"
    )
    return MaintainedTable(
        spark, f"{folder}/sums", schema, ITEM, keep_latest_by(ITEM, "epoch")
    )


def _forward_decay_weight(day: Column, settings: Settings) -> Column:
    """Return the weight of a view on ``day``, relative to 1 at the start of the row's epoch."""
    half_life = settings.half_life_days
    return F.pow(
        2.0, (day - F.col("epoch") * (half_life * _EPOCH_HALF_LIVES)) / half_life
    )
