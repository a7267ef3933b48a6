"""Trending score jobs: global, per publisher, daily backfill and incremental merge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.columns import DAY, ITEM, PUBLISHER, RATIO, SCORE
from reelwise.models import interactions, trending
from reelwise.models.calendar import newest_day
from reelwise.models.trending_history import compute_daily_top_k
from reelwise.operators.ranking import score_desc_order, top_k
from reelwise.plans import tables
from reelwise.plans.run import Run
from reelwise.session import materialize
from reelwise.settings import DEFAULTS, Settings
from reelwise.sources.deliveries import LEDGER, get_pending_batch
from reelwise.sources.inputs import Source
from reelwise.sources.sinks import overwrite_partitions


def trending_scores(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save each item's trending score: its time-decayed count of qualified train views."""
    return tables.trending_scores(Run(spark, source, output, settings))


def trending_pool(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank the top trending items to build the candidate pool shared by all users."""
    return tables.trending_pool(Run(spark, source, output, settings))


def trending_by_publisher(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank the top trending items per publisher, with scores decayed to the global latest day."""
    run = Run(spark, source, output, settings)
    views = tables.load_qualified_train_views(run, PUBLISHER, DAY)
    scores = trending.scores(views, settings.half_life_days, [PUBLISHER])
    ranked = top_k(
        scores,
        [PUBLISHER],
        score_desc_order(SCORE, ITEM),
        settings.list_length,
        "trend_rank",
    )
    return ranked.select(PUBLISHER, "trend_rank", ITEM, SCORE, trending.VIEW_COUNT)


def trending_daily_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    first_day: int | None = None,
    last_day: int | None = None,
) -> DataFrame:
    """Backfill the trending rankings as of the end of each past day.

    The output is partitioned by day. If ``first_day`` or ``last_day`` is set, only the partitions
    in that range are rebuilt and overwritten.
    """
    run = Run(spark, source, output, settings)
    views = interactions.filter_qualified_views(
        run.all_views(ITEM, RATIO, DAY), settings.threshold
    )
    if last_day is not None:
        views = views.filter(F.col(DAY) <= last_day)
    rankings = compute_daily_top_k(views, settings.half_life_days, settings.list_length)
    if first_day is not None:
        rankings = rankings.filter(F.col("as_of_day") >= first_day)
    rankings = materialize(
        rankings.repartition(spark.sparkContext.defaultParallelism, "as_of_day")
    )
    path = run.path("trending_daily_half_life{half_life_days:g}")
    overwrite_partitions(rankings, path, "as_of_day", first_day, last_day)
    return rankings


def trending_scores_merge(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    batch_id: str | None = None,
) -> DataFrame:
    """Incrementally merge a batch of views, given as ``test_views``, into the trending scores.

    The first run initializes the state from ``train_views``. Later runs never reread that table,
    since existing scores only need to be decayed. The merge is idempotent: a batch is identified
    by ``batch_id`` or else by its file contents, so replaying it from any path is a no-op.
    """
    run = Run(spark, source, output, settings)
    incoming_views = run.inputs.read_by_file("test_views", ITEM, RATIO, DAY)
    store = run.versions(
        "trending_state_half_life{half_life_days:g}_threshold{threshold:g}"
    )
    current_version = store.latest()
    if current_version is None:
        views = tables.load_qualified_train_views(run, DAY)
        latest_day = newest_day(views)
        scores = trending.scores(
            views, settings.half_life_days, today=F.lit(latest_day)
        )
        current_version = store.commit(0, {"scores": scores}, anchor_day=latest_day)
    pending_batch = get_pending_batch(incoming_views, current_version, batch_id)
    if pending_batch is None:
        return current_version.read("scores")

    qualified_views = interactions.filter_qualified_views(
        pending_batch.rows, settings.threshold
    )
    anchor_day = current_version.facts["anchor_day"]
    as_of_day = max({anchor_day, newest_day(qualified_views)} - {None}, default=None)
    updated_scores = trending.update_decayed_scores(
        current_version.read("scores"),
        anchor_day,
        qualified_views,
        as_of_day,
        settings.half_life_days,
    )
    state = {"scores": updated_scores, LEDGER: pending_batch.ledger}
    return store.commit(current_version.number + 1, state, anchor_day=as_of_day).read(
        "scores"
    )
