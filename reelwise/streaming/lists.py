"""Streaming jobs that refresh users' recommendations as new views arrive.

Each user's recommendations are stored in a single row, so an upsert cannot leave stale ranks.
Histories and neighbours are sharded, and a micro-batch reads only the shards for its own users and
their items.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.columns import ITEM, RANK, SCORE, STRENGTH, USER
from reelwise.models import interactions, scoring, trending
from reelwise.plans import tables
from reelwise.session import full_width, materialize
from reelwise.settings import DEFAULTS, Settings
from reelwise.sources.inputs import Source
from reelwise.streaming.maintained import MaintainedTable, keep_latest_by
from reelwise.streaming.run import StreamRun, build_foreach_batch_writer

_USER_ITEM_SCHEMA = f"{USER} string, {ITEM} string"
_USER_RECOMMENDATIONS_SCHEMA = (
    f"{USER} string, picks array<struct<{RANK}: int, {ITEM}: string, {SCORE}: double>>"
)


def stream_trending_recs(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Recommend trending items to users as they appear, replacing items they have since viewed.

    The streaming source is ``test_views``. The candidate pool is static, built from the train split.
    """
    run = StreamRun(spark, source, output, settings, files_per_batch, poll_seconds)
    folder = run.path("stream_trending_recs_top{list_length}")
    stream = run.stream("test_views", USER, ITEM)
    pool = tables.trending_pool(run)
    seen_in_train = _get_seen_pool_items(run.read("train_views", USER, ITEM), pool)
    train_seen_table = MaintainedTable.frozen(
        f"{folder}/seen_before", seen_in_train, USER
    )
    stream_seen_table = MaintainedTable(
        spark, f"{folder}/seen", _USER_ITEM_SCHEMA, USER, interactions.seen_pairs
    )
    recs_table = MaintainedTable(
        spark,
        f"{folder}/lists",
        _USER_RECOMMENDATIONS_SCHEMA,
        USER,
        keep_latest_by(USER),
    )

    def process_batch(views: DataFrame, batch_id: int) -> None:
        stream_seen_table.apply(_get_seen_pool_items(views, pool), batch_id)
        users = materialize(interactions.get_distinct_users(views))
        seen_items = train_seen_table.read(users).union(stream_seen_table.read(users))
        updated_recs = trending.top_k_unseen(
            users, pool, seen_items, settings.list_length
        )
        recs_table.apply(_nest_recommendations(users, updated_recs), batch_id)

    run.follow(folder, lists=build_foreach_batch_writer(stream, process_batch))
    return _explode_recommendations(recs_table.read())


def stream_cf_recs(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Refresh a user's collaborative filtering recommendations when a qualified view arrives.

    The streaming source is ``test_views``. Neighbours and initial strengths come from the saved
    tables of the train split, and each micro-batch rescores only the users it contains.
    """
    run = StreamRun(spark, source, output, settings, files_per_batch, poll_seconds)
    folder = run.path("stream_cf_recs_top{list_length}_threshold{threshold:g}")
    stream = run.stream("test_views", *tables.FEEDBACK_COLUMNS)
    neighbors, train_strengths = run.together(
        lambda: MaintainedTable.frozen(
            f"{folder}/neighbors", tables.cf_neighbors(run), ITEM
        ),
        lambda: MaintainedTable.frozen(
            f"{folder}/starting", tables.strengths(run), USER
        ),
    )
    schema = f"{_USER_ITEM_SCHEMA}, {STRENGTH} bigint"
    stream_strengths = MaintainedTable(
        spark, f"{folder}/strengths", schema, USER, interactions.add_strengths
    )
    recs_table = MaintainedTable(
        spark,
        f"{folder}/lists",
        _USER_RECOMMENDATIONS_SCHEMA,
        USER,
        keep_latest_by(USER),
    )

    def process_batch(views: DataFrame, batch_id: int) -> None:
        batch_strengths = materialize(interactions.compute_strengths(views))
        stream_strengths.apply(batch_strengths, batch_id)
        users = materialize(interactions.get_distinct_users(batch_strengths))
        history = materialize(
            interactions.add_strengths(
                train_strengths.read(users), stream_strengths.read(users)
            )
        )
        history_neighbors = materialize(
            neighbors.read(materialize(history.select(ITEM).distinct()))
        )
        updated_recs = scoring.recommend(
            history, history_neighbors, settings.list_length
        )
        recs_table.apply(_nest_recommendations(users, updated_recs), batch_id)

    qualified_views = interactions.filter_qualified_views(stream, settings.threshold)
    run.follow(folder, lists=build_foreach_batch_writer(qualified_views, process_batch))
    return _explode_recommendations(recs_table.read())


def _get_seen_pool_items(views: DataFrame, pool: DataFrame) -> DataFrame:
    pairs = interactions.seen_pairs(views).join(pool.select(ITEM), ITEM, "left_semi")
    return pairs.select(USER, ITEM)


def _nest_recommendations(users: DataFrame, lists: DataFrame) -> DataFrame:
    """Collect recommendations into one row per user; ``picks`` is null for users with none."""
    recs_array = F.expr(
        f"sort_array(collect_list(struct({RANK}, {ITEM}, {SCORE}))) AS picks"
    )
    nested_recs = (
        lists.repartition(full_width(users.sparkSession), USER)
        .groupBy(USER)
        .agg(recs_array)
    )
    return users.join(nested_recs.hint("merge"), USER, "left")


def _explode_recommendations(nested_recs: DataFrame) -> DataFrame:
    return nested_recs.select(USER, F.inline("picks"))
