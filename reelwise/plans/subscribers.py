"""Subscriber jobs: active subscriptions, recommendations and churn analysis."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.columns import DAY, PUBLISHER, RATIO, USER
from reelwise.models import churn, personas, publishers, subscriptions
from reelwise.models.calendar import newest_day, latest_day_column, require_day
from reelwise.operators.classifier import LogisticModel, area_under_roc
from reelwise.plans import tables
from reelwise.plans.collaborative import never_viewed
from reelwise.plans.run import Run
from reelwise.session import full_width, materialize
from reelwise.settings import DEFAULTS, Settings
from reelwise.sources.inputs import Source
from reelwise.sources.sinks import write_csv


def current_subscriptions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Derive each publisher's active subscribers from subscription and cancellation events."""
    return _load_active_subscriptions(Run(spark, source, output, settings))


def publisher_picks_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    publisher: str | None = None,
) -> DataFrame:
    """Export two unseen-item recommendations per active subscriber for each publisher.

    The output is written as CSV partitioned by publisher. If ``publisher`` is set, only that
    publisher is exported, to a separate path, leaving other exports unchanged.
    """
    run = Run(spark, source, output, settings)
    active_subs = _load_active_subscriptions(run)
    output_name = "csv/publisher_picks"
    if publisher is not None:
        active_subs = active_subs.filter(F.col(PUBLISHER) == publisher)
        output_name += f"_for_{quote(publisher, safe='')}"
    recs = materialize(
        publishers.get_subscriber_recommendations(active_subs, never_viewed(run))
    )
    # Range partitioning limits each task to a few folders but lets large publishers span tasks.
    partitioned = recs.repartitionByRange(full_width(spark), PUBLISHER, USER)
    write_csv(
        partitioned.sortWithinPartitions(PUBLISHER, USER),
        run.path(output_name),
        folder_per=[PUBLISHER],
    )
    return recs


def publisher_cohorts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count how many of each publisher's active subscribers collaborative filtering can serve."""
    run = Run(spark, source, output, settings)
    publishers_df = run.read("publishers")
    active_subs = _load_active_subscriptions(run)
    recs = never_viewed(run)
    return publishers.count_subscriber_cohorts(
        publishers_df, active_subs, tables.strengths(run), recs
    )


def cancellation_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build per-user cancellation features: frequency, distinct publisher count and recency."""
    run = Run(spark, source, output, settings)
    views, app_opens, subscriptions_df, cancellations_df = run.together(
        lambda: run.all_views(USER, DAY),
        lambda: run.read("app_opens", USER),
        lambda: run.read("subscriptions"),
        lambda: run.read("cancellations"),
    )
    latest_day = newest_day(views, subscriptions_df, cancellations_df)
    as_of_day = require_day(
        latest_day, "the views, the subscriptions or the cancellations"
    )
    activity_users = views.select(USER).union(app_opens)
    return subscriptions.cancellation_features(
        subscriptions_df, cancellations_df, activity_users, as_of_day
    )


def idle_subscribers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List churn candidates: established subscribers with no recent views for that publisher."""
    run = Run(spark, source, output, settings)
    return _load_idle_subscriptions(run, _load_active_subscriptions(run))


def persona_churn_rates(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare personas by cancellation rate and idle subscribers, to find those prone to churn."""
    run = Run(spark, source, output, settings)
    active_subs = _load_active_subscriptions(run)
    members = tables.members(run)
    return personas.compute_churn_rates(
        members,
        run.read("cancellations"),
        active_subs,
        _load_idle_subscriptions(run, active_subs),
    )


def churn_risk_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict which subscribers, as of the last training day, cancel within the churn horizon.

    A 20% holdout of users, selected by id, is excluded from training. The model is saved as
    ``churn_model``, and its holdout ROC AUC is written to the report.
    """
    run = Run(spark, source, output, settings)
    views = run.read("train_views", USER, RATIO, DAY)
    logs = run.read("subscriptions"), run.read("cancellations")
    cutoff = newest_day(views)
    examples = materialize(
        churn.build_labelled_examples(views, *logs, cutoff, settings)
    )

    model = LogisticModel.fit(
        examples.filter("NOT is_holdout"), churn.FEATURE_COLUMNS, "churned"
    )
    run.save("churn_model", model.as_frame(spark))
    risk = model.probability().alias("risk")
    predictions = run.save(
        "churn_risk", examples.select(USER, "churned", "is_holdout", risk)
    )
    holdout = predictions.filter("is_holdout")
    run.report(
        "churn_risk_model",
        cutoff_day=cutoff,
        holdout=holdout.selectExpr(
            "count(*) AS users",
            "avg(int(churned)) AS churn_rate",
            "avg(risk) AS mean_risk",
        ).first,
        holdout_area_under_roc=lambda: area_under_roc(holdout, "risk", "churned"),
    )
    return predictions


def _load_active_subscriptions(run: Run) -> DataFrame:
    return subscriptions.get_active_subscriptions(
        run.read("subscriptions"), run.read("cancellations")
    )


def _load_idle_subscriptions(run: Run, active_subs: DataFrame) -> DataFrame:
    views = run.all_views(USER, PUBLISHER, DAY)
    app_opens = run.read("app_opens", USER, PUBLISHER)
    as_of_day = latest_day_column(views, run.read("subscriptions")).cast("bigint")
    return subscriptions.get_idle_subscriptions(
        active_subs, views, app_opens, as_of_day - run.settings.churn_days
    )
