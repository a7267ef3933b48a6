"""Build training examples for predicting churn among active subscribers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.columns import DAY, USER
from reelwise.functions.engagement import time_decay_weight, is_qualified_view
from reelwise.models import subscriptions as subscription_logs
from reelwise.operators.sampling import hash_uniform
from reelwise.operators.stacking import union_by_name
from reelwise.settings import Settings

HOLDOUT_FRACTION = 0.2
# Half-lives, in days, for time-decayed subscription and view counts. Using several lets the model
# distinguish new subscriptions from established ones and declining from steady engagement.
_HALF_LIVES = (10, 40, 160)

_COUNT_FEATURES = (
    "live_subscriptions",
    "subscriptions",
    "cancellations",
    "views",
    "qualified_views",
    *(f"subscriptions_within_{days}" for days in _HALF_LIVES),
    *(f"views_within_{days}" for days in _HALF_LIVES),
)
FEATURE_COLUMNS = (
    *_COUNT_FEATURES,
    "days_since_subscribing",
    "cancelled_share",
    "view_recency",
)


def build_labelled_examples(
    views: DataFrame,
    subscriptions: DataFrame,
    cancellations: DataFrame,
    cutoff: int | None,
    settings: Settings,
) -> DataFrame:
    """Return ``FEATURE_COLUMNS``, ``churned`` and ``is_holdout`` per user subscribed at ``cutoff``.

    Features use only rows dated up to the cutoff day, and the label only cancellations after it.
    """
    cutoff_day = F.lit(cutoff).cast("bigint")
    day = F.col(DAY)
    past_views, past_subscriptions, past_cancellations = (
        log.filter(day <= cutoff_day) for log in (views, subscriptions, cancellations)
    )
    active = subscription_logs.get_active_subscriptions(
        past_subscriptions, past_cancellations
    )

    def build_decay_columns(prefix: str, day_column: str):
        return [
            time_decay_weight(cutoff_day, days, day_column).alias(
                f"{prefix}_within_{days}"
            )
            for days in _HALF_LIVES
        ]

    events = union_by_name(
        [
            active.select(
                USER,
                F.expr("1 AS live_subscriptions"),
                *build_decay_columns("subscriptions", "subscribed_day"),
            ),
            past_subscriptions.selectExpr(
                USER, "1 AS subscriptions", f"{DAY} AS subscribed_day"
            ),
            past_cancellations.selectExpr(USER, "1 AS cancellations"),
            past_views.select(
                USER,
                F.expr("1 AS views"),
                is_qualified_view(settings.threshold)
                .cast("int")
                .alias("qualified_views"),
                *build_decay_columns("views", DAY),
            ),
            cancellations.filter(
                day.between(cutoff_day + 1, cutoff_day + settings.churn_days)
            ).selectExpr(USER, "true AS churned"),
        ]
    )
    user_features = events.groupBy(USER).agg(
        F.expr("count(churned) > 0 AS churned"),
        *(
            F.expr(f"log1p(coalesce(sum({name}), 0)) AS {name}")
            for name in _COUNT_FEATURES
        ),
        F.log1p(cutoff_day - F.max("subscribed_day")).alias("days_since_subscribing"),
        F.expr(
            "least(count(cancellations) / (count(subscriptions) + 1), 1) AS cancelled_share"
        ),
        F.expr(f"coalesce(max(views_within_{_HALF_LIVES[1]}), 0) AS view_recency"),
    )
    is_holdout = hash_uniform(USER, settings.seed) < HOLDOUT_FRACTION
    return user_features.filter("live_subscriptions > 0").withColumn(
        "is_holdout", is_holdout
    )
