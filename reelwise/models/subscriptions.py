"""Active subscriptions, idle subscriptions and cancellation features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.columns import DAY, PUBLISHER, USER
from reelwise.functions.numbers import zero_if_null
from reelwise.operators.stacking import union_by_name

_SUBSCRIPTION_KEYS = [USER, PUBLISHER]


def get_latest_events(subscriptions: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Return the latest ``subscribed_day`` and ``cancelled_day`` per user and publisher.

    Uses only max aggregates, so it handles out-of-order and duplicate events and works on streams.
    """
    events = union_by_name(
        [
            subscriptions.selectExpr(
                *_SUBSCRIPTION_KEYS, f"{DAY} AS subscribed_day"
            ).dropna(),
            cancellations.selectExpr(
                *_SUBSCRIPTION_KEYS, f"{DAY} AS cancelled_day"
            ).dropna(),
        ]
    )
    return events.groupBy(*_SUBSCRIPTION_KEYS).agg(
        F.expr("max(subscribed_day) AS subscribed_day"),
        F.expr("max(cancelled_day) AS cancelled_day"),
    )


def is_active() -> Column:
    """Return a predicate matching active subscriptions in the ``get_latest_events`` output.

    A cancellation takes precedence over a subscription on the same day.
    """
    return F.expr(
        "coalesce(subscribed_day > cancelled_day, subscribed_day IS NOT NULL)"
    )


def get_active_subscriptions(
    subscriptions: DataFrame, cancellations: DataFrame
) -> DataFrame:
    """Return the active user-publisher pairs with their latest subscription day."""
    return (
        get_latest_events(subscriptions, cancellations)
        .filter(is_active())
        .drop("cancelled_day")
    )


def get_idle_subscriptions(
    active_subs: DataFrame, views: DataFrame, app_opens: DataFrame, idle_since: Column
) -> DataFrame:
    """Return active subscriptions with no subscribe event or view after the day ``idle_since``."""
    activity = union_by_name(
        [
            views.select(*_SUBSCRIPTION_KEYS, DAY),
            app_opens.selectExpr(*_SUBSCRIPTION_KEYS, "true AS opened"),
        ]
    )
    activity_stats = (
        activity.dropna(subset=_SUBSCRIPTION_KEYS)
        .groupBy(*_SUBSCRIPTION_KEYS)
        .agg(
            F.expr(f"max({DAY}) AS last_view_day"),
            F.expr("count(opened) AS app_open_count"),
        )
    )
    return (
        active_subs.join(activity_stats, _SUBSCRIPTION_KEYS, "left")
        .filter(F.greatest("subscribed_day", "last_view_day") <= idle_since)
        .select(
            *_SUBSCRIPTION_KEYS,
            "subscribed_day",
            "last_view_day",
            zero_if_null("app_open_count"),
        )
    )


def cancellation_features(
    subscriptions: DataFrame,
    cancellations: DataFrame,
    other_users: DataFrame,
    today: int,
) -> DataFrame:
    """Build per-user cancellation features: frequency, distinct publishers and recency.

    ``days_since_last_cancel`` is ``today + 1`` for users who never cancelled.
    """
    events = union_by_name(
        [
            cancellations.selectExpr(*_SUBSCRIPTION_KEYS, DAY, "true AS cancelled"),
            subscriptions.selectExpr(USER, "true AS subscribed"),
            other_users.select(USER),
        ]
    )
    per_publisher = (
        events.dropna(subset=[USER])
        .groupBy(*_SUBSCRIPTION_KEYS)
        .agg(
            F.expr("count(subscribed) AS subs"),
            F.expr("count(cancelled) AS cancels"),
            F.expr(f"max({DAY}) AS last_day"),
        )
    )
    return per_publisher.groupBy(USER).agg(
        F.expr("double(sum(subs)) AS subs_total"),
        F.expr("double(sum(cancels)) AS cancels_total"),
        F.expr(f"double(count({PUBLISHER})) AS unique_publishers_cancelled"),
        F.expr("try_divide(sum(cancels), sum(subs)) AS cancel_rate"),
        F.expr(f"{today}D - coalesce(max(last_day), -1) AS days_since_last_cancel"),
    )
