"""The 13 user engagement features and their standardisation for clustering.

All features derive from aggregates that can be merged across any split of the logs, so batch and
streaming jobs share them. A regular user's rows are shuffled once, and distinct values are collected
in sets. A heavy user's rows are first grouped by user and value to spread the skew over many tasks.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.columns import DAY, PLAYLIST, PUBLISHER, RATIO, SECONDS, USER
from reelwise.functions.numbers import double_literal, finite_or_null
from reelwise.operators.stacking import union_by_name
from reelwise.session import full_width
from reelwise.sources.sinks import saved

FEATURES = (
    "views_total",
    "seconds_viewed_total",
    "watch_ratio_mean",
    "active_days_views",
    "unique_publishers_viewed",
    "unique_playlists_viewed",
    "days_since_last_view",
    "subs_total",
    "unique_publishers_subbed",
    "days_since_last_sub",
    "app_opens_total",
    "unique_publishers_opened",
    "unique_playlists_opened",
)

# Optional additional feature for clustering.
CANCELS = "cancels_total"

VIEW_COLUMNS = (USER, PUBLISHER, PLAYLIST, SECONDS, RATIO, DAY)

# Users with more rows than this across all logs are treated as heavy users (skewed keys).
BUSY_ROWS = 50_000

# For each log, maps its distinct-count features to their source columns.
DISTINCT_COUNTS = {
    "views": {
        "active_days_views": DAY,
        "unique_publishers_viewed": PUBLISHER,
        "unique_playlists_viewed": PLAYLIST,
    },
    "subscriptions": {"unique_publishers_subbed": PUBLISHER},
    "app_opens": {
        "unique_publishers_opened": PUBLISHER,
        "unique_playlists_opened": PLAYLIST,
    },
}

# Maps each running total behind the features to the aggregate that merges its partial values.
TOTAL_AGGREGATES = {
    "views_total": "sum",
    "seconds_viewed_total": "sum",
    "ratio_total": "sum",
    "rated_views": "sum",
    "last_view_day": "max",
    "subs_total": "sum",
    "last_sub_day": "max",
    "app_opens_total": "sum",
}


def build_row_increments(log_name: str) -> dict[str, Column]:
    """Return expressions for one log row's contribution to the totals in ``TOTAL_AGGREGATES``."""
    if log_name == "app_opens":
        return {"app_opens_total": F.lit(1)}
    if log_name == "subscriptions":
        return {"subs_total": F.lit(1), "last_sub_day": F.col(DAY)}
    return {
        "views_total": F.lit(1),
        "seconds_viewed_total": finite_or_null(SECONDS),
        "ratio_total": finite_or_null(RATIO),
        "rated_views": F.isnotnull(finite_or_null(RATIO)).cast("int"),
        "last_view_day": F.col(DAY),
    }


def build_engagement_features(
    views: DataFrame,
    subscriptions: DataFrame,
    app_opens: DataFrame,
    today: int,
    additional_users: DataFrame | None = None,
) -> DataFrame:
    """Build one feature row per user in any log or ``additional_users``, with recency as of ``today``."""
    logs = {"views": views, "subscriptions": subscriptions, "app_opens": app_opens}
    logs = {log_name: df.dropna(subset=[USER]) for log_name, df in logs.items()}
    row_counts = (
        union_by_name(df.select(USER) for df in logs.values()).groupBy(USER).count()
    )
    heavy_users = F.broadcast(
        saved(row_counts.filter(f"count > {BUSY_ROWS}").select(USER))
    )
    has_heavy_users = not heavy_users.isEmpty()

    partial_totals = [] if additional_users is None else [additional_users]
    for log_name, df in logs.items():
        if has_heavy_users:
            partial_totals.append(
                _aggregate_user_totals(
                    df.join(heavy_users, USER, "left_semi"), log_name, F.count_distinct
                )
            )
            df = df.join(heavy_users, USER, "left_anti")
        partitioned = df.repartition(full_width(df.sparkSession), USER)
        partial_totals.append(
            _aggregate_user_totals(partitioned, log_name, _count_distinct)
        )
    return features_from_totals(union_by_name(partial_totals), today)


def _aggregate_user_totals(
    df: DataFrame, log_name: str, count_distinct: Callable[[str], Column]
) -> DataFrame:
    increments = build_row_increments(log_name).items()
    totals = [
        F.call_function(TOTAL_AGGREGATES[name], value).alias(name)
        for name, value in increments
    ]
    distinct_counts = [
        count_distinct(column).alias(name)
        for name, column in DISTINCT_COUNTS[log_name].items()
    ]
    return df.groupBy(USER).agg(*totals, *distinct_counts)


def _count_distinct(column: str) -> Column:
    return F.size(F.collect_set(column))


def features_from_totals(partial_totals: DataFrame, today: int | str) -> DataFrame:
    """Merge partial ``TOTAL_AGGREGATES`` totals and distinct counts (null if unknown) into features.

    Recency defaults to ``today + 1`` for a user with no dated view or subscription.
    ``today`` may also be a column name, in which case features are computed per user and day.
    """
    feature_sql = {name: f"coalesce(sum({name}), 0)" for name in FEATURES} | {
        "watch_ratio_mean": "coalesce(try_divide(sum(ratio_total), sum(rated_views)), 0)",
        "days_since_last_view": f"double({today}) - coalesce(max(last_view_day), -1)",
        "days_since_last_sub": f"double({today}) - coalesce(max(last_sub_day), -1)",
    }
    columns = [F.expr(f"double({feature_sql[name]}) AS {name}") for name in FEATURES]
    group_keys = [today, USER] if isinstance(today, str) else [USER]
    return partial_totals.dropna(subset=[USER]).groupBy(*group_keys).agg(*columns)


def get_feature_names(users: DataFrame) -> list[str]:
    """Return the feature columns present in ``users``, in canonical order."""
    return [name for name in (*FEATURES, CANCELS) if name in users.columns]


def compute_feature_quantiles(
    features: DataFrame, percentiles: tuple[int, ...] = (25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate percentiles of each feature, with a rank error of 0.05%."""
    fractions_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantiles = features.selectExpr(
        "count(*) AS users",
        *(
            f"percentile_approx({name}, array({fractions_sql}), 2000) AS {name}"
            for name in FEATURES
        ),
    )
    return (
        quantiles.unpivot("users", list(FEATURES), "feature", "found")
        .select(
            "*",
            F.posexplode(F.lit(list(percentiles))).alias("place", "quantile_percent"),
        )
        .selectExpr(
            "feature", "quantile_percent", "users", "found[place] AS quantile_value"
        )
    )


def _log_scale_sql(name: str) -> str:
    """Return SQL that log-scales a feature, except the mean watch ratio, which has no heavy tail."""
    return name if name == "watch_ratio_mean" else f"log1p(greatest({name}, 0))"


@dataclass(frozen=True)
class Scaling:
    """The mean and population standard deviation of each feature after log scaling."""

    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, features: DataFrame) -> "Scaling":
        """Compute scaling statistics. A constant feature gets its exact value and a deviation of 0."""
        names = get_feature_names(features)
        log_scaled = features.selectExpr(
            *(f"{_log_scale_sql(name)} AS {name}" for name in names)
        )

        def build_statistic_sql(if_varying: str, if_constant: str) -> str:
            template = f"IF(min({{0}}) < max({{0}}), {if_varying}, {if_constant})"
            return f"array({', '.join(template.format(name) for name in names)})"

        means_sql = build_statistic_sql("avg({0})", "coalesce(min({0}), 0)")
        stddevs_sql = build_statistic_sql("stddev_pop({0})", "0D")
        return cls(*log_scaled.selectExpr(means_sql, stddevs_sql).first())

    def columns(self) -> list[Column]:
        """Return the scaled features under their original names. A deviation of 0 is treated as 1."""
        return [
            F.expr(
                f"({_log_scale_sql(name)} - {double_literal(mean)}) / {double_literal(stddev or 1)}"
            ).alias(name)
            for name, mean, stddev in zip(
                (*FEATURES, CANCELS), self.means, self.deviations
            )
        ]

    def as_points(self, features: DataFrame) -> DataFrame:
        """Add the ``id`` and scaled ``vector`` columns required by the clustering operators."""
        return features.withColumns(
            {"id": F.col(USER), "vector": F.array(*self.columns())}
        )
