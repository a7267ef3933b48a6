"""Derive implicit feedback from a view log: qualified views, strengths, histories and cohorts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.columns import DAY, ITEM, STRENGTH, USER
from reelwise.functions.engagement import has_user_and_item_ids, is_qualified_view
from reelwise.operators.skew import enable_skew_split
from reelwise.operators.stacking import union_by_name

# A theta sketch of 2^14 hashes is exact up to that many values, with about 0.8% error beyond.
_SKETCH_BITS = 14


def filter_qualified_views(views: DataFrame, threshold: float) -> DataFrame:
    """Return the views whose watch ratio is at least ``threshold``."""
    return views.filter(is_qualified_view(threshold))


def compute_strengths(qualified_views: DataFrame) -> DataFrame:
    """Count qualified views per user and item as ``strength``."""
    pairs = qualified_views.filter(has_user_and_item_ids()).groupBy(USER, ITEM)
    return pairs.agg(F.count("*").alias(STRENGTH))


def add_strengths(*tables: DataFrame) -> DataFrame:
    """Union the tables and sum their strengths per user and item."""
    return (
        union_by_name(tables).groupBy(USER, ITEM).agg(F.sum(STRENGTH).alias(STRENGTH))
    )


def seen_pairs(views: DataFrame) -> DataFrame:
    """Return the distinct user-item pairs in a view log, regardless of watch ratio."""
    return views.filter(has_user_and_item_ids()).select(USER, ITEM).distinct()


def compute_seen_strengths(
    views: DataFrame, threshold: float, users: DataFrame | None = None
) -> DataFrame:
    """Compute the strength of every seen user-item pair, which is 0 if no view qualified.

    If ``users`` is given, keep only their pairs. The join and the aggregation share one shuffle.
    """
    flagged = views.filter(has_user_and_item_ids()).select(
        USER, ITEM, is_qualified_view(threshold).alias("good")
    )
    if users is not None:
        # A semi join would be pushed below the projection, shuffling ratios instead of the flag.
        flagged = flagged.join(enable_skew_split(get_distinct_users(users)), USER)
    return flagged.groupBy(USER, ITEM).agg(F.count_if("good").alias(STRENGTH))


def get_distinct_users(df: DataFrame) -> DataFrame:
    """Return the distinct signed-in (non-null) user ids."""
    return df.select(USER).dropna().distinct()


def compute_matrix_stats(qualified_views: DataFrame) -> DataFrame:
    """Return one row with the exact size, day range and sparsity of the user-item matrix."""
    pairs = qualified_views.groupBy(USER, ITEM).agg(
        F.expr("count(*) AS views"),
        F.expr(f"min({DAY}) AS first_day"),
        F.expr(f"max({DAY}) AS last_day"),
    )
    # Unpivot each pair into a user row and an item row. Sum only user rows to avoid double counting.
    unpivoted = pairs.withColumn("complete", has_user_and_item_ids()).selectExpr(
        "*", f"stack(2, true, {USER}, false, {ITEM}) AS (is_user, id)"
    )
    stats_by_id = unpivoted.groupBy("is_user", "id").agg(
        F.expr("sum(views) AS views"),
        F.expr("count_if(complete) AS pairs"),
        F.expr("min(first_day) AS first_day"),
        F.expr("max(last_day) AS last_day"),
    )
    totals = stats_by_id.selectExpr(
        "coalesce(sum(views) FILTER (WHERE is_user), 0) AS qualified_rows",
        "count(id) FILTER (WHERE is_user) AS users",
        "count(id) FILTER (WHERE NOT is_user) AS items",
        "min(first_day) AS first_day",
        "max(last_day) AS last_day",
        "count_if(is_user AND pairs > 0) AS matrix_users",
        "count_if(NOT is_user AND pairs > 0) AS matrix_items",
        "coalesce(sum(pairs) FILTER (WHERE is_user), 0) AS pairs",
    )
    density = "coalesce(try_divide(pairs, double(matrix_users) * matrix_items), 0)"
    return totals.selectExpr("*", f"{density} AS density", f"1 - {density} AS sparsity")


def estimate_cumulative_reach(qualified_views: DataFrame) -> DataFrame:
    """Return cumulative view counts and approximate distinct user and item counts by day.

    Each day is aggregated into mergeable sketches, so the running union sees one row per day. A
    merged theta sketch keeps the smallest hashes, regardless of input order or duplicates.
    """
    running_window = Window.orderBy(DAY).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def build_sketch(id_col: str) -> Column:
        # Hash the ids first: sketches ignore the empty string, which is a valid id.
        hashes = F.when(F.isnotnull(id_col), F.xxhash64(id_col))
        return F.theta_sketch_agg(hashes, _SKETCH_BITS).alias(id_col)

    def estimate_reach(sketch_col: str) -> Column:
        return F.theta_sketch_estimate(
            F.theta_union_agg(sketch_col, _SKETCH_BITS).over(running_window)
        )

    dated_views = qualified_views.dropna(subset=[DAY])
    daily_stats = dated_views.groupBy(DAY).agg(
        F.count("*").alias("views"), build_sketch(USER), build_sketch(ITEM)
    )
    return daily_stats.select(
        DAY,
        F.sum("views").over(running_window).alias("qualified_rows"),
        estimate_reach(USER).alias("users"),
        estimate_reach(ITEM).alias("items"),
    )


def build_user_histories(
    train: DataFrame, test: DataFrame, threshold: float
) -> DataFrame:
    """Return one row per train user with sorted arrays of their qualified items and all seen items.

    The arrays are for lookups outside Spark. They hold distinct items, so they are bounded by the
    catalogue size. The recommenders use the long format and never build them.
    """
    histories = (
        compute_seen_strengths(train, threshold)
        .groupBy(USER)
        .agg(F.expr(f"sort_array(collect_list(struct({ITEM}, {STRENGTH}))) AS seen"))
        .withColumn("history", F.expr(f"filter(seen, entry -> entry.{STRENGTH} > 0)"))
    )
    test_users = get_distinct_users(test).withColumn("in_test", F.lit(True))
    return histories.join(test_users, USER, "left").selectExpr(
        USER,
        "history",
        f"seen.{ITEM} AS seen_items",
        "size(history) AS history_count",
        "size(seen) AS seen_count",
        "in_test IS NOT NULL AS is_warm",
    )


def assign_cohorts(train: DataFrame, test: DataFrame, threshold: float) -> DataFrame:
    """Label each user as 'warm' (in both splits), 'cold' (test only) or 'train_only'.

    Collaborative filtering also needs a qualified train view (``has_history``), so it has its
    own, stricter flag ``is_cf_warm``.
    """
    is_usable = is_qualified_view(threshold) & F.isnotnull(ITEM)
    flags = union_by_name(
        [
            train.select(
                USER, F.lit(True).alias("in_train"), is_usable.alias("usable")
            ),
            test.select(USER, F.lit(True).alias("in_test")),
        ]
    )
    users = (
        flags.dropna(subset=[USER])
        .groupBy(USER)
        .agg(
            F.expr("count(in_train) > 0 AS in_train"),
            F.expr("count(in_test) > 0 AS in_test"),
            F.expr("count_if(usable) > 0 AS has_history"),
        )
    )
    return users.selectExpr(
        USER,
        "IF(in_test, IF(in_train, 'warm', 'cold'), 'train_only') AS cohort",
        "has_history",
        "in_test AND has_history AS is_cf_warm",
    )


def count_users_by_cohort(user_cohorts: DataFrame) -> DataFrame:
    """Return one row with the number of users in each cohort."""
    return user_cohorts.selectExpr(
        "count_if(cohort != 'cold') AS train_users",
        "count_if(has_history) AS qualified_train_users",
        "count_if(cohort != 'train_only') AS test_users",
        "count_if(cohort = 'warm') AS warm_users",
        "count_if(is_cf_warm) AS cf_warm_users",
        "count_if(cohort = 'cold') AS cold_users",
    )
