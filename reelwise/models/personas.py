"""Personas: k-means user clusters and their summary tables.

Throughout this module, ``members`` is the feature table with a ``cluster`` column, and ``points``
is a table with the scaled vectors added by ``Scaling.as_points``.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.columns import CLUSTER, USER
from reelwise.functions.numbers import round_half_up
from reelwise.functions.vectors import mean_vector
from reelwise.models.user_features import FEATURES, get_feature_names
from reelwise.operators import kmeans
from reelwise.operators.medians import exact_medians
from reelwise.operators.ranking import score_desc_order, top_k, with_global_index
from reelwise.operators.stacking import union_by_name
from reelwise.session import materialize

NUM_DEFINING_FEATURES = 3
NUM_TOP_REGIONS = 4


def fit_centroids(points: DataFrame, num_clusters: int, seed: int) -> list[np.ndarray]:
    """Fit k-means and return the centroids of non-empty clusters, lightest viewers first."""
    models = kmeans.fit(
        materialize(points.select("id", "vector")), [num_clusters], seed
    )
    return [
        centroid
        for model in models.values()
        for centroid in model.centres[model.sizes > 0]
    ]


def assign_user_clusters(points: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Cluster the users and return their features with the assigned ``cluster``."""
    labelled = kmeans.assign(points, fit_centroids(points, num_clusters, seed))
    return labelled.select(USER, *get_feature_names(points), CLUSTER)


def init_quantile_centroids(points: DataFrame, num_clusters: int) -> np.ndarray:
    """Initialise centroids from the middle user of each ``views_total`` quantile bucket."""
    indexed, num_users = with_global_index(
        points.select("views_total", USER, "vector"), ["views_total", USER], "position"
    )
    positions = [
        (2 * i + 1) * num_users // (2 * num_clusters) for i in range(num_clusters)
    ]
    midpoints = indexed.filter(F.col("position").isin(positions)).select(
        "position", "vector"
    )
    vectors = dict(midpoints.collect())
    return np.array(
        [vectors[position] for position in positions if position in vectors]
    )


def centres(points: DataFrame) -> DataFrame:
    """Compute each cluster's centroid (mean scaled vector) as ``centre``."""
    return points.groupBy(CLUSTER).agg(mean_vector(len(FEATURES)).alias("centre"))


def summarize_clusters(members: DataFrame) -> DataFrame:
    """Compute the mean and exact median per cluster and feature, with cluster size and share."""
    features = get_feature_names(members)
    means = members.groupBy(CLUSTER).agg(
        F.count("*").alias("cluster_size"),
        *(F.expr(f"avg({name}) AS {name}") for name in features),
    )
    user_share = F.col("cluster_size") / members.agg(F.count("*")).scalar()
    return (
        means.unpivot([CLUSTER, "cluster_size"], features, "feature", "mean_value")
        .join(exact_medians(members, features, [CLUSTER]), [CLUSTER, "feature"])
        .withColumn("user_share", user_share)
        .select(
            CLUSTER,
            "feature",
            "cluster_size",
            "user_share",
            "mean_value",
            "median_value",
        )
    )


def pivot_summary(summary: DataFrame, features: list[str], statistic: str) -> DataFrame:
    """Pivot one ``summarize_clusters`` statistic to a row per cluster and a column per feature."""
    return summary.groupBy(CLUSTER).pivot("feature", features).agg(F.first(statistic))


def find_defining_features(points: DataFrame) -> DataFrame:
    """Find the features where each cluster's mean deviates most from the overall mean."""
    means = (
        centres(points)
        .select(CLUSTER, F.posexplode("centre").alias("axis", "scaled_mean"))
        .withColumn("feature", F.lit(list(FEATURES))[F.col("axis")])
        .withColumn("magnitude", F.abs("scaled_mean"))
    )
    order = score_desc_order("magnitude", "feature")
    return top_k(
        means, [CLUSTER], order, NUM_DEFINING_FEATURES, "feature_rank"
    ).selectExpr(
        CLUSTER,
        "feature_rank",
        "feature",
        "scaled_mean",
        "IF(scaled_mean < 0, 'low', 'high') AS direction",
    )


def find_representative_users(points: DataFrame) -> DataFrame:
    """Find the member of each cluster that is nearest to its centroid."""
    squared_diffs = "zip_with(vector, centre, (x, y) -> (x - y) * (x - y))"
    distance = F.expr(
        f"sqrt(aggregate({squared_diffs}, 0D, (total, term) -> total + term))"
    )
    distances = points.join(F.broadcast(centres(points)), CLUSTER).withColumn(
        "distance", distance
    )
    nearest = top_k(distances, [CLUSTER], [round_half_up("distance"), USER], 1)
    return nearest.select(CLUSTER, USER, "distance", *FEATURES)


def summarize_demographics(members: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each cluster's median age and most common home regions."""
    joined = members.join(profiles, USER, "left")
    demographics = materialize(
        joined.selectExpr(CLUSTER, "double(age) AS age", "home_region")
    )
    user_counts = demographics.groupBy(CLUSTER).agg(
        F.count("*").alias("users"), F.count("age").alias("users_with_age")
    )
    region_counts = (
        demographics.dropna(subset=["home_region"])
        .groupBy(CLUSTER, "home_region")
        .count()
    )
    top_regions = (
        top_k(
            region_counts,
            [CLUSTER],
            [F.desc("count"), "home_region"],
            NUM_TOP_REGIONS,
            "place",
        )
        .groupBy(CLUSTER)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, home_region))).home_region AS regions"
            ),
            F.expr("sum(count) AS residents"),
        )
    )
    return (
        user_counts.join(
            exact_medians(demographics, ["age"], [CLUSTER]), CLUSTER, "left"
        )
        .join(top_regions, CLUSTER, "left")
        .selectExpr(
            *user_counts.columns,
            "median_value AS median_age",
            "coalesce(regions, array()) AS top_regions",
            "coalesce(residents, 0) / users AS top_regions_share",
        )
    )


def compute_scatter_bins(members: DataFrame) -> DataFrame:
    """Count users per cluster, mean completion bin (width 0.1) and log2 bin of seconds viewed."""
    completion_bin = " + ".join(f"int(ratio >= {step / 10}D)" for step in range(1, 10))
    # Comparing with the nearest power of two is exact, whereas flooring a logarithm is not.
    exponent = "rint(log2(seconds))"
    seconds_bin = (
        f"IF(seconds < 1, 0, int({exponent}) + int(seconds >= pow(2, {exponent})))"
    )
    return (
        members.select(
            CLUSTER,
            round_half_up("watch_ratio_mean").alias("ratio"),
            round_half_up("seconds_viewed_total").alias("seconds"),
        )
        .selectExpr(
            CLUSTER,
            f"{completion_bin} AS completion_bin",
            f"{seconds_bin} AS seconds_bin",
        )
        .groupBy(CLUSTER, "completion_bin", "seconds_bin")
        .agg(F.count("*").alias("users"))
    )


def compute_churn_rates(
    members: DataFrame,
    cancellations: DataFrame,
    active_subs: DataFrame,
    idle_subs: DataFrame,
) -> DataFrame:
    """Aggregate subscriptions, cancellations, and active and idle subscribers per cluster."""
    flags = union_by_name(
        [
            cancellations.selectExpr(USER, "true AS cancelled"),
            active_subs.selectExpr(USER, "true AS live"),
            idle_subs.selectExpr(USER, "true AS idle"),
        ]
    )
    per_user = flags.groupBy(USER).agg(
        *(F.count(name).alias(name) for name in flags.columns[1:])
    )
    return (
        members.join(per_user, USER, "left")
        .groupBy(CLUSTER)
        .agg(
            F.expr("count(*) AS users"),
            F.expr("bigint(sum(subs_total)) AS subs_total"),
            F.expr("coalesce(sum(cancelled), 0) AS cancels_total"),
            F.expr(
                "try_divide(coalesce(sum(cancelled), 0), sum(subs_total)) AS cancel_rate"
            ),
            F.expr("count_if(live > 0) AS subscribers"),
            F.expr("count_if(idle > 0) AS idle_users"),
        )
    )


def select_explorer_users(members: DataFrame) -> DataFrame:
    """Select the users in the cluster with the highest average number of publishers viewed."""
    means = members.groupBy(CLUSTER).agg(
        F.avg("unique_publishers_viewed").alias("breadth")
    )
    top_cluster = means.agg(
        F.expr(f"min_by({CLUSTER}, struct(-breadth, {CLUSTER}))")
    ).first()[0]
    return members.filter(F.col(CLUSTER) == top_cluster).select(USER)
