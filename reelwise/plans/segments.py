"""Jobs that build and profile engagement personas."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.columns import CLUSTER, USER
from reelwise.functions.vectors import dot_product
from reelwise.models import personas, user_features
from reelwise.models.feature_history import AS_OF_DAY, build_feature_snapshots
from reelwise.models.user_features import CANCELS, FEATURES, VIEW_COLUMNS, Scaling
from reelwise.operators import kmeans
from reelwise.operators.pca import compute_principal_components
from reelwise.operators.silhouette import compute_silhouettes
from reelwise.plans import tables
from reelwise.plans.run import Run
from reelwise.plans.views import enriched_views
from reelwise.session import materialize
from reelwise.settings import DEFAULTS, Settings
from reelwise.sources.inputs import Source
from reelwise.sources.sinks import literal_frame, overwrite_partitions, write_csv
from reelwise.sources.versions import Version, VersionedFolder

_CENTROID_SCHEMA = "cluster int, centre array<double>"


def persona_clustering_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Segment all users into engagement personas by k-means on their scaled features.

    Labels are deterministic and ordered from lightest to heaviest viewers. Features, assignments,
    cluster sizes, means and exact medians are written as CSV under ``csv/``.
    """
    run = Run(spark, source, output, settings, rebuild=True)
    members, _ = run.together(tables.members, lambda: _export_features(run))
    _export_clusters(run, members, "csv")
    return members


def persona_cancellation_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Segment all users with cancellation count as a 14th feature to separate churners.

    Writes the same tables as ``persona_clustering_job`` under ``csv/with_cancellations/``. Falls
    back to that job if there is no ``cancellations`` table.
    """
    run = Run(spark, source, output, settings)
    if not run.inputs.has("cancellations"):
        return persona_clustering_job(spark, source, output, settings)
    run.check(tables.features, cancellations=[USER])
    cancel_counts = (
        run.read("cancellations", USER)
        .groupBy(USER)
        .agg(F.sum(F.lit(1.0)).alias(CANCELS))
    )
    logs = run.all_views(*VIEW_COLUMNS), run.read("subscriptions")
    features = tables.build_user_features(run, *logs, cancel_counts.select(USER)).join(
        cancel_counts, USER, "left"
    )
    features = materialize(features.fillna(0.0, CANCELS))
    members = personas.assign_user_clusters(
        tables.as_points(features), settings.clusters, settings.seed
    )
    members, _ = run.together(
        partial(run.save, "persona_members_with_cancellations_k{clusters}", members),
        partial(write_csv, features, run.path("csv/with_cancellations/user_features")),
    )
    _export_clusters(run, members, "csv/with_cancellations")
    return members


def persona_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build every user's 13 engagement features from views, subscriptions and app opens."""
    return _export_features(Run(spark, source, output, settings))


def persona_features_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    period_days: int = 30,
    first_period: int | None = None,
    last_period: int | None = None,
) -> DataFrame:
    """Backfill point-in-time user features as of the end of each past period.

    Models can train on these snapshots without data leakage. The output is partitioned by period,
    counted from day 0. If ``first_period`` or ``last_period`` is set, only the partitions in that
    range are computed and overwritten.
    """
    run = Run(spark, source, output, settings)
    logs = (
        run.all_views(*VIEW_COLUMNS),
        run.read("subscriptions"),
        run.read("dated_app_opens"),
    )
    snapshots = materialize(
        build_feature_snapshots(*logs, period_days, first_period, last_period)
    )
    by_period = snapshots.withColumn("period", F.floor(F.col(AS_OF_DAY) / period_days))
    path = run.path(f"user_features_every{period_days}days")
    overwrite_partitions(by_period, path, "period", first_period, last_period)
    return snapshots


def persona_scaled_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reduce skew in the user features and standardise them so none dominates the clustering."""
    features = tables.features(Run(spark, source, output, settings))
    return features.select(USER, *Scaling.fit(features).columns())


def approx_feature_quantiles(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate each user feature's quartiles and tail quantiles to detect heavy tails."""
    return user_features.compute_feature_quantiles(
        tables.features(Run(spark, source, output, settings))
    )


def persona_summaries(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Profile each persona by its size, its share, and the mean and median of every feature."""
    return personas.summarize_clusters(
        tables.members(Run(spark, source, output, settings))
    )


def persona_defining_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find each persona's three most distinctive features, as a basis for naming it."""
    members = tables.members(Run(spark, source, output, settings))
    return personas.find_defining_features(tables.as_points(members))


def persona_representatives(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Select the user closest to each persona's centroid as its representative."""
    members = tables.members(Run(spark, source, output, settings))
    return personas.find_representative_users(tables.as_points(members))


def persona_demographics(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Describe each persona by its members' median age and their most common home regions."""
    run = Run(spark, source, output, settings)
    profiles = run.read("adventurers")
    return personas.summarize_demographics(tables.members(run), profiles)


def persona_scatter(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count users per persona in 2D bins of completion and watch time, for plotting."""
    return personas.compute_scatter_bins(
        tables.members(Run(spark, source, output, settings))
    )


def persona_elbow(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    max_clusters: int = 10,
) -> DataFrame:
    """Compute the elbow curve of inertia against k, to help choose the number of personas.

    The centroids for each k are saved as ``elbow_centres``.
    """
    run = Run(spark, source, output, settings)
    k_values = range(1, max_clusters + 1)
    points = materialize(tables.as_points(tables.features(run)).select("id", "vector"))
    models = kmeans.fit(points, k_values, settings.seed)

    centroids = [
        (k, *row)
        for k, model in models.items()
        for row in enumerate(model.means.tolist())
    ]
    run.save(
        "elbow_centres", literal_frame(spark, centroids, f"k int, {_CENTROID_SCHEMA}")
    )
    user_count = points.count()
    inertia = {k: models[k].inertia if user_count else 0.0 for k in k_values}
    curve = [
        (k, user_count, inertia[k], inertia[k - 1] - inertia[k] if k > 1 else None)
        for k in k_values
    ]
    return literal_frame(
        spark, curve, "k int, users bigint, inertia double, inertia_drop double"
    )


def persona_silhouette(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Measure persona separation as the mean silhouette score across all users."""
    return _compute_persona_silhouettes(
        Run(spark, source, output, settings)
    ).selectExpr(
        "count(*) AS users",
        f"size(collect_set({CLUSTER})) AS clusters",
        "avg(silhouette) AS silhouette",
    )


def persona_separation(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate silhouette scores by persona to show which are distinct and which overlap.

    ``misfit_share`` is the fraction of members who are on average closer to another persona. All
    users are included, but distances are approximate: means are accurate to about 0.001 and
    fractions to about 0.01.
    """
    silhouettes = _compute_persona_silhouettes(Run(spark, source, output, settings))
    return silhouettes.groupBy(CLUSTER).agg(
        F.count("*").alias("users"),
        F.avg("silhouette").alias("silhouette"),
        F.expr("avg(int(silhouette < 0)) AS misfit_share"),
    )


def persona_pca(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Project all users onto the first two principal components.

    Component loadings and explained variance ratios are written to the report.
    """
    run = Run(spark, source, output, settings)
    points = materialize(tables.as_points(tables.features(run)).select(USER, "vector"))
    components = dict(
        zip(("pc1", "pc2"), compute_principal_components(points, len(FEATURES), 2))
    )
    metrics = {
        name: asdict(component) | {"loadings": dict(zip(FEATURES, component.loadings))}
        for name, component in components.items()
    }
    run.report("persona_pca", **metrics)
    projections = (
        dot_product(component.loadings).alias(name)
        for name, component in components.items()
    )
    return points.select(USER, *projections)


def persona_kmeans_stable(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cluster users deterministically so personas and labels are reproducible across systems.

    The initial centroids are users spaced evenly from light to heavy viewers, with no randomness.
    The final centroids are saved, and the ``rounds`` column holds the iteration count.
    """
    run = Run(spark, source, output, settings)
    points = materialize(
        tables.as_points(tables.features(run)).select(USER, "views_total", "vector")
    )
    initial_centroids = personas.init_quantile_centroids(points, settings.clusters)
    centroids, iterations = (
        kmeans.run_lloyd(points, initial_centroids)
        if len(initial_centroids)
        else (initial_centroids, 0)
    )
    centroids_df = literal_frame(spark, enumerate(centroids.tolist()), _CENTROID_SCHEMA)
    run.save("stable_centres_k{clusters}", centroids_df)
    assignments = kmeans.assign(points, centroids)
    return assignments.select(
        USER, CLUSTER, "distance", F.lit(iterations).alias("rounds")
    )


def persona_assign_saved(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    refit: bool = False,
) -> DataFrame:
    """Assign users to the saved personas after adding the feed's views, and show cluster changes.

    The first run saves the scaling parameters and centroids, which stay fixed regardless of input
    changes until ``refit`` is set. New labels are upserted into the stored assignments by user; a
    refit resets the assignments so that labels from different models never mix.
    """
    run = Run(spark, source, output, settings)
    run.check(tables.members, enriched_views)
    store = run.versions("persona_assignments_k{clusters}")

    def load_or_fit_personas() -> Version:
        latest = store.latest()
        if latest and not refit:
            return latest
        return _save_personas(run, store, latest.number + 1 if latest else 0)

    def build_updated_features() -> DataFrame:
        views = run.all_views(*VIEW_COLUMNS).union(
            enriched_views(run).select(*VIEW_COLUMNS)
        )
        return materialize(
            tables.build_user_features(run, views, run.read("subscriptions"))
        )

    current_version, features = run.together(
        load_or_fit_personas, build_updated_features
    )
    model_version = store.version(current_version.facts["fitted_in"])
    means, stddevs, centroids = model_version.read("model").first()
    points = Scaling(means, stddevs).as_points(features)
    new_assignments = kmeans.assign(points, centroids, squared=False)
    new_assignments = materialize(
        new_assignments.select(USER, "views_total", CLUSTER, "distance")
    )

    unchanged_assignments = current_version.read("assignments").join(
        new_assignments, USER, "left_anti"
    )
    assignments = unchanged_assignments.union(new_assignments.select(USER, CLUSTER))
    store.commit(
        current_version.number + 1,
        {"assignments": assignments},
        fitted_in=model_version.number,
    )
    original_assignments = model_version.read("assignments").withColumnRenamed(
        CLUSTER, "previous_cluster"
    )
    return new_assignments.join(original_assignments, USER, "left")


def _save_personas(run: Run, store: VersionedFolder, version_number: int) -> Version:
    """Commit the cluster assignments and a single-row model of scaling parameters and centroids."""
    members = tables.members(run)
    scaling = Scaling.fit(members)
    model = personas.centres(scaling.as_points(members)).agg(
        F.lit(scaling.means).alias("means"),
        F.lit(scaling.deviations).alias("deviations"),
        F.expr(
            f"sort_array(collect_list(struct({CLUSTER}, centre))).centre AS centres"
        ),
    )
    state = {"model": model, "assignments": members.select(USER, CLUSTER)}
    return store.commit(version_number, state, fitted_in=version_number)


def _export_clusters(run: Run, members: DataFrame, folder: str) -> None:
    summary = materialize(personas.summarize_clusters(members)).coalesce(1)
    feature_names = user_features.get_feature_names(members)
    cluster_stats = {
        "sizes": summary.select(CLUSTER, "cluster_size").distinct(),
        "means": personas.pivot_summary(summary, feature_names, "mean_value"),
        "medians": personas.pivot_summary(summary, feature_names, "median_value"),
    }
    exports = {name: _sort_by_cluster(df) for name, df in cluster_stats.items()}
    exports["assignments"] = members.select(USER, CLUSTER)
    paths = (run.path(f"{folder}/cluster_{name}") for name in exports)
    run.together(*(partial(write_csv, *args) for args in zip(exports.values(), paths)))


def _sort_by_cluster(df: DataFrame) -> DataFrame:
    return df.coalesce(1).sortWithinPartitions(CLUSTER)


def _export_features(run: Run) -> DataFrame:
    features = tables.features(run)
    write_csv(features, run.path("csv/user_features"))
    return features


def _compute_persona_silhouettes(run: Run) -> DataFrame:
    points = materialize(
        tables.as_points(tables.members(run)).select("id", "vector", CLUSTER)
    )
    return compute_silhouettes(points, run.settings.seed)
