"""Tests of clustering and its diagnostics against NumPy references computed on the full table."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from reelwise.errors import NoDatedRowsError
from reelwise.models.user_features import FEATURES
from reelwise.operators import kmeans
from reelwise.plans import segments, subscribers
from reelwise.session import materialize
from reelwise.sources.schemas import SCHEMAS
from reelwise.sources.sinks import literal_frame
from tests.made_up import append_parquet_file, generate_dirty_tables, view, write_tables
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    data_folder,
    run_sql_definition,
    read_report,
)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack(
        [np.square(vectors - centroid).sum(axis=1) for centroid in centroids], axis=1
    )


def update_centroids(
    vectors: np.ndarray, labels: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    return np.array(
        [
            vectors[labels == j].mean(axis=0) if j in labels else old
            for j, old in enumerate(centroids)
        ]
    )


def reference_lloyd(
    vectors: np.ndarray, centroids: np.ndarray, tolerance: float
) -> tuple[np.ndarray, int]:
    for iteration in range(1, 301):
        labels = squared_distances(vectors, centroids).round(9).argmin(axis=1)
        previous = centroids
        centroids = update_centroids(vectors, labels, centroids)
        if np.square(centroids - previous).sum() <= tolerance:
            break
    return centroids, iteration


def best_inertia(vectors: np.ndarray, num_clusters: int) -> float:
    """Return the lowest inertia across ten converged k-means++ runs."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        centroids = vectors[[rng.integers(len(vectors))]]
        while len(centroids) < num_clusters:
            costs = squared_distances(vectors, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(vectors, p=costs / costs.sum())]
            )
        inertias.append(
            squared_distances(vectors, reference_lloyd(vectors, centroids, 0)[0])
            .min(axis=1)
            .sum()
        )
    return min(inertias)


def reference_silhouettes(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    is_member = labels[:, None] == np.unique(labels)
    sq_norms = np.square(vectors).sum(axis=1)
    distance_sums = np.vstack(
        [
            np.sqrt(
                np.abs(
                    np.square(chunk).sum(axis=1)[:, None]
                    - 2 * chunk @ vectors.T
                    + sq_norms
                )
            )
            @ is_member.astype(float)
            for chunk in np.array_split(vectors, 100)
        ]
    )
    num_peers = is_member @ is_member.sum(axis=0) - 1
    intra_dist = distance_sums[is_member] / np.maximum(num_peers, 1)
    inter_dist = np.where(is_member, np.inf, distance_sums / is_member.sum(axis=0)).min(
        axis=1
    )
    return np.where(
        num_peers > 0, (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist), 0
    )


def index_by_user(rows, columns) -> pd.DataFrame:
    pdf = pd.DataFrame(rows, columns=["adventurer_id", *columns])
    return pdf.set_index("adventurer_id").sort_index()


def collect_by_user(df) -> pd.DataFrame:
    return index_by_user(df.collect(), df.columns[1:])


def as_points(spark, vectors: np.ndarray, num_partitions: int = 3):
    rows = [(f"p{i}", vector) for i, vector in enumerate(vectors)]
    df = literal_frame(spark, rows, "id string, vector array<double>")
    return materialize(df.repartition(num_partitions))


@pytest.fixture(scope="module", params=["sf0.01", "awkward"])
def run(request, spark, awkward, tmp_path_factory):
    """Return a job runner bound to one dataset and a shared output directory."""

    def run_job(job):
        return job(spark, run_job.source, run_job.output)

    run_job.source = (
        awkward if request.param == "awkward" else data_folder(request.param)
    )
    run_job.output = str(tmp_path_factory.mktemp("personas"))
    return run_job


@pytest.fixture(scope="module")
def members(run) -> pd.DataFrame:
    return collect_by_user(run(segments.persona_clustering_job))


@pytest.fixture(scope="module")
def vectors(run) -> np.ndarray:
    scaled = run_sql_definition(connect_duckdb(run.source), "persona_scaled_features")
    return index_by_user(scaled, FEATURES).to_numpy()


def test_persona_clustering_converges_with_low_inertia(run, members, vectors):
    features = members[list(FEATURES)].itertuples()
    assert_same_rows(
        features, run_sql_definition(connect_duckdb(run.source), "persona_features")
    )
    assert_low_inertia_and_converged(members.cluster.to_numpy(), vectors)


def assert_low_inertia_and_converged(labels: np.ndarray, vectors: np.ndarray) -> None:
    assert set(labels) == set(range(5))
    sq_distances = squared_distances(
        vectors, update_centroids(vectors, labels, vectors[:5])
    )
    assert sq_distances[np.arange(len(labels)), labels].sum() <= 1.05 * best_inertia(
        vectors, 5
    )
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.99


def test_csv_exports_match_cluster_statistics(spark, run, members):
    def read_export(name: str) -> pd.DataFrame:
        df = spark.read.csv(f"{run.output}/csv/{name}", header=True, inferSchema=True)
        return pd.DataFrame(df.collect(), columns=df.columns).set_index("cluster")

    clusters = members.groupby("cluster")
    assert (
        read_export("cluster_sizes").cluster_size.tolist() == clusters.size().tolist()
    )
    pd.testing.assert_frame_equal(read_export("cluster_means"), clusters.mean())
    pd.testing.assert_frame_equal(read_export("cluster_medians"), clusters.median())
    assert len(read_export("cluster_assignments")) == len(members)


def test_elbow_inertia_is_non_increasing_and_close_to_reference(spark, run, vectors):
    curve = sorted(run(segments.persona_elbow).collect())
    assert [(row.k, row.users) for row in curve] == [
        (k, len(vectors)) for k in range(1, 11)
    ]
    assert (
        curve[0].inertia == pytest.approx(vectors.size)
        and curve[0].inertia_drop is None
    )
    for previous, current in zip(curve, curve[1:]):
        assert current.inertia_drop == previous.inertia - current.inertia >= 0
    centroid_rows = spark.read.parquet(f"{run.output}/elbow_centres").collect()
    for k in (3, 10):
        centroids = np.array([row.centre for row in centroid_rows if row.k == k])
        inertia = squared_distances(vectors, centroids).min(axis=1).sum()
        assert curve[k - 1].inertia == pytest.approx(inertia, rel=1e-3)
        assert inertia <= 1.1 * best_inertia(vectors, k)


def assert_silhouettes_are_close(run, labels: np.ndarray, vectors: np.ndarray) -> None:
    scores = reference_silhouettes(vectors, labels)
    overall = run(segments.persona_silhouette).first()
    assert overall == (len(labels), 5, pytest.approx(scores.mean(), abs=0.001))
    for cluster, num_users, mean, negative_share in run(
        segments.persona_separation
    ).collect():
        cluster_scores = scores[labels == cluster]
        assert (num_users, mean) == (
            len(cluster_scores),
            pytest.approx(cluster_scores.mean(), abs=0.002),
        )
        assert negative_share == pytest.approx((cluster_scores < 0).mean(), abs=0.01)


def test_silhouette_scores_are_close_to_reference(run, members, vectors):
    assert_silhouettes_are_close(run, members.cluster.to_numpy(), vectors)


def test_inertia_and_silhouettes_on_largest_dataset(spark, output):
    source = data_folder("sf0.1")
    labels = collect_by_user(
        segments.persona_clustering_job(spark, source, output)
    ).cluster.to_numpy()
    vectors = index_by_user(
        run_sql_definition(connect_duckdb(source), "persona_scaled_features"), FEATURES
    ).to_numpy()
    assert_low_inertia_and_converged(labels, vectors)
    assert_silhouettes_are_close(
        lambda job: job(spark, source, output), labels, vectors
    )


def test_cancellations_are_an_optional_fourteenth_feature(spark, run, members, output):
    actual = collect_by_user(run(segments.persona_cancellation_job))
    connection = connect_duckdb(run.source)
    cancels = {
        row[0]: row[2]
        for row in run_sql_definition(connection, "cancellation_features")
    }
    ((latest_day,),) = run_sql_definition(connection, "newest_day")
    defaults = {
        name: latest_day + 1.0 if name.startswith("days_since") else 0.0
        for name in FEATURES
    }
    expected = members[list(FEATURES)].reindex(sorted(cancels)).fillna(defaults)
    expected["cancels_total"] = expected.index.map(cancels)
    pd.testing.assert_frame_equal(actual.drop(columns="cluster"), expected)

    log_features = np.log1p(expected.clip(lower=0)).assign(
        watch_ratio_mean=expected.watch_ratio_mean
    )
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    assert_low_inertia_and_converged(actual.cluster.to_numpy(), scaled.to_numpy())
    (medians_path,) = Path(run.output, "csv/with_cancellations/cluster_medians").glob(
        "*.csv"
    )
    exported = pd.read_csv(medians_path, index_col="cluster")
    pd.testing.assert_frame_equal(exported, actual.groupby("cluster").median())

    paths = {
        name: f"{run.source}/{name}.parquet"
        for name in SCHEMAS
        if name != "cancellations"
    }
    without_cancellations_df = segments.persona_cancellation_job(spark, paths, output)
    pd.testing.assert_frame_equal(collect_by_user(without_cancellations_df), members)


def test_pca_matches_numpy_svd(run, vectors):
    _, singular_values, components = np.linalg.svd(vectors, full_matrices=False)
    loadings = [pc * np.sign(pc[np.abs(pc).argmax()]) for pc in components[:2]]
    assert collect_by_user(run(segments.persona_pca)).to_numpy() == pytest.approx(
        vectors @ np.transpose(loadings), abs=1e-8
    )
    pc1 = read_report(run.output, "persona_pca")["pc1"]
    assert pc1["variance_share"] == pytest.approx(
        singular_values[0] ** 2 / np.square(singular_values).sum()
    )
    assert pc1["loadings"] == pytest.approx(dict(zip(FEATURES, loadings[0])))


def test_kmeans_with_deterministic_init_matches_reference(run, members, vectors):
    sorted_by_views = vectors[np.argsort(members.views_total.to_numpy(), kind="stable")]
    initial_centroids = sorted_by_views[
        [(2 * j + 1) * len(vectors) // 10 for j in range(5)]
    ]
    centroids, expected_iterations = reference_lloyd(vectors, initial_centroids, 1e-4)
    sq_distances = squared_distances(vectors, centroids)
    labels, distances, iterations = (
        collect_by_user(run(segments.persona_kmeans_stable)).to_numpy().T
    )
    assert labels.tolist() == sq_distances.round(9).argmin(axis=1).tolist()
    assert distances == pytest.approx(np.sqrt(sq_distances.min(axis=1)), abs=1e-9)
    assert set(iterations) == {expected_iterations}


def test_saved_personas_are_reused_until_refit(spark, tmp_path, output):
    source = write_tables(tmp_path, **generate_dirty_tables())
    initial_rows = segments.persona_assign_saved(spark, source, output).collect()
    append_parquet_file(
        source,
        "test_views",
        [view(f"binger{n % 60}", "007", day=n % 300) for n in range(900)],
    )

    rerun_df = segments.persona_assign_saved(spark, source, output)
    is_new = "adventurer_id LIKE 'binger%'"
    assert_same_rows(rerun_df.where(f"NOT {is_new}"), initial_rows)
    assert rerun_df.where(f"{is_new} AND previous_cluster IS NULL").count() == 60
    refitted_df = segments.persona_assign_saved(spark, source, output, refit=True)
    assert refitted_df.where(f"{is_new} AND previous_cluster IS NOT NULL").count() == 60


def test_backfill_overwrites_only_requested_periods(spark, tmp_path, output):
    logs = {
        "test_views": [],
        "subscriptions": [],
        "dated_app_opens": [("u", None, None, 9)],
    }
    source = write_tables(
        tmp_path, train_views=[view("u", "i", day=d) for d in (5, 12, 29)], **logs
    )
    segments.persona_features_backfill(spark, source, output, period_days=10)
    append_parquet_file(
        source, "test_views", [view("u", "i", day=day) for day in (1, 14)]
    )
    segments.persona_features_backfill(
        spark, source, output, period_days=10, first_period=1, last_period=1
    )
    stored_df = spark.read.parquet(f"{output}/user_features_every10days")
    columns = ("period", "as_of_day", "views_total", "app_opens_total")
    assert_same_rows(
        stored_df.select(*columns),
        [(0, 5, 1.0, 0.0), (1, 14, 4.0, 1.0), (2, 29, 3.0, 1.0)],
    )


def test_feature_quantiles_are_within_rank_error_bound(run, members):
    rows = run(segments.approx_feature_quantiles).collect()
    assert len(rows) == 52
    for feature, percentile, num_users, value in rows:
        values = members[feature]
        assert num_users == len(values) and value in set(values)
        assert (values < value).sum() <= (percentile / 100 + 0.005) * num_users + 1
        assert (values <= value).sum() >= (percentile / 100 - 0.005) * num_users - 1


def test_kmeans_is_independent_of_partitioning_and_isolates_outlier(spark):
    raw = (
        np.random.default_rng(9).normal(size=(4000, 3))
        + np.arange(4000)[:, None] % 3 * 2
    )
    raw[17, 2] = 1e6
    vectors = (raw - raw.mean(axis=0)) / raw.std(axis=0)
    baseline, repartitioned = (
        kmeans.fit(as_points(spark, vectors, n), [4], 42)[4] for n in (1, 7)
    )
    assert baseline.centres == pytest.approx(repartitioned.centres)
    assert (
        baseline.sizes.tolist() == repartitioned.sizes.tolist() and 1 in baseline.sizes
    )
    assert baseline.inertia <= 1.05 * best_inertia(vectors, 4)


def test_every_distinct_vector_gets_a_cluster_even_if_seeding_misses_it(
    spark, monkeypatch
):
    monkeypatch.setattr(kmeans, "SEEDING_CELLS", 5)
    vectors = np.array([[-1.0]] * 500 + [[1.0]] * 500 + [[0.0]])
    models = kmeans.fit(as_points(spark, vectors), [3, 5], 42)
    assert models[3].sizes.tolist() == [500, 1, 500]
    assert sorted(models[5].sizes) == [0, 0, 1, 500, 500]
    assert models[3].inertia == models[5].inertia == 0


@pytest.mark.parametrize(
    "job", [segments.persona_clustering_job, subscribers.cancellation_features]
)
def test_recency_features_raise_without_dated_rows(spark, tmp_path, output, job):
    tables = dict.fromkeys(SCHEMAS, ()) | {"train_views": [view("u", "i", day=None)]}
    with pytest.raises(NoDatedRowsError, match="no event_day_index"):
        job(spark, write_tables(tmp_path, **tables), output)
