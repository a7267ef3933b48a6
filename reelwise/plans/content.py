"""Content model jobs: catalogue maintenance, item features, neighbours and cold-start items."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.columns import ITEM
from reelwise.models import catalogue, explanations, neighbor_tables, recommenders
from reelwise.models import item_features as features
from reelwise.models.content_neighbors import (
    update_neighbors_incrementally,
    find_content_neighbors,
)
from reelwise.plans import tables
from reelwise.plans.run import Run, shared_table
from reelwise.session import materialize
from reelwise.settings import DEFAULTS, Settings
from reelwise.sources.inputs import Source
from reelwise.sources.schemas import SCHEMAS
from reelwise.sources.sinks import literal_frame
from reelwise.sources.versions import Version, VersionedFolder


@shared_table("item_categories", uses=[tables.clean_items])
def categories(run: Run) -> DataFrame:
    """Fit the feature model's studio, genre and language categories."""
    return features.fit_categories(tables.clean_items(run))


@shared_table("item_length_statistics", uses=[tables.clean_items])
def length_statistics(run: Run) -> DataFrame:
    """Compute each length column's median and scale. Median imputation preserves the median."""
    items = tables.clean_items(run)
    medians = catalogue.compute_length_medians(items)
    scales = features.fit_scales(items)
    rows = [(name, medians[name], scales[name]) for name in catalogue.LENGTH_COLUMNS]
    return literal_frame(run.spark, rows, "feature string, median double, scale double")


@shared_table(
    "new_item_neighbors_top{content_neighbors}",
    reads={"content_changes": SCHEMAS["content_changes"]},
    uses=[tables.item_vectors],
    settings=["content_neighbors"],
)
def placed_new_items(run: Run) -> DataFrame:
    """Find each new item's nearest neighbours in the catalogue used to fit the model."""
    catalogue_vectors, new_vectors = run.together(
        tables.item_vectors,
        lambda: materialize(features.build_feature_vectors(*_prepare_new_items(run))),
    )
    return find_content_neighbors(
        new_vectors, catalogue_vectors, run.settings.content_neighbors
    )


def content_metadata_clean(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Deduplicate items and fill missing text with 'unknown' and missing lengths with medians."""
    return tables.clean_items(Run(spark, source, output, settings))


def title_vocabulary(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the vocabulary of title unigrams and bigrams with their IDF weights."""
    return tables.vocabulary(Run(spark, source, output, settings)).drop("term_rank")


def title_tfidf(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Encode each title as an L2-normalised TF-IDF vector of unigrams and bigrams."""
    run = Run(spark, source, output, settings)
    return features.compute_title_weights(
        tables.clean_items(run), tables.vocabulary(run)
    ).drop("term_rank")


def item_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build each item's feature vector: title TF-IDF, one-hot categories and scaled lengths."""
    run = Run(spark, source, output, settings)
    return features.build_feature_rows(
        *run.together(lambda: tables.load_scaled_items(run), tables.vocabulary)
    )


def content_neighbors(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save each item's nearest neighbours by title, studio, genre, language and length."""
    return tables.content_neighbors(Run(spark, source, output, settings))


def approx_content_neighbors(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    tolerance: float = 0.2,
) -> DataFrame:
    """Save approximate content neighbours, pruning candidates that offer little improvement.

    A missed item is closer than the last returned neighbour by at most the fraction ``tolerance``.
    Similarities are exact and the schema matches the exact table, so scoring can use either.
    """
    run = Run(spark, source, output, settings)
    vectors = tables.item_vectors(run)
    neighbors = find_content_neighbors(
        vectors, vectors, settings.content_neighbors, tolerance
    )
    return run.save("approx_content_neighbors_top{content_neighbors}", neighbors)


def content_rec_explanations(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Decompose each content recommendation score into title, category and length contributions."""
    run = Run(spark, source, output, settings)
    input_dfs = run.together(
        tables.content_lists,
        tables.warm_histories,
        tables.content_neighbors,
        tables.item_vectors,
    )
    return explanations.decompose_content_scores(*input_dfs)


def catalogue_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored catalogue and return its active items.

    The first run bootstraps from ``content_metadata``. The latest change per item takes precedence
    regardless of arrival order, and an interrupted run leaves the previous version intact.
    """
    run = Run(spark, source, output, settings)
    changes = run.read("content_changes")
    store = run.versions("catalogue")
    latest = store.latest()
    if latest is None:
        items = catalogue.deduplicate_items(run.read("content_metadata"))
        latest = store.commit(0, {"ledger": catalogue.to_ledger(items)})
    merged = catalogue.merge_changes(latest.read("ledger"), changes)
    return catalogue.get_active_items(
        store.commit(latest.number + 1, {"ledger": merged}).read("ledger")
    )


def content_model_update_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update the saved content model with catalogue changes, without refitting.

    The first run fits and saves the model from ``content_metadata``; later runs need only
    ``content_changes``. The latest change per item takes precedence, even with out-of-order or
    duplicate delivery. ``previous_rank`` is each pair's rank in the initial model version.
    """
    run = Run(spark, source, output, settings)
    changes = run.read("content_changes")
    store = run.versions("content_state_top{content_neighbors}_terms{vocabulary_size}")
    latest = store.latest() or _save_content_model(run, store)
    initial = store.version(0)

    ledger = materialize(catalogue.merge_changes(latest.read("ledger"), changes))
    latest_changes = ledger.dropna(subset=["change_id"])
    new_changes = materialize(
        latest_changes.join(latest.read("ledger"), [ITEM, "change_id"], "left_anti")
    )
    if not new_changes.isEmpty():
        model = _build_feature_model(
            *map(initial.read, ("lengths", "vocabulary", "categories"))
        )
        prepared_items = materialize(
            model.prepare(catalogue.get_active_items(new_changes))
        )
        unchanged_vectors = latest.read("vectors").join(new_changes, ITEM, "left_anti")
        updated_vectors = features.build_feature_vectors(
            prepared_items, model.vocabulary
        )
        vectors = materialize(unchanged_vectors.unionByName(updated_vectors))
        neighbors = update_neighbors_incrementally(
            latest.read("neighbors"),
            vectors,
            new_changes.select(ITEM),
            settings.content_neighbors,
        )
        state = {"ledger": ledger, "vectors": vectors, "neighbors": neighbors}
        latest = store.commit(latest.number + 1, state)
    latest_neighbors = latest.read("neighbors")
    initial_neighbors = initial.read("neighbors")
    return neighbor_tables.join_neighbor_rank(
        latest_neighbors, initial_neighbors, neighbor_tables.PREVIOUS_RANK
    )


def new_item_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Encode new items with the saved feature model, ignoring unseen terms and categories."""
    return features.build_feature_rows(
        *_prepare_new_items(Run(spark, source, output, settings))
    )


def new_item_neighbors(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find the nearest catalogue neighbours of new items, which have no views yet."""
    return placed_new_items(Run(spark, source, output, settings))


def new_item_recs(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recommend the top-scoring cold-start items to each test user.

    A new item's score is the sum of its similarities to the user's qualified training items that
    are among its neighbours. Other recommenders cannot return it until the models are rebuilt.
    """
    run = Run(spark, source, output, settings)
    histories, neighbors = run.together(tables.warm_histories, placed_new_items)
    reversed_neighbors = materialize(neighbor_tables.reverse_neighbors(neighbors))
    return recommenders.recommend_content_based(
        histories, reversed_neighbors, settings.list_length
    )


def load_feature_model(run: Run) -> features.FeatureModel:
    """Load the feature model from the output folder, fitting it first if necessary."""
    return _build_feature_model(
        *run.together(length_statistics, tables.vocabulary, categories)
    )


def _save_content_model(run: Run, store: VersionedFolder) -> Version:
    model_tables = {
        "lengths": length_statistics,
        "vocabulary": tables.vocabulary,
        "categories": categories,
        "vectors": tables.item_vectors,
        "neighbors": tables.content_neighbors,
    }
    ledger = catalogue.to_ledger(
        catalogue.deduplicate_items(run.read("content_metadata"))
    )
    return store.commit(
        0, dict(zip(model_tables, run.together(*model_tables.values())), ledger=ledger)
    )


def _build_feature_model(
    length_stats: DataFrame, vocabulary: DataFrame, known_categories: DataFrame
) -> features.FeatureModel:
    rows = length_stats.collect()
    return features.FeatureModel(
        medians={row.feature: row.median for row in rows},
        scales={row.feature: row.scale for row in rows},
        vocabulary=vocabulary,
        categories=known_categories,
    )


def _prepare_new_items(run: Run) -> tuple[DataFrame, DataFrame]:
    """Preprocess newly added items with the saved model and return them with its vocabulary."""
    changed_items = catalogue.get_active_items(
        catalogue.merge_changes(run.read("content_changes"))
    )
    model = load_feature_model(run)
    new_items = changed_items.join(tables.clean_items(run), ITEM, "left_anti")
    return materialize(model.prepare(new_items)), model.vocabulary
