"""Shared tables persisted in the output folder, with their names and upstream dependencies."""

from pyspark.sql import DataFrame

from reelwise.columns import DAY, ITEM, LIST_COLUMNS, MODEL, RATIO, STRENGTH, USER
from reelwise.models import (
    catalogue,
    evaluation,
    interactions,
    item_features,
    personas,
    recommenders,
    trending,
    user_features,
)
from reelwise.models.audience_neighbors import find_audience_neighbors
from reelwise.models.calendar import newest_day, require_day
from reelwise.models.content_neighbors import find_content_neighbors
from reelwise.operators.stacking import union_with_label
from reelwise.plans.run import Run, shared_table
from reelwise.session import materialize
from reelwise.sources.schemas import SCHEMAS

FEEDBACK_COLUMNS = (USER, ITEM, RATIO)
_TRAIN_INPUTS = {"train_views": FEEDBACK_COLUMNS}
PERSONA_INPUTS = {
    "train_views": user_features.VIEW_COLUMNS,
    "test_views": user_features.VIEW_COLUMNS,
    "subscriptions": SCHEMAS["subscriptions"],
    "app_opens": SCHEMAS["app_opens"],
}


@shared_table("qualified_views", reads=_TRAIN_INPUTS, settings=["threshold"])
def qualified_views(run: Run) -> DataFrame:
    """Return the qualified train views with all their columns."""
    views = run.inputs.read_whole("train_views", *FEEDBACK_COLUMNS)
    return interactions.filter_qualified_views(views, run.settings.threshold)


def load_qualified_train_views(run: Run, *extra_columns: str) -> DataFrame:
    """Load qualified train views, reusing the shared table if this run has already loaded it."""
    views = run.read("train_views", *FEEDBACK_COLUMNS, *extra_columns)
    if run.has_loaded(qualified_views):
        return qualified_views(run).select(*views.columns)
    return interactions.filter_qualified_views(views, run.settings.threshold)


@shared_table(
    "user_cohorts",
    reads={**_TRAIN_INPUTS, "test_views": [USER]},
    settings=["threshold"],
)
def cohorts(run: Run) -> DataFrame:
    """Assign a cohort to every user in the train or test split."""
    train = run.read("train_views", *FEEDBACK_COLUMNS)
    test = run.read("test_views", USER)
    return interactions.assign_cohorts(train, test, run.settings.threshold)


@shared_table("warm_histories", uses=[cohorts])
def warm_histories(run: Run) -> DataFrame:
    """Return the items each test user viewed in the train split, with qualified view counts."""
    train = run.read("train_views", *FEEDBACK_COLUMNS)
    return recommenders.get_warm_user_histories(
        train, cohorts(run), run.settings.threshold
    )


@shared_table("interaction_strength", reads=_TRAIN_INPUTS, settings=["threshold"])
def strengths(run: Run) -> DataFrame:
    """Count qualified train views per user-item pair."""
    return interactions.compute_strengths(load_qualified_train_views(run))


@shared_table(
    "cf_neighbors_top{cf_neighbors}", uses=[strengths], settings=["cf_neighbors"]
)
def cf_neighbors(run: Run) -> DataFrame:
    """Find each item's nearest neighbours by audience overlap."""
    return find_audience_neighbors(strengths(run), run.settings.cf_neighbors)


@shared_table(
    "cf_all_top{list_length}", uses=[cf_neighbors, cohorts], settings=["list_length"]
)
def cf_lists(run: Run) -> DataFrame:
    """Build collaborative filtering recommendations for all users with a qualified train view."""
    dependencies = run.together(strengths, cf_neighbors, cohorts)
    return recommenders.recommend_collaborative(*dependencies, run.settings.list_length)


@shared_table("cf_warm_top{list_length}", uses=[cf_lists])
def cf_warm_lists(run: Run) -> DataFrame:
    """Return collaborative filtering recommendations for users who are also in the test split."""
    return cf_lists(run).filter("is_warm")


@shared_table(
    "clean_catalogue", reads={"content_metadata": SCHEMAS["content_metadata"]}
)
def clean_items(run: Run) -> DataFrame:
    """Deduplicate the catalogue to one row per item and impute missing values."""
    items = materialize(catalogue.deduplicate_items(run.read("content_metadata")))
    return catalogue.impute_missing_values(
        items, catalogue.compute_length_medians(items)
    )


@shared_table("title_vocabulary", uses=[clean_items], settings=["vocabulary_size"])
def vocabulary(run: Run) -> DataFrame:
    """Fit the title vocabulary, with each term's inverse document frequency."""
    return item_features.fit_vocabulary(clean_items(run), run.settings.vocabulary_size)


def load_scaled_items(run: Run) -> DataFrame:
    """Load the cleaned items and scale their length features."""
    items = clean_items(run)
    return item_features.scale_lengths(items, item_features.fit_scales(items))


@shared_table("item_vectors", uses=[vocabulary])
def item_vectors(run: Run) -> DataFrame:
    """Build feature vectors, one row per item."""
    return item_features.build_feature_vectors(
        *run.together(lambda: load_scaled_items(run), vocabulary)
    )


@shared_table(
    "content_neighbors_top{content_neighbors}",
    uses=[item_vectors],
    settings=["content_neighbors"],
)
def content_neighbors(run: Run) -> DataFrame:
    """Find each item's nearest neighbours by title, categories and length."""
    vectors = item_vectors(run)
    return find_content_neighbors(vectors, vectors, run.settings.content_neighbors)


@shared_table(
    "content_all_top{list_length}",
    uses=[warm_histories, content_neighbors],
    settings=["list_length"],
)
def content_lists(run: Run) -> DataFrame:
    """Build content-based recommendations for all test users with a viewing history."""
    dependencies = run.together(warm_histories, content_neighbors)
    return recommenders.recommend_content_based(*dependencies, run.settings.list_length)


@shared_table("content_warm_top{list_length}", uses=[content_lists])
def content_warm_lists(run: Run) -> DataFrame:
    """Return ``content_lists`` unfiltered, because only warm users have a history."""
    return content_lists(run)


@shared_table(
    "trending_scores_half_life{half_life_days:g}",
    reads={"train_views": [*FEEDBACK_COLUMNS, DAY]},
    settings=["threshold", "half_life_days"],
)
def trending_scores(run: Run) -> DataFrame:
    """Compute each item's time-decayed and raw counts of qualified train views."""
    return trending.scores(
        load_qualified_train_views(run, DAY), run.settings.half_life_days
    )


@shared_table("trending_pool", uses=[trending_scores], settings=["pool_size"])
def trending_pool(run: Run) -> DataFrame:
    """Build the ranked candidate pool for trending recommendations."""
    return trending.build_candidate_pool(trending_scores(run), run.settings.pool_size)


@shared_table(
    "trending_all_top{list_length}",
    uses=[trending_pool, warm_histories],
    settings=["list_length"],
)
def trending_lists(run: Run) -> DataFrame:
    """Build trending recommendations for all test users."""
    dependencies = run.together(trending_pool, warm_histories, cohorts)
    return recommenders.recommend_trending(*dependencies, run.settings.list_length)


@shared_table("trending_warm_top{list_length}", uses=[trending_lists])
def trending_warm_lists(run: Run) -> DataFrame:
    """Return trending recommendations for test users with a train view."""
    return trending_lists(run).filter("is_warm")


# Recommenders, ordered from most to least personalized.
MODEL_LISTS = {"cf": cf_lists, "content": content_lists, "trending": trending_lists}
MODELS = tuple(MODEL_LISTS)


def get_test_user_recommendations(run: Run) -> DataFrame:
    """Union all three models' recommendations for test users, adding a ``model`` column."""
    recs_by_model = dict(zip(MODELS, run.together(*MODEL_LISTS.values())))
    recs_by_model["cf"] = recs_by_model["cf"].filter("is_warm")
    return union_with_label(
        {name: df.select(*LIST_COLUMNS) for name, df in recs_by_model.items()}, MODEL
    )


def get_unseen_recommendations(run: Run) -> DataFrame:
    """Return test users' recommendations, excluding items they viewed in the train split."""
    recs = get_test_user_recommendations(run)
    # Only collaborative filtering recommends items that the user viewed below the threshold.
    partially_watched = warm_histories(run).filter(f"{STRENGTH} = 0")
    unseen_cf_recs = recs.filter(f"{MODEL} = 'cf'").join(
        partially_watched, [USER, ITEM], "left_anti"
    )
    return recs.filter(f"{MODEL} != 'cf'").unionByName(unseen_cf_recs)


@shared_table(
    "judged_pairs",
    reads={**_TRAIN_INPUTS, "test_views": FEEDBACK_COLUMNS},
    settings=["threshold"],
)
def judged_pairs(run: Run) -> DataFrame:
    """Build the ground truth for offline evaluation."""
    train, test = (
        run.read(split, *FEEDBACK_COLUMNS) for split in ("train_views", "test_views")
    )
    return evaluation.judged_pairs(train, test, run.settings.threshold)


def build_user_features(
    run: Run,
    views: DataFrame,
    subscriptions: DataFrame,
    extra_users: DataFrame | None = None,
) -> DataFrame:
    """Build engagement features as of the latest day in the given views and subscriptions."""
    as_of_day = require_day(
        newest_day(views, subscriptions), "the views or the subscriptions"
    )
    app_opens = run.read("app_opens")
    return user_features.build_engagement_features(
        views, subscriptions, app_opens, as_of_day, extra_users
    )


@shared_table("user_features", reads=PERSONA_INPUTS)
def features(run: Run) -> DataFrame:
    """Compute the 13 engagement features for every user."""
    return build_user_features(
        run, run.all_views(*user_features.VIEW_COLUMNS), run.read("subscriptions")
    )


def as_points(users: DataFrame) -> DataFrame:
    """Add scaled feature vectors to a persisted table of all users' features."""
    return user_features.Scaling.fit(users).as_points(users)


@shared_table(
    "persona_members_k{clusters}", uses=[features], settings=["clusters", "seed"]
)
def members(run: Run) -> DataFrame:
    """Return every user's features and assigned persona cluster."""
    return personas.assign_user_clusters(
        as_points(features(run)), run.settings.clusters, run.settings.seed
    )
