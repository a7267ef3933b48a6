"""Target users and item exclusions for each of the three recommenders.

|               | users                       | excluded items        | ``is_warm``         |
| collaborative | with a qualified train view | qualified in train    | also in test        |
| content       | as above, and also in test  | any seen in train     | always              |
| trending      | all test users              | any seen in train     | has any train view  |
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.columns import LIST_COLUMNS, STRENGTH, USER
from reelwise.models import interactions, scoring, trending


def recommend_collaborative(
    strengths: DataFrame, neighbors: DataFrame, cohorts: DataFrame, k: int
) -> DataFrame:
    """Recommend from audience neighbours, weighting each history item by its strength."""
    warm_flags = cohorts.filter("has_history").selectExpr(USER, "is_cf_warm AS is_warm")
    return scoring.recommend(strengths, neighbors, k).join(warm_flags, USER, "left")


def get_warm_user_histories(
    train: DataFrame, cohorts: DataFrame, threshold: float
) -> DataFrame:
    """Return every item each test user saw in the train split, with its strength (possibly 0)."""
    warm_users = cohorts.filter("cohort = 'warm'").select(USER)
    return interactions.compute_seen_strengths(train, threshold, warm_users)


def recommend_content_based(
    histories: DataFrame, neighbors: DataFrame, k: int
) -> DataFrame:
    """Recommend from content neighbours, weighting all qualified history items equally."""
    binarized = histories.withColumn(STRENGTH, F.least(STRENGTH, F.lit(1)))
    return scoring.recommend(binarized, neighbors, k)


def recommend_trending(
    pool: DataFrame, histories: DataFrame, cohorts: DataFrame, k: int
) -> DataFrame:
    """Recommend from the trending pool for all test users, including cold-start users."""
    users = cohorts.filter("cohort != 'train_only'").selectExpr(
        USER, "cohort = 'warm' AS is_warm"
    )
    return trending.top_k_unseen(users, pool, histories, k).select(
        *LIST_COLUMNS, "is_warm"
    )
