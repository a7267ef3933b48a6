"""Matrix factorisation of the implicit strengths, as an alternative to item neighbours."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame

from reelwise.columns import ITEM, LIST_COLUMNS, STRENGTH, USER
from reelwise.functions.numbers import round_half_up
from reelwise.operators.dot_search import top_dot_products, whiten
from reelwise.operators.ranking import with_global_index
from reelwise.session import run_concurrently

NUM_FACTORS = 32
ITERATIONS = 6
REGULARIZATION = 1.0
# ALS alpha: the extra confidence given to a qualified view over an unobserved interaction.
CONFIDENCE = 20.0
_IDS_PER_BLOCK = 250_000


def fit_als_factors(strengths: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Fit implicit-feedback ALS and return a factor ``vector`` for every user and every item."""
    spark = strengths.sparkSession
    (users, user_count), (items, item_count) = run_concurrently(
        spark,
        lambda: with_global_index(strengths.select(USER).distinct(), [USER], "user"),
        lambda: with_global_index(strengths.select(ITEM).distinct(), [ITEM], "item"),
    )
    if not user_count:
        null_vector = "CAST(NULL AS array<double>) AS vector"
        return users.selectExpr(USER, null_vector), items.selectExpr(ITEM, null_vector)

    parallelism = spark.sparkContext.defaultParallelism
    model = ALS(
        rank=NUM_FACTORS,
        maxIter=ITERATIONS,
        regParam=REGULARIZATION,
        alpha=CONFIDENCE,
        implicitPrefs=True,
        ratingCol=STRENGTH,
        numUserBlocks=max(parallelism, user_count // _IDS_PER_BLOCK),
        numItemBlocks=max(parallelism, item_count // _IDS_PER_BLOCK),
        seed=seed,
    ).fit(strengths.join(users, USER).join(items, ITEM))

    def restore_ids(factors: DataFrame, id_mapping: DataFrame) -> DataFrame:
        id_col, index_col = id_mapping.columns
        vectors = factors.selectExpr(
            f"id AS {index_col}", "CAST(features AS array<double>) AS vector"
        )
        return id_mapping.join(vectors, index_col).select(id_col, "vector")

    return restore_ids(model.userFactors, users), restore_ids(model.itemFactors, items)


def recommend(
    users: DataFrame, items: DataFrame, strengths: DataFrame, k: int
) -> DataFrame:
    """Return each user's top ``k`` items by dot product, excluding their items in ``strengths``."""
    queries = users.withColumnRenamed(USER, "query")
    items = items.withColumnRenamed(ITEM, "item")
    excluded_pairs = strengths.selectExpr(f"{USER} AS query", f"{ITEM} AS item")
    matches = top_dot_products(*whiten(queries, items, NUM_FACTORS), k, excluded_pairs)
    return matches.select("query", "rank", "item", round_half_up("score")).toDF(
        *LIST_COLUMNS
    )
