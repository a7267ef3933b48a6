"""Explain why an item was recommended, and why some items are never recommended."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.columns import (
    ITEM,
    LIST_COLUMNS,
    NEIGHBOR,
    RANK,
    SIMILARITY,
    STRENGTH,
    USER,
)
from reelwise.functions.engagement import has_user_and_item_ids, is_qualified_view
from reelwise.functions.numbers import round_half_up
from reelwise.models.content_similarity import decompose_similarity
from reelwise.models.scoring import get_recommendation_sources
from reelwise.models.votes import SOURCE
from reelwise.operators.ranking import score_desc_order, rank_within
from reelwise.operators.stacking import union_by_name
from reelwise.session import materialize


def compute_item_contributions(
    recommendations: DataFrame, strengths: DataFrame, neighbors: DataFrame
) -> DataFrame:
    """Rank the watched items behind each collaborative recommendation by descending contribution."""
    sources = get_recommendation_sources(
        recommendations, strengths, neighbors
    ).withColumn("contribution", F.col(SIMILARITY) * F.col(STRENGTH))
    order = score_desc_order("contribution", SOURCE)
    return rank_within(materialize(sources), [USER, ITEM], order, "source_rank").select(
        USER, RANK, ITEM, "source_rank", SOURCE, STRENGTH, SIMILARITY, "contribution"
    )


def decompose_content_scores(
    recommendations: DataFrame,
    history: DataFrame,
    neighbors: DataFrame,
    vectors: DataFrame,
) -> DataFrame:
    """Split each content recommendation's score by feature type and add its most similar source."""
    sources = materialize(
        get_recommendation_sources(recommendations, history, neighbors)
    )
    sort_key = F.struct(-round_half_up(SIMILARITY), SOURCE)
    components = (
        decompose_similarity(sources, vectors, SOURCE)
        .groupBy(USER, RANK)
        .agg(
            F.count("*").alias("sources"),
            F.sum("title_part").alias("title_score"),
            F.sum("category_part").alias("category_score"),
            F.sum("length_part").alias("length_score"),
            F.min_by(SOURCE, sort_key).alias("best_source_id"),
        )
    )
    return recommendations.select(*LIST_COLUMNS).join(components, [USER, RANK])


def find_unreachable_items(
    metadata: DataFrame,
    neighbors: DataFrame,
    train: DataFrame,
    test: DataFrame,
    threshold: float,
) -> DataFrame:
    """Find catalogue items in no neighbour list, with the reason and their missed test demand."""
    is_qualified = is_qualified_view(threshold)
    train = train.filter(has_user_and_item_ids())
    test = test.filter(has_user_and_item_ids())
    flags = union_by_name(
        [
            metadata.selectExpr(ITEM, "true AS listed"),
            neighbors.selectExpr(f"{NEIGHBOR} AS {ITEM}", "true AS reachable"),
            neighbors.selectExpr(ITEM, "true AS has_neighbors"),
            train.select(
                ITEM, F.lit(True).alias("viewed"), is_qualified.alias("liked")
            ),
            test.filter(is_qualified).selectExpr(ITEM, "true AS demanded"),
        ]
    )
    counts = flags.groupBy(ITEM).agg(
        *(F.count_if(name).alias(name) for name in flags.columns[1:])
    )
    reason = """CASE WHEN viewed = 0 THEN 'never_viewed' WHEN liked = 0 THEN 'never_qualified'
        WHEN has_neighbors = 0 THEN 'no_shared_viewers' ELSE 'outranked' END"""
    return counts.filter("listed > 0 AND reachable = 0").selectExpr(
        ITEM,
        f"{reason} AS reason",
        "viewed AS train_view_count",
        "demanded AS qualified_test_count",
    )
