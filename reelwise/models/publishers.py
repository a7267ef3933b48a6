"""Collaborative filtering recommendations and coverage for each publisher's active subscribers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.columns import PUBLISHER, RANK, USER
from reelwise.functions.numbers import zero_if_null
from reelwise.models.scoring import pivot_top_two
from reelwise.operators.stacking import union_by_name
from reelwise.session import materialize


def get_subscriber_recommendations(
    active_subs: DataFrame, recs: DataFrame
) -> DataFrame:
    """Return the top two recommendations for each subscriber who has at least two."""
    subscriber_recs = active_subs.join(materialize(pivot_top_two(recs)), USER)
    return subscriber_recs.select(PUBLISHER, USER, "rec1", "rec2")


def count_subscriber_cohorts(
    publishers: DataFrame, active_subs: DataFrame, strengths: DataFrame, recs: DataFrame
) -> DataFrame:
    """Count subscribers per publisher: total, with history, and with two recommendations."""
    flags = union_by_name(
        [
            strengths.select(USER),
            recs.filter(f"{RANK} = 2").selectExpr(USER, "true AS served"),
        ]
    )
    known_users = materialize(
        flags.groupBy(USER).agg(F.count("served").alias("served"))
    )
    counts = (
        active_subs.join(known_users, USER, "left")
        .groupBy(PUBLISHER)
        .agg(
            F.count("*").alias("subscribers"),
            F.count("served").alias("with_history"),
            F.sum("served").alias("with_two_recs"),
        )
    )
    return (
        publishers.join(counts, PUBLISHER, "left")
        .select(PUBLISHER, "publisher_name", *map(zero_if_null, counts.columns[1:]))
        .withColumn("served_share", F.try_divide("with_two_recs", "subscribers"))
    )
