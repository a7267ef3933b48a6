"""Compute historical daily trending lists without scoring every item on every day.

An item's score only decays between view days, so it is computed once per view day. All scores
decay at the same rate, which gives a lower bound on each day's top k: the decayed k-th highest
score among the items viewed on that day or on an earlier one. Only the few scores that reach such
a threshold are carried forward to later days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.columns import DAY, ITEM, SCORE
from reelwise.functions.engagement import time_decay_weight
from reelwise.functions.numbers import TIE_MARGIN
from reelwise.models.trending import count_daily_views
from reelwise.operators.ranking import score_desc_order, top_k
from reelwise.session import materialize
from reelwise.sources.sinks import literal_frame

# Weights grow exponentially with the day, so they are reset every epoch to avoid overflow.
_EPOCH_HALF_LIVES = 256
# After this many half-lives, a view's weight is too small to change a double of 1 or more.
_LOOKBACK_HALF_LIVES = 128


def compute_daily_top_k(
    qualified_views: DataFrame, half_life_days: float, k: int
) -> DataFrame:
    """Return ``as_of_day, trend_rank, content_id, score`` rows for every day with views."""
    daily_counts = count_daily_views(qualified_views.dropna(subset=[DAY]))
    view_day_scores = materialize(
        _compute_view_day_scores(daily_counts, half_life_days)
    )
    thresholds = F.broadcast(
        _compute_daily_thresholds(view_day_scores, half_life_days, k)
    )

    start_days = thresholds.selectExpr(
        f"as_of_day AS {DAY}", "place AS first", "last", "entry_bar"
    )
    end_days = thresholds.selectExpr("as_of_day AS next_day", "place AS following")
    candidates = (
        view_day_scores.join(start_days, DAY)
        .filter(f"{SCORE} >= entry_bar")
        .join(end_days, "next_day", "left")
        .withColumn(
            "place", F.expr("explode(sequence(first, coalesce(following - 1, last)))")
        )
        .join(thresholds.select("place", "as_of_day", "bar"), "place")
        .withColumn(
            SCORE, F.col(SCORE) * time_decay_weight(F.col("as_of_day"), half_life_days)
        )
        .filter(f"{SCORE} >= bar")
    )
    ranked = top_k(
        candidates, ["as_of_day"], score_desc_order(SCORE, ITEM), k, "trend_rank"
    )
    return ranked.select("as_of_day", "trend_rank", ITEM, SCORE)


def _compute_view_day_scores(
    daily_counts: DataFrame, half_life_days: float
) -> DataFrame:
    """Compute each item's end-of-day score per view day, with its next view day as ``next_day``."""
    half_lives = F.col(DAY) / half_life_days
    view_epoch = F.floor(half_lives / _EPOCH_HALF_LIVES)
    epochs = F.sequence(
        view_epoch, F.floor((half_lives + _LOOKBACK_HALF_LIVES) / _EPOCH_HALF_LIVES)
    )
    weight = F.pow(2.0, half_lives - F.col("epoch") * _EPOCH_HALF_LIVES)
    running_sum = F.sum(F.col("views") * weight).over(
        Window.partitionBy(ITEM, "epoch").orderBy(DAY)
    )
    return (
        daily_counts.withColumn(
            "next_day", F.lead(DAY).over(Window.partitionBy(ITEM).orderBy(DAY))
        )
        .withColumn("epoch", F.explode(epochs))
        .withColumn(SCORE, running_sum / weight)
        .filter(F.col("epoch") == view_epoch)
        .select(ITEM, DAY, "next_day", SCORE)
    )


def _compute_daily_thresholds(
    view_day_scores: DataFrame, half_life_days: float, k: int
) -> DataFrame:
    """Return each day's index (``place``), the ``last`` index and two pruning thresholds.

    A score below ``bar`` cannot make the day's top k, even on a tie. A score that starts the day
    below ``entry_bar`` also stays below the thresholds of all later days.
    """
    daily_top_k = top_k(view_day_scores, [DAY], [F.desc(SCORE), ITEM], k)
    kth_scores = daily_top_k.groupBy(DAY).agg(
        F.expr(f"IF(count(*) = {k}, min({SCORE}), 0D)")
    )
    rows = sorted(kth_scores.collect())
    days = [day for day, _ in rows]
    decay_factors = [
        0.5 ** ((next_day - day) / half_life_days)
        for day, next_day in zip(days, days[1:])
    ]

    thresholds = [score for _, score in rows]
    for i, factor in enumerate(decay_factors):
        thresholds[i + 1] = max(thresholds[i + 1], thresholds[i] * factor)
    thresholds = [
        max(threshold * (1 - TIE_MARGIN) - TIE_MARGIN, 0.0) for threshold in thresholds
    ]
    entry_thresholds = list(thresholds)
    for i, factor in reversed(list(enumerate(decay_factors))):
        if entry_thresholds[i] * factor >= entry_thresholds[i + 1]:
            entry_thresholds[i] = entry_thresholds[i + 1] / factor if factor else 0.0

    return literal_frame(
        view_day_scores.sparkSession,
        zip(days, range(len(days)), thresholds, entry_thresholds),
        "as_of_day int, place int, bar double, entry_bar double",
    ).withColumn("last", F.lit(len(days) - 1))
