"""Column expressions for view events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwise.columns import DAY, ITEM, RATIO, USER


def is_qualified_view(threshold: float) -> Column:
    """Check that the watch ratio meets the threshold. Excludes NaN, which Spark orders highest."""
    return (F.col(RATIO) >= threshold) & ~F.isnan(RATIO)


def has_user_and_item_ids() -> Column:
    """Check that the user and item IDs are both non-null."""
    return F.expr(f"{USER} IS NOT NULL AND {ITEM} IS NOT NULL")


def time_decay_weight(
    as_of_day: Column, half_life_days: float | Column, day_col: str = DAY
) -> Column:
    """Return the exponential decay weight of ``day_col`` at ``as_of_day``; 0 if either is null."""
    age_days = as_of_day.cast("double") - F.col(day_col)
    return F.coalesce(F.pow(0.5, age_days / half_life_days), F.lit(0.0))
