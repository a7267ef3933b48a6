"""Find the latest day in the data, used as the reference date for recency calculations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.columns import DAY
from reelwise.errors import NoDatedRowsError
from reelwise.operators.stacking import union_by_name


def _aggregate_max_day(logs: tuple[DataFrame, ...]) -> DataFrame:
    return union_by_name(log.select(DAY) for log in logs).agg(F.max(DAY))


def newest_day(*logs: DataFrame) -> int | None:
    """Return the latest day across all logs, or None if no row is dated."""
    return _aggregate_max_day(logs).first()[0]


def latest_day_column(*logs: DataFrame) -> Column:
    """Return the equivalent of ``newest_day`` as a lazily evaluated scalar subquery."""
    return _aggregate_max_day(logs).scalar()


def require_day(day: int | None, log_names: str) -> int:
    """Return ``day``, or raise ``NoDatedRowsError`` naming the logs if it is None."""
    if day is None:
        raise NoDatedRowsError(f"cannot measure recency: no {DAY} in {log_names}")
    return day
