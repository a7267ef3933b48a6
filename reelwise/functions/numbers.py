"""Numeric column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compare scores at nine decimal places so that floating-point summation order cannot affect ranks.
ROUNDING_SCALE = 1e9
# Two scores further apart than this cannot round to the same value.
TIE_MARGIN = 2 / ROUNDING_SCALE


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"IF(abs({name}) < double('inf'), {name}, NULL)")


def round_half_up(name: str) -> Column:
    """Round a column half up to nine decimal places.

    Double arithmetic is much faster than ``round``, which allocates a decimal for every row.
    Magnitudes of 4e6 or more have no precision at the tenth decimal place and are left unchanged.
    """
    return F.expr(
        f"IF(abs({name}) < 4e6, floor({name} * {ROUNDING_SCALE}D + 0.5D) / {ROUNDING_SCALE}D, {name})"
    )


def zero_if_null(name: str) -> Column:
    """Replace nulls with 0, preserving the column name."""
    return F.expr(f"coalesce({name}, 0) AS {name}")


def double_literal(value: float) -> str:
    """Format a value as a SQL double expression without losing precision."""
    return f"double('{float(value)!r}')"
