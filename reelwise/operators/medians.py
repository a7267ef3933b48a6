"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark's exact median holds a group's distinct values in memory; this many fit safely.
DIRECT_ROWS = 20_000


def exact_medians(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and column, with ``feature`` (the column name) and ``median_value``.

    A mergeable quantile sketch first bounds each median. Clamping the values to those bounds
    preserves the median while leaving only O(sqrt(n)) distinct values for the exact aggregate.
    Nulls are ignored. Group cardinality must be low, and ``df`` is scanned up to three times.
    """
    group_keys = [*group_cols, "feature"]
    unpivoted = df.unpivot(list(group_cols), list(columns), "feature", "value")
    unpivoted = unpivoted.filter("value IS NOT NULL")
    num_rows = df.count()
    if num_rows > DIRECT_ROWS:
        accuracy = max(isqrt(num_rows), 100)
        margin = 3 / accuracy
        bounds_expr = F.percentile_approx(
            "value", [0.5 - margin, 0.5 + margin], accuracy
        )
        bounds = unpivoted.groupBy(*group_keys).agg(bounds_expr.alias("bracket"))
        unpivoted = unpivoted.join(F.broadcast(bounds), group_keys).withColumn(
            "value", F.expr("least(greatest(value, bracket[0]), bracket[1])")
        )
    return unpivoted.groupBy(*group_keys).agg(F.median("value").alias("median_value"))
