"""Data quality checks for input defects that would silently change results.

Each check returns ``check_name, found`` rows for one table. Duplicates are aggregated first, so
the table is scanned once and a heavily duplicated row is shuffled only about once per task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.columns import DAY, ITEM, RATIO, USER

_NULL_USER_CHECK = {"null_user": f"{USER} IS NULL"}
_NULL_DAY_CHECK = {"null_day": f"{DAY} IS NULL"}
_VIEW_CHECKS = {
    **_NULL_USER_CHECK,
    **_NULL_DAY_CHECK,
    "null_item": f"{ITEM} IS NULL",
    "missing_ratio": f"{RATIO} IS NULL OR isnan({RATIO})",
    "ratio_out_of_range": f"NOT isnan({RATIO}) AND ({RATIO} < 0 OR {RATIO} > 1)",
}


def check_views(views: DataFrame, metadata: DataFrame) -> DataFrame:
    """Count duplicates, null ids and days, missing or out-of-range ratios, and unknown items."""
    per_item = (
        _deduplicate_with_counts(views)
        .groupBy(ITEM)
        .agg(*_build_check_aggregates(_VIEW_CHECKS))
    )
    known_items = metadata.select(ITEM).distinct().withColumn("known", F.lit(True))
    unknown_count = F.expr(f"IF({ITEM} IS NOT NULL AND known IS NULL, rows, 0)")
    counts = per_item.join(known_items, ITEM, "left").withColumn(
        "unknown_item", unknown_count
    )
    return _totals(counts.drop(ITEM, "known"))


def check_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Count duplicate rows, null users and null days."""
    return _totals(
        _deduplicate_with_counts(subscriptions).agg(
            *_build_check_aggregates(_NULL_USER_CHECK | _NULL_DAY_CHECK)
        )
    )


def check_app_opens(app_opens: DataFrame) -> DataFrame:
    """Count null users. Duplicates are expected because the table has no time column."""
    return _totals(
        app_opens.selectExpr("1L AS rows", f"bigint({USER} IS NULL) AS null_user")
    )


def check_catalogue(metadata: DataFrame) -> DataFrame:
    """Count duplicate rows and item ids with conflicting values."""
    has_conflict = F.expr("bigint(count(*) > 1) AS conflicting_ids")
    per_item = (
        _deduplicate_with_counts(metadata)
        .groupBy(ITEM)
        .agg(*_build_check_aggregates({}), has_conflict)
    )
    return _totals(per_item.drop(ITEM))


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def _build_check_aggregates(checks: Mapping[str, str]) -> list[Column]:
    check_exprs = [
        f"sum(IF({condition}, copies, 0)) AS {name}"
        for name, condition in checks.items()
    ]
    base_exprs = ["sum(copies) AS rows", "sum(copies - 1) AS repeated_rows"]
    return [F.expr(expr) for expr in base_exprs + check_exprs]


def _totals(counts: DataFrame) -> DataFrame:
    totals = counts.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in counts.columns)
    )
    return totals.unpivot([], counts.columns, "check_name", "found")
