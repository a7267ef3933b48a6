"""Clean and deduplicate the catalogue to one row per item, and merge later changes into it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.columns import ITEM
from reelwise.functions.numbers import finite_or_null
from reelwise.operators.medians import exact_medians
from reelwise.operators.ranking import top_k
from reelwise.operators.stacking import union_by_name

UNKNOWN = "unknown"
CATEGORY_COLUMNS = ("studio", "genre_id", "language_code")
LENGTH_COLUMNS = ("minutes", "duration_seconds")
ATTRIBUTE_COLUMNS = (
    "studio",
    "title",
    "genre_id",
    "minutes",
    "language_code",
    "duration_seconds",
)


def deduplicate_items(metadata: DataFrame) -> DataFrame:
    """Keep the first row per id in ascending attribute order. NaN and infinities count as null."""
    order = [F.asc_nulls_last(name) for name in ATTRIBUTE_COLUMNS]
    return top_k(_with_finite_lengths(metadata), [ITEM], order, 1).select(
        ITEM, *ATTRIBUTE_COLUMNS
    )


def compute_length_medians(items: DataFrame) -> dict[str, float]:
    """Return the exact median of each length column, or 0 if it has no values."""
    return dict.fromkeys(LENGTH_COLUMNS, 0.0) | dict(
        exact_medians(items, LENGTH_COLUMNS).collect()
    )


def fill_missing_text(items: DataFrame) -> DataFrame:
    """Fill null text values with 'unknown'. Other values, including empty strings, are unchanged."""
    return items.fillna(UNKNOWN, ["title", *CATEGORY_COLUMNS])


def impute_missing_values(items: DataFrame, medians: Mapping[str, float]) -> DataFrame:
    """Fill missing text with 'unknown' and missing lengths with the given medians."""
    return fill_missing_text(items).fillna(dict(medians))


def to_ledger(items: DataFrame) -> DataFrame:
    """Convert the catalogue to an initial ledger that changes can be merged into.

    A ledger keeps the latest change per id, including tombstones for removed items. This prevents
    a late-arriving older change from overwriting a newer one.
    """
    return items.selectExpr(
        "*",
        "bigint(NULL) AS change_id",
        "CAST(NULL AS timestamp_ntz) AS changed_at",
        "false AS is_removed",
    )


def merge_changes(*logs: DataFrame) -> DataFrame:
    """Merge ledgers and change logs into one ledger. Input order and duplicates have no effect."""
    latest_first = [F.desc_nulls_last("changed_at"), F.desc("change_id")]
    return top_k(_with_finite_lengths(union_by_name(logs)), [ITEM], latest_first, 1)


def get_active_items(ledger: DataFrame) -> DataFrame:
    """Return the ledger's items that are not removed, with the id of their latest change."""
    return ledger.filter("NOT is_removed").selectExpr(
        ITEM, *ATTRIBUTE_COLUMNS, "change_id AS last_change_id"
    )


def _with_finite_lengths(df: DataFrame) -> DataFrame:
    return df.withColumns({name: finite_or_null(name) for name in LENGTH_COLUMNS})
