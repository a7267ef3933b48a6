"""Text and array column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often it is referenced.

    Spark re-evaluates an expression inside a lambda for every element. Binding it also avoids a
    temporary column, whose name could collide with one of the caller's columns.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls with the empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, returning an empty array for null."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def shingles(tokens: Column, size: int) -> Column:
    """Return space-joined shingles of ``size`` words. A regex is faster than a per-word lambda."""
    pattern = " ".join(["[^ ]++"] * size)
    return F.regexp_extract_all(
        F.concat_ws(" ", tokens), F.lit(f"\\G(?=({pattern}))[^ ]++ ?"), 1
    )


def total(values: Column) -> Column:
    """Return the sum of an array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with the associative function ``combine``.

    Doubling the stride at each step takes O(n log n) work; appending to an array would take O(n^2).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    def scan(bound_values: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(bound_values), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), bound_values, scan_step)

    return let(values, scan)
