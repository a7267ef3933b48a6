"""Text spans represented as arrays of structs, with code point offsets and exclusive ends.

All operations are row-local and run in time roughly linear in the text length and span count.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwise.llm.expressions import let, prefix_scan

CONTEXT_CHARS = 40


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``start, end, value, before, after``.

    ``before`` and ``after`` hold the surrounding context, truncated at the adjacent match. The
    pattern must not match the empty string. Null text has no matches.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        end_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(end_deltas, lambda left, right: left + right),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: F.when(
            F.size(values) > 0,
            let(F.split(text, pattern), lambda gaps: build_spans(values, gaps)),
        ).otherwise(F.array()),
    )


def sort_spans(spans: Column, *keys) -> Column:
    """Sort spans by the given key functions."""

    def with_sort_keys(span: Column) -> Column:
        key_cols = (key(span).alias(f"key{i}") for i, key in enumerate(keys))
        return F.struct(*key_cols, span.alias("span"))

    return F.transform(
        F.sort_array(F.transform(spans, with_sort_keys)), lambda entry: entry["span"]
    )


def drop_nested_spans(spans: Column) -> Column:
    """Return spans in text order, dropping those nested in another span unless marked ``base``."""

    def prune(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans, lambda span, i: span["base"] | (span["end"] > max_ends[i])
        )

    sorted_spans = sort_spans(
        spans, lambda s: s["start"], lambda s: -s["end"], lambda s: ~s["base"]
    )
    return let(
        sorted_spans,
        lambda bound_spans: let(
            _running_max_end(bound_spans), lambda max_ends: prune(bound_spans, max_ends)
        ),
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    parts = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(parts, ",")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``; overlapping spans share the first span's placeholder."""

    def mask_spans(chars: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            char_slice = F.transform(F.sequence(start, end - 1), lambda i: chars[i])
            return F.when(start < end, F.array_join(char_slice, "")).otherwise("")

        segments = F.transform(
            sorted_spans,
            lambda span, i: F.when(
                span["start"] >= max_ends[i],
                F.format_string(
                    "%s[%s]",
                    slice_text(max_ends[i], span["start"]),
                    F.upper(span["kind"]),
                ),
            ),
        )
        return F.concat_ws(
            "", segments, slice_text(F.element_at(max_ends, -1), F.size(chars))
        )

    redacted = let(
        F.split(text, ""),
        lambda chars: let(
            sort_spans(spans, lambda span: span["start"], lambda span: -span["end"]),
            lambda sorted_spans: let(
                _running_max_end(sorted_spans),
                lambda max_ends: mask_spans(chars, sorted_spans, max_ends),
            ),
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _running_max_end(sorted_spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, then the overall maximum."""
    ends = F.transform(sorted_spans, lambda span: span["end"])
    return prefix_scan(F.array_prepend(ends, 0), F.greatest)
