"""Detect credentials by matching known patterns and testing tokens for randomness.

Every long token is tested against the null hypothesis that it is random, so a discovery is a token
shown to be *not* random. The Benjamini-Hochberg procedure controls the false discovery rate (FDR):
the fraction of real keys among these dismissed tokens. It runs over the whole corpus, stratified by
encoding and length bucket because the tests have much more power on long tokens than on short ones.
All remaining tokens are reported.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.llm import randomness, spans
from reelwise.llm.expressions import let
from reelwise.sources.sinks import saved

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
# Patterns that are reported regardless of the randomness tests.
BASE_PATTERNS = {
    "assign": _ASSIGNMENT_PATTERN,
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
RANDOM_KIND = "random"
_MIN_ASSIGNED_CHARS = 6
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
# A key embedded in a path or identifier may itself contain either pair of separators, or neither.
_PIECE_CHARACTERS = ("[A-Za-z0-9+/]", "[A-Za-z0-9_-]", "[A-Za-z0-9]")
# P-values are bucketed into log-scale levels: level k holds those just under 10 ** (-k / 20).
_LEVELS_PER_DECADE = 20
_MIN_P_VALUE = 1e-20


def scan_secrets(
    docs: DataFrame, min_length: int = 20, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Return each row's ``doc_id`` and the secret ``spans`` in its full ``text``, in text order.

    A span has ``kind, start, end, base, encoding, p_value``; the last two are null for base
    patterns. Tokens and their pieces split on ``+/_-`` are tested if they match an encoding and
    have at least ``min_length`` characters. Those nested in another span are not reported again.

    Null or empty text has no spans. Every input row gives one output row, including duplicates and
    rows with a null id, but identical tokens count as one hypothesis and get the same result. Other
    columns are ignored, and empty input gives empty output.
    """
    candidates, thresholds = _scan_candidates(docs, min_length, false_discovery_rate)
    return candidates.select(
        "doc_id",
        _select_secret_spans(F.col("known"), F.col("tokens"), thresholds).alias(
            "spans"
        ),
    )


def redact_secrets(
    docs: DataFrame, min_length: int = 20, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Add ``spans`` as in ``scan_secrets``, and a ``redacted`` text with those spans masked.

    Texts are read twice, first to compute corpus thresholds, and never shuffled. Null or empty text
    is returned unchanged, duplicate rows are preserved, and empty input gives empty output. Other
    columns pass through, including nulls; existing ``spans`` and ``redacted`` are overwritten.
    """
    _, thresholds = _scan_candidates(docs, min_length, false_discovery_rate)
    text = F.col("text")
    secret_spans = _select_secret_spans(
        _match_known_patterns(text),
        _score_token_randomness(text, min_length),
        thresholds,
    )
    return docs.withColumn("spans", secret_spans).withColumn(
        "redacted", spans.redact(text, F.col("spans"))
    )


def _scan_candidates(
    docs: DataFrame, min_length: int, fdr: float
) -> tuple[DataFrame, Column]:
    """Return each row's ``known`` matches and scored ``tokens``, plus the corpus FDR thresholds."""
    if min_length < 3:
        raise ValueError("min_length must be at least 3")
    text = F.col("text")
    known_spans = _match_known_patterns(text)
    tokens = _score_token_randomness(text, min_length)
    candidates = saved(
        docs.select("doc_id", known_spans.alias("known"), tokens.alias("tokens"))
    )
    return candidates, _compute_fdr_thresholds(
        candidates.select(F.inline("tokens")), fdr
    )


def _select_secret_spans(
    known_spans: Column, tokens: Column, thresholds: Column
) -> Column:
    def looks_random(token: Column) -> Column:
        return F.coalesce(
            token["level"] < F.try_element_at(thresholds, token["stratum"]), F.lit(True)
        )

    return spans.drop_nested_spans(
        F.concat(known_spans, F.filter(tokens, looks_random)["span"])
    )


def _match_known_patterns(text: Column) -> Column:
    return F.concat(*(_match_base_pattern(text, kind) for kind in BASE_PATTERNS))


def _build_span(kind: str, match: Column, encoding: Column, p_value: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        F.lit(kind in BASE_PATTERNS).alias("base"),
        encoding.cast("string").alias("encoding"),
        p_value.cast("double").alias("p_value"),
    )


def _match_base_pattern(text: Column, kind: str) -> Column:
    def has_min_value_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_CHARS
        )

    matches = spans.find_matches(text, BASE_PATTERNS[kind])
    if kind == "assign":
        matches = F.filter(matches, has_min_value_length)
    return F.transform(
        matches, lambda match: _build_span(kind, match, F.lit(None), F.lit(None))
    )


def _score_token_randomness(text: Column, min_length: int) -> Column:
    """Score candidate tokens and their pieces, returning ``span, digest, stratum, level``."""

    def with_encoding(match: Column) -> Column:
        token = F.rtrim(match["value"], F.lit("="))
        encoding = randomness.infer_encoding(token)
        return F.struct(
            match.alias("match"), token.alias("token"), encoding.alias("encoding")
        )

    def score_candidate(candidate: Column) -> Column:
        token = candidate["token"]
        encoding_name = candidate["encoding"]["name"]
        length_bucket = F.floor(2 * F.log2(F.length(token)))
        return let(
            randomness.combined_p_value(token, candidate["encoding"]),
            lambda p_value: F.struct(
                _build_span(
                    RANDOM_KIND, candidate["match"], encoding_name, p_value
                ).alias("span"),
                F.xxhash64(token).alias("digest"),
                F.concat_ws(":", encoding_name, length_bucket).alias("stratum"),
                _p_value_to_level(p_value).alias("level"),
            ),
        )

    tokens = _find_long_runs(text, _TOKEN_CHARACTER, min_length, F.lit(0))
    pieces = F.flatten(F.transform(tokens, lambda token: _pieces(token, min_length)))
    return F.transform(F.transform(pieces, with_encoding), score_candidate)


def _pieces(token: Column, min_length: int) -> Column:
    """Return the maximal substrings matching an encoding, including the whole token if it does."""
    matches = (
        _find_long_runs(token["value"], char_class, min_length, token["start"])
        for char_class in _PIECE_CHARACTERS
    )
    # Deduplicate by sorting; array_distinct would compare all pairs of structs.
    distinct_matches = let(
        F.sort_array(F.concat(*matches)),
        lambda sorted_matches: F.filter(
            sorted_matches,
            lambda match, i: ~match.eqNullSafe(F.get(sorted_matches, i - 1)),
        ),
    )
    return F.when(token["value"].rlike("[+/_-]"), distinct_matches).otherwise(
        F.array(token)
    )


def _find_long_runs(
    text: Column, char_class: str, min_length: int, offset: Column
) -> Column:
    """Find ``char_class`` runs with their padding as ``start, end, value``, shifted by ``offset``."""

    def apply_offset(match: Column) -> Column:
        bounds = ((match[field] + offset).alias(field) for field in ("start", "end"))
        return F.struct(*bounds, match["value"].alias("value"))

    pattern = f"(?<!{char_class}){char_class}{{{min_length},}}+={{0,2}}"
    return F.transform(spans.find_matches(text, pattern), apply_offset)


def _p_value_to_level(p_value: Column) -> Column:
    return F.floor(
        -_LEVELS_PER_DECADE * F.log10(F.greatest(p_value, F.lit(_MIN_P_VALUE)))
    )


def _compute_fdr_thresholds(tokens: DataFrame, fdr: float) -> Column:
    """Map each stratum to the minimum level at which its tokens are classified as non-random.

    The step-up procedure runs on a histogram, with a few hundred rows per stratum at any scale.
    """
    histogram = tokens.groupBy("stratum", "level").agg(
        F.count_distinct("digest").alias("n")
    )
    stratum_window = Window.partitionBy("stratum")
    rank_fraction = F.sum("n").over(stratum_window.orderBy(F.desc("level"))) / F.sum(
        "n"
    ).over(stratum_window)
    max_p_value = F.pow(10.0, -F.col("level") / _LEVELS_PER_DECADE)
    significant = histogram.withColumn(
        "passes", max_p_value <= fdr * rank_fraction
    ).filter("passes")
    thresholds = dict(significant.groupBy("stratum").agg(F.min("level")).collect())
    strata = F.lit(list(thresholds))
    levels = F.lit(list(thresholds.values()))
    return F.map_from_arrays(strata.cast("array<string>"), levels.cast("array<long>"))
