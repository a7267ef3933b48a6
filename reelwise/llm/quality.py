"""Quality rules, run as a cascade that short-circuits at the first rule a document fails.

Each rule's cost and rejections are profiled on a sample. Rules are then ordered by rejection rate
per unit cost and compiled into one CASE expression. The order never affects which documents pass.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.expressions import let, null_to_empty, shingles, words


@dataclass
class TextMetrics:
    """Text metrics available to quality rules. Each metric is evaluated lazily."""

    text: Column
    words: Column

    def count(self, pattern: str) -> Column:
        """Count the matches of a regular expression."""
        return F.regexp_count(self.text, F.lit(pattern)).cast("long")

    @cached_property
    def n_words(self) -> Column:
        """Number of words, delimited by ASCII whitespace."""
        return F.size(self.words).cast("long")

    @cached_property
    def word_chars(self) -> Column:
        """Total length of all words, in code points."""
        return F.length(F.concat_ws("", self.words)).cast("long")

    @cached_property
    def n_symbols(self) -> Column:
        """Number of characters that are typical of markup and spam."""
        return self.count("[#*$%&|<>]")

    @cached_property
    def lines(self) -> Column:
        """Non-blank lines of the text."""
        return F.filter(F.split(self.text, "\n"), lambda line: line.rlike(r"\S"))

    @cached_property
    def n_dup_lines(self) -> Column:
        """Number of non-blank lines that duplicate an earlier line."""
        n_duplicates = let(
            self.lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
        )
        return n_duplicates.cast("long")

    @cached_property
    def n_repeat_words(self) -> Column:
        """Number of words covered by a word trigram that occurs more than once."""
        return let(
            shingles(self.words, 3),
            lambda trigrams: _count_repeated_positions(trigrams, 3),
        )

    def share_of_lines(self, predicate: Callable[[Column], Column]) -> Column:
        """Return the fraction of non-blank lines matching ``predicate``; null for blank text."""
        return let(
            self.lines,
            lambda lines: F.try_divide(
                F.size(F.filter(lines, predicate)), F.size(lines)
            ),
        )


@dataclass(frozen=True)
class QualityRule:
    """A named rejection predicate. A text passes if ``rejects`` evaluates to false or null."""

    name: str
    rejects: Callable[[TextMetrics], Column]


@dataclass(frozen=True)
class CascadeStep:
    """A rule in a cascade, with the estimated cost and rejection rate used to order it."""

    rule: QualityRule
    nanoseconds: float
    rejected_share: float


def _is_bullet(line: Column) -> Column:
    return line.rlike(r"^\s*[-*•]\s")


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _is_garbled(doc: TextMetrics) -> Column:
    replacement_char = "\N{REPLACEMENT CHARACTER}"
    return doc.text.contains(replacement_char) & (
        100 * doc.count(replacement_char) > F.length(doc.text)
    )


BASE_RULES = (
    QualityRule("too_short", lambda doc: doc.n_words < 50),
    QualityRule("repeated_phrases", lambda doc: 2 * doc.n_repeat_words > doc.n_words),
)
# Thresholds modelled on the Gopher and C4 quality filters, without their English word lists.
STYLE_RULES = (
    QualityRule(
        "word_length",
        lambda doc: ~F.try_divide(doc.word_chars, doc.n_words).between(3, 10),
    ),
    QualityRule("symbols", lambda doc: 10 * doc.n_symbols > doc.n_words),
    QualityRule(
        "few_letters",
        lambda doc: 5 * doc.count(r"(?<!\S)[^\s\p{L}]++(?!\S)") > doc.n_words,
    ),
    QualityRule("repeated_lines", lambda doc: 2 * doc.n_dup_lines > F.size(doc.lines)),
    QualityRule("bullet_lines", lambda doc: doc.share_of_lines(_is_bullet) > 0.9),
    QualityRule(
        "cut_off_lines", lambda doc: doc.share_of_lines(_ends_with_ellipsis) > 0.3
    ),
    QualityRule("shouting", lambda doc: 2 * doc.count(r"\p{Lu}") > F.length(doc.text)),
    QualityRule("broken_encoding", _is_garbled),
    QualityRule("placeholder", lambda doc: F.lower(doc.text).contains("lorem ipsum")),
)
RULES = BASE_RULES + STYLE_RULES


def make_blocklist_rule(
    name: str, blocklist: Iterable[str], max_matches: int = 0
) -> QualityRule:
    """Build a rule rejecting texts with over ``max_matches`` case-insensitive blocklist matches."""
    pattern = "|".join(rf"\Q{word}\E" for word in blocklist) or "(?!)"
    return QualityRule(
        name, lambda doc: doc.count(rf"(?iU)\b(?:{pattern})\b") > max_matches
    )


def evaluate_with_metrics(
    text: Column | str,
    build_expr: Callable[[TextMetrics], Column],
    precompute: Sequence[str] = (),
) -> Column:
    """Build an expression over the metrics of a text, treating null text as empty.

    The words and the metrics named in ``precompute`` are computed once and reused.
    """
    doc = TextMetrics(null_to_empty(text), words(text))

    def bind_metrics(names: Sequence[str]) -> Column:
        def bind_remaining(value: Column) -> Column:
            setattr(doc, names[0], value)
            return bind_metrics(names[1:])

        return let(getattr(doc, names[0]), bind_remaining) if names else build_expr(doc)

    return bind_metrics(["words", *precompute])


def plan_cascade(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, sample_rows: int = 2_000
) -> list[CascadeStep]:
    """Order rules by rejection rate per unit cost, using about ``sample_rows`` random documents.

    A rule's cost is its median time per document. Its rejection rate is conditional on passing the
    earlier rules, so if two rules reject the same documents, one is deprioritised. The input order
    is preserved for ties and for an empty table.
    """
    if not rules:
        return []
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = docs.select("text").sample(fraction, seed=0)
    profiles = [
        row[0]
        for row in sample.select(
            evaluate_with_metrics("text", _profile_rules(rules))
        ).collect()
    ]
    outcomes = Counter(
        tuple(result.rejected for result in profile[1:]) for profile in profiles
    )
    costs = {}
    for index in range(len(rules)):
        durations = sorted(
            profile[index + 1].clock - profile[index].clock for profile in profiles
        ) or [1]
        costs[index] = max(durations[len(durations) // 2], 1)

    steps = []
    while costs:
        # Laplace smoothing lets rules with no rejections in the sample still be ranked.
        rejection_rates = {
            index: (sum(n for outcome, n in outcomes.items() if outcome[index]) + 1)
            / (outcomes.total() + 2)
            for index in costs
        }
        best = max(costs, key=lambda index: rejection_rates[index] / costs[index])
        steps.append(CascadeStep(rules[best], costs.pop(best), rejection_rates[best]))
        outcomes = Counter(
            {outcome: n for outcome, n in outcomes.items() if not outcome[best]}
        )
    return steps


def first_failed_rule(doc: TextMetrics, cascade: Sequence[CascadeStep]) -> Column:
    """Return the name of the first rule the text fails, or null. Later rules are not evaluated."""
    case_expr = F.when(F.lit(False), F.lit(""))
    for step in cascade:
        case_expr = case_expr.when(step.rule.rejects(doc), step.rule.name)
    return case_expr


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, sample_rows: int = 2_000
) -> DataFrame:
    """Add a ``kept`` flag and a ``rejected_by`` column naming the first failed rule.

    If a text fails several rules, the one reported depends on the profiled order. Null and empty
    texts both count as too short; long texts are not truncated. Rows are evaluated independently,
    so duplicates are preserved and empty input gives empty output. Other columns pass through,
    including nulls; existing ``kept`` and ``rejected_by`` columns are overwritten.
    """
    cascade = plan_cascade(docs, rules, sample_rows)
    failed_rule = evaluate_with_metrics(
        "text", lambda doc: first_failed_rule(doc, cascade)
    )
    return docs.withColumn("rejected_by", failed_rule).withColumn(
        "kept", F.isnull("rejected_by")
    )


def _profile_rules(rules: Sequence[QualityRule]) -> Callable[[TextMetrics], Column]:
    """Build a profiler that runs every rule, reading the executor clock before and after each."""

    def profile(doc: TextMetrics) -> Column:
        outcomes = [
            F.lit(False),
            *(rule.rejects(doc).eqNullSafe(True) for rule in rules),
        ]
        clock = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
        return F.array(
            *(
                F.struct(outcome.alias("rejected"), clock.alias("clock"))
                for outcome in outcomes
            )
        )

    return profile


def _count_repeated_positions(ngrams: Column, width: int) -> Column:
    """Count the positions covered by a repeated n-gram. Sorting makes duplicates adjacent."""

    def count_covered(sorted_ngrams: Column) -> Column:
        duplicates = F.filter(
            sorted_ngrams,
            lambda ngram, i: (ngram["window"] == F.get(sorted_ngrams, i - 1)["window"])
            | (ngram["window"] == F.get(sorted_ngrams, i + 1)["window"]),
        )
        spans = F.transform(
            duplicates, lambda ngram: F.sequence(ngram["at"], ngram["at"] + (width - 1))
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    indexed = F.transform(
        ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("at"))
    )
    has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
    return (
        F.when(has_duplicates, let(F.sort_array(indexed), count_covered))
        .otherwise(0)
        .cast("long")
    )
