"""Detect personal data (PII) using regex matching, validation and context keyword scoring."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm import checksums, spans
from reelwise.llm.checksums import extract_digits

CONTEXT_WEIGHT = 0.3
# Keywords suggesting that the number after them is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = "order|invoice|isbn|sku|serial|version|tracking|build|part"
_CARD_WORDS = "card|credit|debit|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta"
_PHONE_WORDS = (
    "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono|móvil"
)
_NETWORK_WORDS = "ip|ipv6|address|host|client|login|adresse|dirección"


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one kind of personal data.

    A match of ``pattern`` that passes the ``confirms`` validator starts at ``score``. A nearby
    ``context`` keyword raises the score, and a preceding negative context word lowers it. Spans of
    ``base`` kinds are reported regardless of score. ``hint`` is a cheaper pre-filter pattern; texts
    that do not match it are skipped.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    context: str
    base: bool = False
    hint: str = "[0-9]"


def _is_not_null(value: Column) -> Column:
    return value.isNotNull()


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: F.length(extract_digits(value)).between(min_digits, max_digits)


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: _make_digit_count_validator(min_digits, max_digits)(
        value
    ) & checksums.passes_luhn(value)


def _is_ipv4(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_ipv6(value: Column) -> Column:
    n_groups, n_gaps = (
        F.regexp_count(value, F.lit(pattern)) for pattern in ("[^:]+", "::")
    )
    has_valid_groups = ((n_gaps == 0) & (n_groups == 8)) | (
        (n_gaps == 1) & n_groups.between(3, 7)
    )
    return has_valid_groups & ~value.rlike(":::|^:[^:]|[^:]:$")


def _is_issued_ssn(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|-0000$")


# Possessive quantifiers and lookbehinds keep Java regex matching linear and avoid stack overflows
# on long runs of matching characters.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _is_not_null,
        0.7,
        "mail|email|contact|courriel|correo|kontakt",
        base=True,
        hint="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4,
        0.6,
        _NETWORK_WORDS,
        base=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _make_card_validator(16, 19),
        0.7,
        _CARD_WORDS,
        base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _make_digit_count_validator(8, 15),
        0.6,
        _PHONE_WORDS,
        base=True,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b(?<! [A-Z]{3,4})",
        checksums.passes_mod97,
        0.8,
        "iban|account|bank|transfer|konto|compte|cuenta",
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        _make_card_validator(13, 15),
        0.4,
        _CARD_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+.-])(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|0[0-9](?:[ ./-]?[0-9]){7,10})(?![0-9])",
        _is_not_null,
        0.3,
        _PHONE_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_issued_ssn,
        0.5,
        "ssn|social security|taxpayer",
    ),
    Recognizer(
        "routing_number",
        r"\b[0-9]{9}\b",
        checksums.passes_routing_check,
        0.3,
        "routing|aba|bank",
    ),
    Recognizer(
        "dni", r"\b[0-9]{8}-?[A-Z]\b", checksums.passes_mod23, 0.5, "dni|nif|documento"
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){2,8}+(?![\w:])",
        _is_ipv6,
        0.5,
        _NETWORK_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Scan each full ``text`` for personal data, and add its ``spans`` and the ``redacted`` text.

    Spans have ``kind, start, end, score, base`` and are sorted by position. Base kinds may overlap.
    Other spans must score at least ``min_score`` and must not be nested in another span.

    A null or empty text has no spans and is copied to ``redacted`` unchanged. Rows are scanned
    independently without a shuffle, so duplicates are preserved and empty input gives empty output.
    Existing ``spans`` and ``redacted`` columns are overwritten; all others pass through, including
    nulls.
    """
    text = F.col("text")
    span_groups = []
    for hint in dict.fromkeys(r.hint for r in recognizers):
        span_arrays = [
            _recognize(text, r, min_score) for r in recognizers if r.hint == hint
        ]
        span_groups.append(
            F.when(text.rlike(hint), F.concat(*span_arrays)).otherwise(F.array())
        )
    with_spans = docs.withColumn(
        "spans", spans.drop_nested_spans(F.concat(*span_groups))
    )
    return with_spans.withColumn("redacted", spans.redact(text, F.col("spans")))


def _recognize(text: Column, recognizer: Recognizer, min_score: float) -> Column:
    def has_keyword(context: Column, keywords: str) -> Column:
        return context.rlike(rf"(?iU)\b(?:{keywords})\b").cast("int")

    def score_match(match: Column) -> Column:
        boost = has_keyword(
            F.concat_ws(" ", match["before"], match["after"]), recognizer.context
        )
        context_score = boost - has_keyword(match["before"], NEGATIVE_CONTEXT_WORDS)
        score = F.round(recognizer.score + CONTEXT_WEIGHT * context_score, 6)
        return F.struct(
            F.lit(recognizer.kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.greatest(F.least(score, F.lit(1.0)), F.lit(0.0)).alias("score"),
            F.lit(recognizer.base).alias("base"),
        )

    candidates = spans.find_matches(text, recognizer.pattern)
    valid_matches = F.filter(
        candidates, lambda match: recognizer.confirms(match["value"])
    )
    scored = F.transform(valid_matches, score_match)
    return (
        scored
        if recognizer.base
        else F.filter(scored, lambda span: span["score"] >= min_score)
    )
