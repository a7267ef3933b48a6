"""Tests for PII detection. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from reelwise.llm import queries
from reelwise.llm.personal_data import find_personal_data
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    folder_of,
    read_fixture_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def count_digits(value: str) -> int:
    return len(re.findall("[0-9]", value))


def is_luhn_valid(value: str) -> bool:
    digits = map(int, reversed(re.findall("[0-9]", value)))
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= count_digits(value) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= count_digits(value) <= 15,
    ),
}
FRAGMENTS = [
    *" .-+(_@é\U0001f600",
    "a@b.c",
    "1.2",
    ".255",
    ".256",
    "0000",
    "4111 1111 1111 1111",
]


def reference_pii_spans(text: str | None) -> dict[str, list[str]]:
    return {
        kind: [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
    }


def test_base_pii_types_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    fuzz_texts = ["".join(rng.choices(FRAGMENTS, k=50)) for _ in range(500)]
    long_texts = [
        "to a@example.org or 192.0.2.1 é " * 3_000,
        "1 " * 100_000,
        "a@b" + ".c" * 50_000,
    ]
    texts = [
        *read_fixture_texts(),
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        *long_texts,
        "a@b.c_d@e.f",
        "0" * 400 + "1.1.1.1",
    ]
    source = folder_of(tmp_path, documents=make_documents(spark, texts))
    findings_df = queries.personal_data_findings(spark, source)
    assert findings_df.columns[1:5] == ["n_email", "n_ip", "n_card", "n_phone"]
    for text, (_, *counts, digest, spans) in zip(
        texts, sorted(findings_df.collect()), strict=True
    ):
        spans_by_kind = reference_pii_spans(text).values()
        base_spans = [span for kind_spans in spans_by_kind for span in kind_spans]
        assert counts == list(map(len, spans_by_kind))
        assert digest == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        assert spans.startswith(",".join(base_spans))


def test_redaction_uses_checksums_and_context(spark):
    redactions = {
        "Pay GB82 WEST 1234 5698 7654 32 today": "Pay [IBAN] today",
        "Pay GB83 WEST 1234 5698 7654 32 today": None,
        "BE68 5390 0754 7034 EUR": "[IBAN] EUR",
        "Amex 3782 822463 10005.": "Amex [SHORT_CARD].",
        "Amex 3782 822463 10006.": None,
        "Lot 3782 822463 10005.": None,
        "\U0001f600 TÉLÉPHONE 01 99 00 12 34": "\U0001f600 TÉLÉPHONE [LOCAL_PHONE]",
        "(202) 555-0143 is my mobile": "[LOCAL_PHONE] is my mobile",
        "Sizes 202 555 0143": None,
        "Call +1 (202) 555-0143": "Call [PHONE]",
        "It is 078-05-1120": "It is [SSN]",
        "Invoice 078-05-1120": None,
        "SSN 000-05-1120": None,
        "Routing 123456780, not 123456789": "Routing [ROUTING_NUMBER], not 123456789",
        "12345678Z y 12345678A": "[DNI] y 12345678A",
        "From 2001:db8::7334 at 12:30:45, std::map": "From [IPV6] at 12:30:45, std::map",
        "+1 192.0.2.10 é": "[PHONE] é",
    }
    result_df = find_personal_data(make_documents(spark, redactions)).select(
        "text", "redacted"
    )
    assert dict(result_df.collect()) == {
        text: redacted or text for text, redacted in redactions.items()
    }


def test_context_adjusts_score_without_dropping_base_spans(spark):
    texts = [f"{word} 192.0.2.1" for word in ("Version", "Hostile", "Host")]
    result_df = find_personal_data(make_documents(spark, texts)).select(
        "doc_id", "spans.score"
    )
    assert_same_rows(result_df, [(0, [0.3]), (1, [0.6]), (2, [0.9])])


def test_handles_nulls_duplicates_long_numbers_conflicting_columns_and_empty_input(
    spark,
):
    long_text = "@ " + "7" * 300_000
    docs_df = make_documents(
        spark, [None, "", long_text], *[(None, "a@example.org")] * 2
    )
    result_df = find_personal_data(with_conflicting_columns(docs_df, "spans", "value"))
    expected = [(0, None), (1, ""), (2, long_text), *[(None, "[EMAIL]")] * 2]
    assert_same_rows(
        result_df.select("doc_id", "redacted", "value"),
        [(*r, "theirs") for r in expected],
    )
    assert find_personal_data(make_documents(spark, [])).isEmpty()
