"""Tests for secret scanning. All keys and passwords are synthetic."""

import hashlib
import random
import re
from string import ascii_uppercase

import numpy as np
from pyspark.sql import functions as F

from reelwise.llm import queries, randomness, secret_scan
from reelwise.llm.expressions import let
from reelwise.llm.randomness import ENCODINGS
from reelwise.llm.secret_scan import scan_secrets
from reelwise.sources.sinks import literal_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    folder_of,
    read_fixture_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""(?ai)({SECRET_NAME_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    *" :='\"\U0001f600\n",
    "token=",
    "Api_Key",
    "ſecret",
    "AKIA",
    "0123456789",
    "cafe",
    "XYZ",
]


def reference_secret_scan(text: str | None) -> tuple:
    matches = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [
        sum(rank == i for _, rank, _ in matches) for i in range(len(SECRET_PATTERNS))
    ]
    return counts, [span for *_, span in matches]


def generate_random_keys(count: int, length: int) -> list[str]:
    rng = random.Random(length)
    alphabets = [*ENCODINGS.values()] * count
    return ["".join(rng.choices(alphabet, k=length)) for alphabet in alphabets]


def test_base_patterns_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    fuzz_texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(300)]
    long_texts = [
        "é password=hunter22 " * 5_000,
        "a" * 200_000,
        "token" + " " * 200_000,
    ]
    texts = [
        *read_fixture_texts(),
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        *long_texts,
        "token=token = abcdefgh",
    ]
    findings_df = queries.secret_findings(
        spark, folder_of(tmp_path, documents=make_documents(spark, texts))
    )
    assert findings_df.columns == [
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    ]
    for text, (_, *counts, digest, spans) in zip(
        texts, sorted(findings_df.collect()), strict=True
    ):
        expected_counts, base_spans = reference_secret_scan(text)
        assert counts == expected_counts
        assert digest == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span and "random" not in span
        ] == base_spans


def test_detects_random_tokens_and_ignores_structured_tokens(spark):
    keys = generate_random_keys(10, 23) + generate_random_keys(10, 44)
    non_secrets = [
        "AbstractSingletonProxyFactoryBean",
        "getElementsByTagNameInDocument2",
        "how-to-bake-the-best-bread-in-2024",
        "src/main/resources/application2/settings",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        "Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1",
        "123e4567-e89b-12d3-a456-426614174000",
        "donaudampfschifffahrtsgesellschaft",
        "XXXXXXXXXXXXXXXXXXXXXXXX1234",
    ]
    findings = dict(
        scan_secrets(
            make_documents(spark, [f"é {token}, so" for token in keys + non_secrets])
        ).collect()
    )
    spans = [
        [(span.start, span.end) for span in findings[i]] for i in range(len(findings))
    ]
    assert sum(
        doc_spans == [(2, 2 + len(key))] for key, doc_spans in zip(keys, spans)
    ) >= 0.95 * len(keys)
    assert not any(spans[len(keys) :])


def test_detects_keys_embedded_in_paths_and_names(spark):
    # The keys are synthetic.
    rng = random.Random(4)
    a, b, c, d = ("".join(rng.choices(ENCODINGS["base62"], k=12)) for _ in range(4))
    cases = [
        ("api/v1/my-app/", a + b, ""),
        ("api/v1/projects/", f"{a}_{c}-{d}", "/user-settings"),
        ("my-own-upload_", f"{b}/{c}+{a}", ""),
        ("src/main/resources/application/settings/", c + d, ""),
    ]
    texts = [f"é {prefix}{key}{suffix}, so" for prefix, key, suffix in cases]
    non_secret_path = "api/v1/my-app/AbstractSingletonProxyFactoryBean"
    findings = dict(
        scan_secrets(make_documents(spark, [*texts, non_secret_path])).collect()
    )
    for i, (_, key, _) in enumerate(cases):
        assert any(key in texts[i][span.start : span.end] for span in findings[i])
    assert not findings[len(cases)]


def test_detects_single_case_keys_and_ignores_long_words(spark):
    # The keys are synthetic.
    rng = random.Random(3)
    keys = ["".join(rng.choices(ascii_uppercase, k=20)) for _ in range(40)]
    keys += [key.lower() for key in keys]
    words = [
        "internationalization",
        "COUNTERREVOLUTIONARIES",
        "geschwindigkeitsbegrenzung",
    ]
    findings = dict(
        scan_secrets(
            make_documents(spark, [*keys, *words, "x" * 30, "-" * 30])
        ).collect()
    )
    assert sum(bool(findings[i]) for i in range(len(keys))) >= 0.95 * len(keys)
    assert not any(findings[i] for i in range(len(keys), len(findings)))


def test_random_token_p_values_are_approximately_uniform(spark):
    randomness_tests = [
        randomness.symbol_uniformity,
        randomness.class_uniformity,
        randomness.runs,
        randomness.serial_correlation,
        randomness.combined_p_value,
    ]
    token = F.col("text")
    p_values_col = let(
        randomness.infer_encoding(token),
        lambda encoding: F.array(*(test(token, encoding) for test in randomness_tests)),
    )
    rows = (
        make_documents(
            spark, generate_random_keys(100, 32) + generate_random_keys(100, 90)
        )
        .select(p_values_col)
        .collect()
    )
    p_values = np.array([row[0] for row in rows])
    assert ((p_values >= 0) & (p_values <= 1)).all()
    assert np.abs(p_values.mean(axis=0) - 0.5).max() < 0.05
    assert np.abs((p_values < 0.05).mean(axis=0) - 0.05).max() < 0.03


def test_fdr_thresholds_use_step_up_procedure_per_stratum(spark):
    # Level 60 is a p-value of 0.001: significant among a few tests, but not among many.
    rows = [("few", 60, n) for n in range(5)] + [("few", 0, n) for n in range(5, 10)]
    rows += (
        [("many", 60, 0)] * 900
        + [("many", 200, 1)]
        + [("many", 3, n) for n in range(2, 500)]
    )
    tokens_df = literal_frame(
        spark, [*rows, ("none", 1, 0)], "stratum string, level long, digest long"
    )
    thresholds = (
        spark.range(1)
        .select(secret_scan._compute_fdr_thresholds(tokens_df, 0.01))
        .first()[0]
    )
    assert thresholds == {"few": 60, "many": 200}


def test_handles_nulls_duplicates_long_tokens_conflicting_columns_and_empty_input(
    spark,
):
    blob = "".join(random.Random(2).choices(ENCODINGS["base64"], k=100_000))
    docs_df = make_documents(
        spark, [None, blob + "=="], *[(None, "secret: abcdef")] * 2
    )
    result_df = scan_secrets(
        with_conflicting_columns(docs_df, "spans", "tokens", "known")
    )
    expected = [
        (0, [], []),
        (1, ["random"], [100_002]),
        *[(None, ["assign"], [14])] * 2,
    ]
    assert_same_rows(result_df.select("doc_id", "spans.kind", "spans.end"), expected)
    assert scan_secrets(make_documents(spark, [])).isEmpty()
