"""Tests for the document cleaning jobs. All credentials and PII are synthetic."""

import base64
import random

from reelwise.llm import cleaning
from reelwise.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_executed_plan,
    folder_of,
    generate_text,
    read_fixture_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def test_redaction_masks_detected_secrets_without_shuffle(spark):
    key = base64.b64encode(random.Random(0).randbytes(30)).decode()
    docs_df = make_documents(
        spark, [*EDGE_CASE_TEXTS, *read_fixture_texts(), f"key {key}"]
    )
    redacted_df = redact_secrets(
        with_conflicting_columns(docs_df, "spans", "known", "tokens")
    )
    assert not any(
        node in get_executed_plan(redacted_df) for node in ("Exchange", "Python")
    )
    rows = redacted_df.collect()
    assert {row.doc_id: row.spans for row in rows} == dict(
        scan_secrets(docs_df).collect()
    )
    assert all((row.redacted == row.text) == (not row.spans) for row in rows)
    assert (rows[-1].redacted, rows[-1].known) == ("key [RANDOM]", "theirs")
    assert redact_secrets(make_documents(spark, [])).isEmpty()


def test_masking_preserves_rows_and_schema(spark, tmp_path):
    long_text = generate_text(random.Random(1), 30_000)
    masked_by_input = {
        f"{long_text} password: hunter22 ann@example.org": f"{long_text} [ASSIGN] [EMAIL]",
        "abcdef4111111111111111abcdef or 4111111111111111": "[HEX] or [CARD]",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs_df = make_documents(spark, masked_by_input, *[(None, "one")] * 2).selectExpr(
        "*", "0L AS n_chars"
    )
    docs_df = with_conflicting_columns(docs_df, "spans", "redacted", "others")
    result_df = cleaning.masked_documents(spark, folder_of(tmp_path, documents=docs_df))
    assert result_df.dtypes == docs_df.dtypes
    expected = [
        (doc_id, text, None if text is None else len(text), *["theirs"] * 4)
        for doc_id, text in [*enumerate(masked_by_input.values()), *[(None, "one")] * 2]
    ]
    assert_same_rows(result_df, expected)


def test_quality_filter_returns_passing_documents_unchanged(spark, tmp_path):
    good_text = generate_text(random.Random(2), 200)
    docs_df = with_conflicting_columns(
        make_documents(spark, [good_text, *EDGE_CASE_TEXTS, "buy now " * 99]), "kept"
    )
    result_df = cleaning.good_documents(spark, folder_of(tmp_path, documents=docs_df))
    assert_same_rows(result_df, [(0, good_text, "theirs", "theirs")])
