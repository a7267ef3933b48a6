"""Tests for language identification: PPM code lengths against a reference, and held-out accuracy."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelwise.llm import ppm, queries
from reelwise.llm.batches import iter_text_batches
from reelwise.llm.language import fit_language_model, identify_languages, is_recognised
from reelwise.sources.sinks import literal_frame
from tests.llm.support import (
    make_documents,
    folder_of,
    generate_text,
    read_fixture_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_folder

# Two synthetic languages for testing.
SYLLABLES = {"qaa": "ba ko mi ru ten".split(), "qab": "zé qu ïx wy ba".split()}
LABELLED_ROWS = [
    (lang, generate_text(random.Random(seed), 40, syllables))
    for lang, syllables in SYLLABLES.items()
    for seed in range(20)
]


def make_labelled_texts(spark, rows=LABELLED_ROWS):
    return literal_frame(spark, rows, "lang string, text string")


def code_lengths(model, texts: list[bytes]) -> np.ndarray:
    (batch,) = iter_text_batches(pa.array(texts))
    return model.code_lengths(*batch)


def reference_bits(training_texts: list[bytes], text: bytes, order: int) -> float:
    counts_by_context = defaultdict(Counter)
    for training_text in training_texts:
        for i, byte in enumerate(training_text):
            for length in range(min(i, order) + 1):
                counts_by_context[training_text[i - length : i]][byte] += 1
    bits = 0.0
    for i, byte in enumerate(text):
        excluded = set()
        for length in reversed(range(min(i, order) + 1)):
            if counts := counts_by_context.get(text[i - length : i]):
                total_count = sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                ) + len(counts)
                bits -= math.log2(counts.get(byte, len(counts)) / total_count)
                if byte in counts:
                    break
                excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_labelled_texts(
            spark, [*LABELLED_ROWS, (None, "no label"), ("qac", None), ("qac", "")]
        )
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, order):
    texts = [
        text.encode()
        for text in ("", "b", "ko zéba tenten!", "\x00\x00ルオ", LABELLED_ROWS[0][1])
    ]
    expected = [
        [
            reference_bits(
                [t.encode() for label, t in LABELLED_ROWS if label == lang], text, order
            )
            for lang in SYLLABLES
        ]
        for text in texts
    ]
    assert code_lengths(
        fit_language_model(make_labelled_texts(spark), order), texts
    ) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("context", [b"", b"bako", b"ten ", b"??b"])
def test_next_byte_probabilities_sum_to_one(model, context):
    bits = code_lengths(
        model, [context, *(context + bytes([byte]) for byte in range(256))]
    )
    assert np.exp2(bits[0] - bits[1:]).sum(axis=0) == pytest.approx([1, 1])


def test_code_lengths_are_independent_of_chunk_size(model, monkeypatch):
    texts = [b"bako miru", b"", LABELLED_ROWS[0][1].encode(), b"t"]
    expected = code_lengths(model, texts)
    monkeypatch.setattr(ppm, "_GRAMS_AT_ONCE", 5)
    assert code_lengths(model, texts) == pytest.approx(expected)


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    docs_df = queries.read_table(spark, data_folder("sf0.01"), "documents")
    mislabelled_df = docs_df.withColumn(
        "lang", F.when(queries.is_held_out(), "wrong").otherwise(F.col("lang"))
    )
    rows = queries.predicted_languages(
        spark, folder_of(tmp_path, documents=mislabelled_df)
    ).collect()
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_fixture_rows("documents", "sf0.01")
    }
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 and row.lang_pred != "wrong" for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.99
    )


def test_training_sample_is_bounded_and_ignores_order_and_duplicates(spark):
    duplicated_df = make_labelled_texts(
        spark, LABELLED_ROWS[::-1] + LABELLED_ROWS[:1] * 30
    ).repartition(5)
    sampled_model, duplicated_model = (
        fit_language_model(df, 0, sample_bytes=1000)
        for df in (make_labelled_texts(spark), duplicated_df)
    )
    full_model = fit_language_model(make_labelled_texts(spark), 0)
    assert (
        code_lengths(sampled_model, [b"ko"]).tolist()
        == code_lengths(duplicated_model, [b"ko"]).tolist()
    )
    assert (
        code_lengths(sampled_model, [b"?"]) < code_lengths(full_model, [b"?"]) - 2
    ).all()


def test_handles_edge_case_texts_duplicates_and_conflicting_columns(spark, model):
    long_text = (
        generate_text(random.Random(1), 100, SYLLABLES["qaa"]) + " wyzé" * 500_000
    )
    texts = [None, "", "12 ?! \U0001f600", "Ночь и река", long_text]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts, *[(None, "koten miru")] * 2), "score", "lang_pred"
    )
    result_df = identify_languages(docs_df, model).select(
        "doc_id",
        F.when(F.col("doc_id") == 3, "any").otherwise(F.col("lang_pred")),
        is_recognised(),
    )
    expected = [(doc_id, "und", False) for doc_id in range(3)] + [
        (3, "any", False),
        (4, "qab", True),
    ]
    assert_same_rows(result_df, expected + [(None, "qaa", True)] * 2)
    assert identify_languages(make_documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("langs, verdict", [("ba", ("a", 0.5)), ("", ("und", 0.0))])
def test_handles_ties_and_empty_training_set(spark, langs, verdict):
    fitted_model = fit_language_model(
        make_labelled_texts(spark, [(lang, "same") for lang in langs])
    )
    result_df = identify_languages(make_documents(spark, ["text"]), fitted_model)
    assert result_df.select("lang_pred", "score").first() == verdict
