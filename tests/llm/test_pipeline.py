"""End-to-end tests that each pipeline stage removes only the intended content."""

import json
import random

import pytest

import corpus_pipeline
from reelwise.sources.sinks import literal_frame, saved
from tests.llm.support import folder_of, generate_text, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text(random.Random(0), 30)


@pytest.fixture
def benchmark(spark):
    return literal_frame(spark, [(0, QUESTION)], "item_id long, text string")


def test_each_stage_filters_previous_stage_output(spark, tmp_path, benchmark):
    rng = random.Random(1)
    clean_texts = {doc_id: generate_text(rng, 120) for doc_id in range(20)} | {
        20: generate_text(rng, 50_000)
    }
    texts = clean_texts | {
        doc_id: f"{clean_texts[doc_id]}\nba ko {doc_id} mi" for doc_id in range(5)
    }
    texts |= {
        30: None,
        31: "",
        32: "12 34",
        33: clean_texts[9],
        34: clean_texts[9].replace("ba", "Ba"),
    }
    texts |= {35: f"{generate_text(rng, 80)} {QUESTION}", None: generate_text(rng, 60)}
    rows = [
        (n, text, None if n == 7 else "qaa", None, len(text or ""))
        for n, text in texts.items()
    ]
    conflicting_columns = (
        "score",
        "lang_pred",
        "others",
        "row",
        "dropped_lines",
        "n_words",
        "contaminated",
    )
    docs_df = with_conflicting_columns(
        literal_frame(spark, [*rows, rows[8]], DOCUMENT_SCHEMA), *conflicting_columns
    )
    source = folder_of(tmp_path, documents=docs_df, benchmark=benchmark)

    removed_by_stage, remaining_ids = [], set(texts)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = saved(stage(spark, docs_df, source))
        assert docs_df.dtypes == input_df.dtypes
        rows = docs_df.collect()
        removed_by_stage.append(remaining_ids - {row.doc_id for row in rows})
        remaining_ids -= removed_by_stage[-1]
    assert removed_by_stage == [{30, 31, 32}, set(), {33, 34, None}, {35}]
    assert sorted(row[:2] for row in rows) == sorted(
        (clean_texts | {0: texts[0]}).items()
    )
    assert all(
        row.n_chars == len(row.text) and set(row[5:]) == {"theirs"} for row in rows
    )

    corpus_pipeline.main([source, str(tmp_path / "packed")])
    sequences = spark.read.parquet(str(tmp_path / "packed")).collect()
    assert {
        piece.doc_id for sequence in sequences for piece in sequence.boundaries
    } == set(clean_texts)
    assert sum(sequence.n_tokens < 1024 for sequence in sequences) <= 1
    funnel = json.loads((tmp_path / "packed" / "_funnel.json").read_text())["stages"]
    assert [stage["documents"] for stage in funnel] == [26, 26, 22, 21]


def test_empty_input_returns_empty_output(spark, tmp_path, benchmark):
    source = folder_of(
        tmp_path,
        documents=literal_frame(spark, [], DOCUMENT_SCHEMA),
        benchmark=benchmark,
    )
    assert corpus_pipeline.run(spark, source).isEmpty()
