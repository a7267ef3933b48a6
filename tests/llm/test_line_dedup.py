"""Tests for template line deduplication, using synthetic documents and a reference parse tree."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import groupby

import pytest

import corpus_pipeline
from reelwise.llm import queries
from reelwise.llm.line_dedup import drop_template_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_executed_plan,
    generate_text,
    read_fixture_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_folder
from tests.test_shuffle_sizes import collect_with_shuffle_bytes


def reference_parse(line: str) -> tuple[tuple, tuple]:
    masked = [
        "<*>" if re.search("[0-9@]|://", token) else token for token in line.split()
    ]
    tokens = masked if any(map(str.isalpha, "".join(masked))) else line.split()
    suffix = tokens[2:]
    n_fields = min(len(tokens) - 2, 16)
    fields = (
        suffix[i * len(suffix) // n_fields : (i + 1) * len(suffix) // n_fields]
        for i in range(n_fields)
    )
    return (len(tokens), *tokens[:2]), tuple(enumerate(map(tuple, fields)))


def reference_dropped_lines(texts: dict[int, str]) -> dict[int, list[int]]:
    parsed = {
        line: reference_parse(line)
        for text in texts.values()
        for line in text.split("\n")
    }
    support = Counter(
        (leaf, field) for leaf, fields in set(parsed.values()) for field in fields
    )

    def get_template(line: str) -> tuple:
        leaf, fields = parsed[line]
        counts = sorted((support[leaf, field] for field in fields), reverse=True)
        median_index = math.ceil(len(fields) / 2) - 1
        return leaf, *(
            field for field in fields if support[leaf, field] >= counts[median_index]
        )

    texts_by_template = defaultdict(dict)
    for _, text in sorted(texts.items()):
        for line in text.split("\n"):
            texts_by_template[get_template(line)][text] = None

    def find_dropped_lines(text: str) -> list[int]:
        lines = {i: line for i, line in enumerate(text.split("\n")) if line.strip()}
        texts_by_line = {
            i: list(texts_by_template[get_template(line)]) for i, line in lines.items()
        }
        runs = [
            list(run)
            for is_shared, run in groupby(lines, lambda i: len(texts_by_line[i]) > 1)
            if is_shared
        ]
        dropped_lines = []
        for run in runs:
            min_doc_freq = 2 if sum(len(lines[i].split()) for i in run) > 50 else 3
            dropped_lines += [
                i
                for i in run
                if text != texts_by_line[i][0] and len(texts_by_line[i]) >= min_doc_freq
            ]
        return dropped_lines

    return {doc_id: find_dropped_lines(text) for doc_id, text in texts.items()}


def test_matches_reference_on_fixture_corpus(spark):
    texts = {
        row["doc_id"]: row["text"] for row in read_fixture_rows("documents", "sf0.01")
    }
    expected = []
    for doc_id, dropped_lines in reference_dropped_lines(texts).items():
        retained_lines = [
            line
            for i, line in enumerate(texts[doc_id].split("\n"))
            if i not in dropped_lines
        ]
        expected.append(
            (doc_id, "\n".join(retained_lines), dropped_lines, len(dropped_lines))
        )
    result_df = queries.deduplicated_lines(spark, data_folder("sf0.01"))
    assert not re.search("Python|Arrow", get_executed_plan(result_df))
    assert any(row[-1] for row in expected)
    assert_same_rows(result_df, expected)


def test_drops_templates_with_variable_fields_and_preserves_prose(spark):
    rng = random.Random(1)
    unique_lines = [
        [f"Posted by {generate_text(rng, 6)}", "", f"{n} {n + 1} {n * 7}"]
        for n in range(30)
    ]

    def make_boilerplate(doc_id: int) -> list[str]:
        name = "ann" if doc_id % 3 else generate_text(rng, 1)
        return [
            f"Posted by {name} in the {generate_text(rng, 1)} forum section",
            f"2024-01-{doc_id:02d} saved  from https://example.org/{generate_text(rng, 1)}",
        ]

    texts = [
        "\n".join([*make_boilerplate(doc_id), *lines])
        for doc_id, lines in enumerate(unique_lines)
    ]
    result_df = drop_template_lines(make_documents(spark, texts), keep_first=False)
    assert_same_rows(
        result_df,
        [
            (doc_id, "\n".join(lines), [0, 1])
            for doc_id, lines in enumerate(unique_lines)
        ],
    )


def test_applies_frequency_thresholds_over_distinct_texts(spark):
    passage = generate_text(random.Random(2), 51)
    texts = [f"a\n{passage}\ntwice", f"b\n{passage}\ntwice", *["copied\nwhole"] * 20]
    texts += [
        "echo\necho\necho",
        "thrice\nc",
        "thrice\nc",
        "d\nthrice\nthrice",
        "thrice",
    ]
    other_passage = generate_text(random.Random(5), 51)
    texts += [f"{other_passage}\ne\napart", f"{other_passage}\nf\napart"]
    expected = dict(enumerate(texts)) | {1: "b", 25: "d", 26: "", 28: "f\napart"}
    result_df = drop_template_lines(make_documents(spark, texts).repartition(3))
    assert_same_rows(result_df.select("doc_id", "text"), expected.items())


@pytest.mark.parametrize("keep_first", [True, False])
def test_drops_passage_of_short_lines_shared_by_two_texts(spark, keep_first):
    rng = random.Random(4)
    a, b, c, d, e, f, g = (
        generate_text(rng, n_words) for n_words in (17, 17, 17, 25, 25, 30, 30)
    )
    texts = [f"one\n{a}\n{b}\n\n{c}", f"{a}\n \n{b}\n{c}\ntwo"]
    texts += [
        f"three\n{d}\n{e}",
        f"four\n{d}\n{e}",
        f"{f}\nfive\n{g}",
        f"{f}\nsix\n{g}",
    ]
    expected = [(doc_id, text, []) for doc_id, text in enumerate(texts)]
    expected[1] = (1, " \ntwo", [0, 2, 3])
    if not keep_first:
        expected[0] = (0, "one\n", [1, 2, 4])
    docs_df = make_documents(spark, texts, (1, texts[1]), (3, texts[3]))
    result_df = drop_template_lines(docs_df, keep_first=keep_first)
    assert_same_rows(result_df, [*expected, expected[1], expected[3]])


def test_handles_nulls_duplicates_long_texts_conflicting_columns_and_empty_input(spark):
    long_text = generate_text(random.Random(3), 100_000)
    texts = [*EDGE_CASE_TEXTS, "the end", "the end\n" * 20_000 + long_text]
    column_names = ("row", "line", "text_key", "numbers", "dropped_lines")
    docs_df = with_conflicting_columns(
        make_documents(spark, texts, *[(None, "the end\nmine")] * 2), *column_names
    )
    result_df = drop_template_lines(docs_df)
    assert result_df.columns == docs_df.columns
    expected = [*enumerate([*texts[:-1], long_text]), (None, "mine"), (None, "mine")]
    assert_same_rows(
        result_df.select("doc_id", "text", "row"),
        [(*row, "theirs") for row in expected],
    )
    assert drop_template_lines(make_documents(spark, [])).isEmpty()


def test_unchanged_texts_are_not_shuffled(spark, without_broadcasts):
    rng = random.Random(6)
    unique_texts = [generate_text(rng, 500 + i) for i in range(200)]
    texts = [*unique_texts[:-5], *(f"{text}\nthe end" for text in unique_texts[-5:])]
    rows, shuffle_bytes = collect_with_shuffle_bytes(
        drop_template_lines(make_documents(spark, texts), keep_first=False)
    )
    assert sorted((row.doc_id, row.text) for row in rows) == list(
        enumerate(unique_texts)
    )
    assert shuffle_bytes < sum(map(len, texts)) / 8


def test_pipeline_stage_does_not_broadcast_corpus_sized_tables(spark):
    docs_df = make_documents(
        spark, [f"{word}\nthe end" for word in ("one", "two", "three")]
    )
    result_df = corpus_pipeline.drop_recurring_lines(
        spark, docs_df.selectExpr("*", "0L AS n_chars"), ""
    )
    assert "BroadcastExchange" not in get_executed_plan(result_df)
    assert_same_rows(
        result_df, [(0, "one\nthe end", 11), (1, "two", 3), (2, "three", 5)]
    )
