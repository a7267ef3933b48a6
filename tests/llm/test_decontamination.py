"""Tests for multi-pattern search and contamination detection against a brute-force reference."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelwise.llm import queries, wu_manber
from reelwise.llm.decontamination import find_contamination
from reelwise.llm.wu_manber import PatternTable
from reelwise.sources.sinks import literal_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_fixture_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_folder


def plain_words(text: str | None) -> tuple[str, ...]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_hits(texts, items, ngram_size: int) -> list[tuple]:
    """Return each text's word count, matched positions, matched item IDs and contamination flag."""
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - ngram_size + 1, min(len(words), 1))):
            ids_by_ngram[words[start : start + ngram_size]].add(str(item_id))
    results, lengths = [], set(map(len, ids_by_ngram))
    for words in map(plain_words, texts):
        positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ids_by_ngram.get(words[start : start + length]):
                    positions.update(range(start, start + length))
                    matched_ids |= item_ids - {"None"}
        results.append(
            (
                len(words),
                sorted(positions),
                sorted(matched_ids),
                20 * len(positions) >= max(len(words), 1),
            )
        )
    return results


def make_benchmark(spark, items):
    return literal_frame(spark, items, "item_id long, text string")


def test_matches_brute_force_on_fixture_corpus(spark):
    docs, items = (
        read_fixture_rows(table, "sf0.01") for table in ("documents", "benchmark")
    )
    hits = reference_hits(
        [doc["text"] for doc in docs], [item.values() for item in items], 13
    )
    expected = [
        (
            doc["doc_id"],
            n_words,
            len(positions),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for doc, (n_words, positions, item_ids, is_contaminated) in zip(
            docs, hits, strict=True
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, data_folder("sf0.01")), expected)


@pytest.mark.parametrize("shard_bytes", [2**20, 400])
def test_handles_short_duplicate_and_edge_case_items_across_shard_sizes(
    spark, shard_bytes
):
    rng = random.Random(1)

    def generate_noisy_text(length: int) -> str:
        return "".join(
            rng.choice("abAÉé1") + rng.choice(" ,\n_") for _ in range(length)
        )

    items = [(i % 35, generate_noisy_text(rng.randrange(3, 12))) for i in range(40)]
    items += [
        items[0],
        (50, items[1][1]),
        (51, None),
        (52, "?!"),
        (53, "One"),
        (None, "two x"),
    ]
    texts = [generate_noisy_text(rng.randrange(60)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "two",
        "x",
        "two x",
        "one" + " w" * 19,
        "one" + " w" * 20,
    ]
    texts.append(f"{generate_text(rng, 100_000)} {items[2][1]}")
    result_df = find_contamination(
        make_documents(spark, texts), make_benchmark(spark, items), 6, 5, shard_bytes
    )
    expected = [
        (doc_id, *row) for doc_id, row in enumerate(reference_hits(texts, items, 6))
    ]
    assert_same_rows(result_df.drop("text"), expected)


@given(
    st.lists(st.integers(0, 2), min_size=7, max_size=20),
    st.lists(st.integers(-1, 2), max_size=60),
    st.integers(1, 7),
)
def test_search_finds_all_occurrences(source, text, length):
    starts = np.arange(len(source) - length + 1)
    table, _ = PatternTable.build(np.array(source), starts, length)
    patterns, text = [source[i : i + length] for i in starts], text * 10
    match_starts, _ = table.search(np.array(text, int))
    assert set(match_starts) == {
        i for i in range(len(text)) if text[i : i + length] in patterns
    }


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(wu_manber, "_MIX", np.uint64(0))
    table, pattern_ids = PatternTable.build(np.array([1, 2, 3, 4]), np.arange(3), 2)
    starts, matched_ids = table.search(np.array([2, 1, 3, 4, 4]))
    assert (starts.tolist(), matched_ids.tolist()) == ([2], [pattern_ids[2]])


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_documents(spark, [None], *[(None, "a b")] * 2), "n_words", "item_ids"
    )
    benchmark_df = with_conflicting_columns(make_benchmark(spark, [(1, "b")]), "doc_id")
    result_df = find_contamination(docs_df, benchmark_df).select(
        "doc_id", "n_words", "item_ids", "`odd.name`"
    )
    assert_same_rows(
        result_df, [(0, 0, [], "theirs"), *[(None, 2, ["1"], "theirs")] * 2]
    )
    assert (
        find_contamination(docs_df, make_benchmark(spark, []))
        .filter("NOT contaminated")
        .count()
        == 3
    )
    assert find_contamination(make_documents(spark, []), benchmark_df).isEmpty()
