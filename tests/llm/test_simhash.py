"""Tests for SimHash fingerprints, pigeonhole search planning and grouping against brute force."""

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from reelwise.llm import hamming, pigeonhole, queries
from reelwise.llm.simhash import drop_near_duplicates, near_duplicate_groups
from reelwise.sources.sinks import literal_frame, saved
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    folder_of,
    generate_text,
    read_fixture_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def plain_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest()
            for shingle in shingles
        ],
        "u8",
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def generate_clustered_codes(rng: random.Random) -> list[int]:
    """Generate uniformly random codes plus a cluster within a few bits of one centre code."""
    centre = rng.getrandbits(64) - 2**63
    cluster = {
        centre ^ pigeonhole.build_bitmask(rng.sample(range(64), n % 4))
        for n in range(500)
    }
    return sorted(cluster | {rng.getrandbits(64) - 2**63 for _ in range(500)})


def make_codes_df(spark, codes):
    return saved(literal_frame(spark, zip(codes), "code long"))


def test_groups_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    mutated_texts = []
    words = generate_text(rng, 900).split()
    for _ in range(40):
        words[rng.randrange(900)] = "Changed"
        mutated_texts.append(" ".join(words))
    texts = [
        *read_fixture_texts(),
        *mutated_texts,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d",
        generate_text(rng, 100_000),
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    component_ids = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2:
            min_id, max_id = sorted((component_ids[left], component_ids[right]))
            component_ids = [
                min_id if root == max_id else root for root in component_ids
            ]
    assert any(
        (fingerprints[i] ^ fingerprints[root]).bit_count() > 2
        for i, root in enumerate(component_ids)
    )

    groups_df = queries.simhash_groups(
        spark, folder_of(tmp_path, documents=make_documents(spark, texts))
    )
    assert groups_df.columns == ["doc_id", "fingerprint", "component_id"]
    assert_same_rows(
        groups_df,
        [(i, f"{fingerprints[i]:016x}", component_ids[i]) for i in range(len(texts))],
    )


@pytest.mark.parametrize(
    "distance, partitions, bucket_limit",
    [(0, None, 512), (2, 2, 512), (3, 3, 512), (2, 3, 60)],
)
def test_finds_all_pairs_within_hamming_distance(
    spark, distance, partitions, bucket_limit
):
    codes = generate_clustered_codes(random.Random(2))
    pairs_df = hamming.find_pairs_within_distance(
        make_codes_df(spark, codes), distance, partitions, bucket_limit
    )
    expected = [
        (b, a)
        for a, b in combinations(codes, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    assert_same_rows(pairs_df.distinct(), expected)


def test_groups_correlated_bits_and_skips_their_partition(spark):
    rng = random.Random(3)
    correlated_bits = rng.sample(range(63), 22)
    mask = pigeonhole.build_bitmask(correlated_bits)
    codes = [rng.getrandbits(63) & ~mask | rng.choice([0, mask]) for _ in range(2000)]
    codes = [code - rng.getrandbits(1) * 2**63 for code in codes]
    plan = hamming.plan_search(make_codes_df(spark, codes), 2)
    assert plan.masks[0] == mask
    thresholds = plan.thresholds(np.array(codes))
    assert set(thresholds[:, 0]) == {-1} and set(thresholds.sum(axis=1)) == {0}
    assert len(np.unique(thresholds, axis=0)) > 1


@pytest.mark.parametrize("partitions, distance", [(1, 2), (3, 2), (4, 5)])
def test_allocates_lowest_cost_valid_thresholds(partitions, distance):
    costs = (
        np.random.default_rng(4).random((partitions, 20, distance + 1)).cumsum(axis=2)
    )
    candidates = product(range(-1, distance + 1), repeat=partitions)
    valid_allocations = [
        alloc for alloc in candidates if sum(alloc) == distance - partitions + 1
    ]
    for row, actual in enumerate(
        pigeonhole.allocate_thresholds(list(costs), distance).tolist()
    ):
        total_costs = {
            alloc: sum(costs[p, row, t] for p, t in enumerate(alloc) if t >= 0)
            for alloc in valid_allocations
        }
        assert tuple(actual) == min(total_costs, key=total_costs.get)


def test_larger_corpus_uses_wider_join_keys():
    assert [pigeonhole.choose_partition_count(n, 2) for n in (10**5, 10**10)] == [3, 2]


def test_handles_null_ids_duplicate_rows_and_skew(spark, without_broadcasts):
    rng = random.Random(5)
    texts = [
        "the same old text" if i % 3 == 1 else generate_text(rng, 30) for i in range(90)
    ]
    edge_cases = [
        (0, texts[0]),
        (None, texts[1]),
        (None, "all on its own"),
        (90, None),
        (91, ""),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts, *edge_cases),
        "row",
        "place",
        "code",
        "component_id",
    )
    groups_df = near_duplicate_groups(docs_df).select("doc_id", "component_id")
    base_groups = [(i, 1 if i % 3 == 1 else i) for i in range(90)]
    assert_same_rows(
        groups_df, [*base_groups, (0, 0), (None, 1), (None, None), (90, 90), (91, 90)]
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(i, texts[i]) for i, root in base_groups if i == root] + [(90, None)]
    assert_same_rows(deduplicated_df, [(*row, *["theirs"] * 5) for row in expected])


def test_empty_input_returns_empty_output(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()
