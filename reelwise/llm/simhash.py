"""Near-duplicate document detection with SimHash (Charikar, 2002).

Fingerprints are deduplicated before the similarity search, so any number of exact copies adds only
one row to it. Matching pairs are grouped into connected components. When components are joined
back to documents, frequent fingerprints are salted across tasks to avoid skew.
"""

from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelwise.llm.batches import map_text_batches
from reelwise.llm.hamming import find_pairs_within_distance
from reelwise.operators.components import connected_components
from reelwise.operators.skew import SHARD, shard_hot_keys, enable_skew_split
from reelwise.session import full_width
from reelwise.sources.sinks import saved

_SEED = 42
_HASHES_PER_BATCH = 2**16


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long: the bits set in more than half of its shingle hashes.

    Shingles are word n-grams with A to Z lowercased, including duplicates, hashed with XXH64. A
    text with fewer than ``shingle_words`` words is one shingle; null or blank text gets 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def fingerprint_batch(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        lowercased = data.tobytes().lower()
        texts = (
            lowercased[start:end].split() for start, end in pairwise(offsets.tolist())
        )
        return pa.array(
            [_compute_simhash(words, shingle_words) for words in texts], pa.int64()
        )

    return map_text_batches(fingerprint_batch, text, "long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id``, labelling components by their smallest id.

    All fingerprints within Hamming distance ``max_distance`` are connected; no pair is missed.
    Texts are not truncated. Null or blank text gets fingerprint 0 and is matched like any other.
    Every row is returned, including duplicates. Rows with a null id are matched but cannot label a
    component, so a component with only such rows has a null id. Other columns are ignored, and
    empty input gives empty output.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    codes = _assign_component_ids(fingerprints, max_distance)
    shared_codes = codes.filter("is_shared").select("code", "component_id")
    rows_per_task = fingerprints.count() // full_width(docs.sparkSession) + 1
    fingerprints, shared_codes = shard_hot_keys(
        fingerprints, shared_codes, ["code"], "doc_id", rows_per_task
    )
    return fingerprints.join(shared_codes, ["code", SHARD], "left").selectExpr(
        "doc_id",
        "code AS fingerprint",
        "coalesce(component_id, doc_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicate_groups`` group, unchanged.

    Rows sharing an id are deduplicated using the text hash as a tiebreaker. Null ids are dropped.
    """
    codes = _assign_component_ids(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    canonical_ids = codes.selectExpr("component_id AS doc_id").distinct()
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64("row.text"))
    )
    deduplicated = rows.withColumn("place", row_number).filter("place = 1")
    return deduplicated.join(canonical_ids, "doc_id").select("row.*")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return saved(
        docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("code"))
    )


def _assign_component_ids(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``code`` and its ``component_id``; ``is_shared`` flags multi-row groups.

    Most codes have no neighbours and use their own smallest document id. Only connected codes take
    part in component labelling.
    """
    codes = saved(
        fingerprints.groupBy("code").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("n_rows")
        )
    )
    components = connected_components(find_pairs_within_distance(codes, max_distance))
    connected_codes = saved(
        components.withColumnRenamed("node", "code").join(codes, "code")
    )
    labels = connected_codes.groupBy("component").agg(F.min("first").alias("name"))
    labelled_codes = saved(
        connected_codes.join(enable_skew_split(labels), "component").select(
            "code", "name"
        )
    )
    return codes.join(labelled_codes, "code", "left").selectExpr(
        "code",
        "coalesce(name, first) AS component_id",
        "n_rows > 1 OR name IS NOT NULL AS is_shared",
    )


def _compute_simhash(words: list[bytes], width: int) -> int:
    shifted_words = [words[offset:] for offset in range(min(width, len(words)))]
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.uint32)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()
