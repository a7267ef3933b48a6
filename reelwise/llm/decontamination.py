"""Detect benchmark passages in documents to prevent test data from leaking into training data.

Benchmark n-grams are matched with a word-level Wu-Manber search. The pattern tables are broadcast,
so documents are scanned once per benchmark shard and never shuffled.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.batches import to_binary_array, map_text_batches, iter_text_batches
from reelwise.llm.sharing import broadcast_model
from reelwise.llm.wu_manber import PatternTable
from reelwise.sources.sinks import saved

# Words consist of ASCII letters (lowercased), digits and any non-ASCII characters.
# All other bytes are delimiters and map to 0.
_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_MATCHES_SCHEMA = (
    "struct<n_words: long, hit_words: array<int>, item_ids: array<string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    shard_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Match each document's full ``text`` against the ``item_id, text`` rows of ``benchmark``.

    Patterns are n-grams of ``window`` words, or the entire item if it is shorter. Adds
    ``n_words``, ``hit_words`` (positions of words covered by any match), ``item_ids`` (matched
    item IDs as sorted strings) and ``contaminated`` (there is a match, and matches cover at least
    ``min_percent`` percent of the words). The benchmark is broadcast in shards of about
    ``shard_bytes`` of text; each extra shard adds a pass but does not change the result.

    Null and empty texts have no words in either table. Benchmark items are deduplicated, and items
    with a null ID count towards ``hit_words`` but are omitted from ``item_ids``. Documents are
    evaluated independently, so duplicate rows are preserved. Either table may be empty. Other
    columns pass through, but the four output columns overwrite any with the same names.
    """
    if window < 1:
        raise ValueError("window must be positive")
    items = benchmark.selectExpr(
        "CAST(item_id AS string) AS item_id", "text"
    ).distinct()
    total_bytes = items.selectExpr(
        "sum(octet_length(concat_ws(' ', item_id, text)))"
    ).first()[0]
    n_shards = ceil((total_bytes or 1) / shard_bytes)
    shard_expr = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))

    matches, previous_matches = F.col("n_words"), {}
    for shard_id in range(n_shards):
        if shard_id:
            docs, previous_matches = saved(docs), {
                name: F.col(name) for name in ("hit_words", "item_ids")
            }
        merged_matches = {
            name: F.sort_array(
                F.array_union(matches[name], previous_matches.get(name, F.array()))
            )
            for name in ("hit_words", "item_ids")
        }
        docs = docs.withColumn(
            "n_words",
            _match_benchmark_items(items.filter(shard_expr == shard_id), window),
        )
        docs = docs.withColumns({"n_words": matches["n_words"], **merged_matches})
    n_matched_words = F.size("hit_words").cast("long")
    meets_threshold = 100 * n_matched_words >= min_percent * F.col("n_words")
    return docs.withColumn("contaminated", (n_matched_words > 0) & meets_threshold)


def _match_benchmark_items(items: DataFrame, window: int) -> Column:
    broadcast_index = broadcast_model(
        items.sparkSession, _Index.build(items.toArrow(), window)
    )
    return map_text_batches(
        lambda *batch: broadcast_index.value.search(*batch),
        F.col("text"),
        _MATCHES_SCHEMA,
    )


@dataclass(frozen=True)
class _Index:
    """Benchmark vocabulary, with a pattern table and item posting lists per n-gram length."""

    vocabulary: pa.Array
    item_ids: pa.Array
    tables: list[tuple[PatternTable, pa.ListArray]]

    @classmethod
    def build(cls, items: pa.Table, window: int) -> "_Index":
        (batch,) = iter_text_batches(items["text"].combine_chunks(), items.nbytes + 1)
        words, offsets = _split_words(*batch)
        encoded_words = words.dictionary_encode()
        symbols = encoded_words.indices.to_numpy()
        word_counts = np.diff(offsets)
        word_to_item = np.repeat(np.arange(len(word_counts)), word_counts)
        ngram_lengths = np.minimum(word_counts, window)[word_to_item]
        within_item = (
            np.arange(len(symbols)) + ngram_lengths <= offsets[word_to_item + 1]
        )
        tables = []
        # Build one table per length, or short items would cap the shift distance for all patterns.
        for length in np.unique(ngram_lengths).tolist():
            starts = np.flatnonzero(within_item & (ngram_lengths == length))
            table, pattern_ids = PatternTable.build(symbols, starts, length)
            tables.append(
                (
                    table,
                    _collect_distinct_per_row(
                        pattern_ids, word_to_item[starts], len(table.starts)
                    ),
                )
            )
        return cls(encoded_words.dictionary, items["item_id"].combine_chunks(), tables)

    def search(self, data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
        words, offsets = _split_words(data, byte_offsets)
        symbols = pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy()
        is_hit = np.zeros(len(symbols), bool)
        doc_indices = [offsets[:0]]
        item_indices = [offsets[:0]]
        for table, postings in self.tables:
            starts, pattern_ids = table.search(symbols)
            match_docs = np.searchsorted(offsets, starts, "right") - 1
            within_doc = starts + table.length <= offsets[match_docs + 1]
            for i in range(table.length):
                is_hit[starts[within_doc] + i] = True
            match_docs, pattern_ids = _distinct_pairs(
                match_docs[within_doc], pattern_ids[within_doc]
            )
            matched_postings = postings.take(pattern_ids)
            doc_indices.append(
                match_docs[matched_postings.value_parent_indices().to_numpy()]
            )
            item_indices.append(matched_postings.flatten().to_numpy())

        n_docs = len(offsets) - 1
        doc_indices = np.concatenate(doc_indices)
        item_indices = np.concatenate(item_indices)
        has_id = self.item_ids.is_valid().to_numpy(zero_copy_only=False)[item_indices]
        items_per_doc = _collect_distinct_per_row(
            doc_indices[has_id], item_indices[has_id], n_docs
        )
        hit_positions = np.flatnonzero(is_hit)
        hit_docs = np.searchsorted(offsets, hit_positions, "right") - 1
        fields = {
            "n_words": np.diff(offsets),
            "hit_words": _collect_distinct_per_row(
                hit_docs, hit_positions - offsets[hit_docs], n_docs
            ),
            "item_ids": pa.ListArray.from_arrays(
                items_per_doc.offsets, self.item_ids.take(items_per_doc.values)
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))


def _split_words(
    data: np.ndarray, byte_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Tokenise a text batch into a flat array of words and each text's offsets into that array."""
    normalised = data.tobytes().translate(_NORMALISATION_TABLE)
    in_word = np.frombuffer(normalised, np.uint8) != 0
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[byte_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_bytes = np.frombuffer(normalised.translate(None, b"\0"), np.uint8)
    words = to_binary_array(word_bytes, np.append(0, np.cumsum(ends - starts + 1)))
    return words, np.searchsorted(starts, byte_offsets)


def _distinct_pairs(
    row_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(row_indices << 32 | values), 1 << 32)


def _collect_distinct_per_row(
    row_indices: np.ndarray, values: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Return the sorted, distinct values for each of ``n_rows`` rows."""
    row_indices, values = _distinct_pairs(row_indices, values)
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.astype(np.int32))
