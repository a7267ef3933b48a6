"""NumPy helpers for processing blocks of rows within a Spark task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.functions.numbers import ROUNDING_SCALE

# Arrays of this length fit in the CPU cache.
VALUES_PER_STEP = 100_000


def factorize(*columns: pa.ChunkedArray) -> tuple[pa.Array, list[np.ndarray]]:
    """Return a shared dictionary of distinct values in first-seen order, and each column's codes."""
    combined = pa.chunked_array(
        [chunk for column in columns for chunk in column.chunks], columns[0].type
    )
    encoded = combined.combine_chunks().dictionary_encode(null_encoding="encode")
    end_offsets = np.cumsum([len(column) for column in columns])
    return encoded.dictionary, np.split(
        encoded.indices.to_numpy().astype(int), end_offsets[:-1]
    )


def encode(*columns: pa.ChunkedArray) -> tuple[pa.Array, list[np.ndarray]]:
    """Return a shared dictionary of distinct values sorted bytewise, and each column's codes."""
    dictionary, codes = factorize(*columns)
    order = pc.sort_indices(dictionary).to_numpy()
    code_map = np.empty(len(order), int)
    code_map[order] = np.arange(len(order))
    return dictionary.take(order), [code_map[column_codes] for column_codes in codes]


def list_lengths(lists: pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list."""
    return pc.list_value_length(lists).to_numpy()


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts + lengths - np.cumsum(lengths), lengths
    )


def find_key_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal keys. Keys must be non-negative."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1) != 0)
    return starts, np.diff(starts, append=len(keys))


def batch_by_group(groups: np.ndarray, work: np.ndarray) -> list[slice]:
    """Slice rows sorted by group into batches of about ``VALUES_PER_STEP`` work, keeping groups intact."""
    group_starts, group_sizes = find_key_runs(groups)
    batch_ids = np.cumsum(np.add.reduceat(work, group_starts)) // VALUES_PER_STEP
    batch_starts, batch_sizes = find_key_runs(np.repeat(batch_ids, group_sizes))
    return list(map(slice, batch_starts, batch_starts + batch_sizes))


def sum_rows_by_label(labels: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Sum the rows of ``values`` for each label in ``range(count)``."""
    return np.column_stack([np.bincount(labels, column, count) for column in values.T])


def leaders(
    groups: np.ndarray,
    scores: np.ndarray,
    k: int,
    ids: tuple[pa.Array, np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and 1-based ranks of each group's top ``k`` finite scores.

    ``groups`` must be ascending. Scores are compared at nine decimals and ties keep their input order,
    so rows sorted by id within their group rank as they do in ``ranking.score_desc_order``.
    Otherwise, pass ``ids`` to break ties: the distinct ids and each row's index into them. Only the
    ids of the few top-k candidates are then sorted.
    """
    score_keys = np.floor(scores * ROUNDING_SCALE + 0.5)
    starts, sizes = find_key_runs(groups)
    limits = np.minimum(sizes, k)
    # A fast sort on an approximate composite key leaves few rows per group for the exact, stable sort.
    approx_keys = groups - score_keys / (4 * np.abs(score_keys).max(initial=1))
    cutoffs = np.sort(approx_keys)[starts + limits - 1]
    candidates = np.flatnonzero(approx_keys <= np.repeat(cutoffs, sizes))
    if ids is not None:
        dictionary, codes = ids
        candidates = candidates[
            pc.sort_indices(dictionary.take(codes[candidates])).to_numpy()
        ]
    ranked = candidates[np.lexsort((-score_keys[candidates], groups[candidates]))]
    return ranked[ranges(find_key_runs(groups[ranked])[0], limits)], ranges(
        np.ones_like(limits), limits
    )
