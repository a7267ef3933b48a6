"""Byte-level prediction by partial matching (PPM): escape method C with exclusion (Moffat, 1990).

An n-gram of up to seven bytes is packed into one integer: a leading 1 bit followed by its bytes. A
context tree is stored as two sorted arrays; dropping a node's oldest byte gives its parent.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

MAX_ORDER = 6
_GRAMS_AT_ONCE = 3 * 2**20
_EMPTY_GRAM = 1
_LEADING_BITS = 256 ** np.arange(MAX_ORDER + 2, dtype=np.int64)


def iter_byte_ngrams(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Encode each byte of a batch with up to ``order`` preceding bytes from the same text.

    Yields the n-grams and the text offsets into them. Very long input is split into several chunks.
    """
    for start in range(0, len(data), _GRAMS_AT_ONCE):
        overlap = min(start, order)
        chunk = data[start - overlap : start + _GRAMS_AT_ONCE]
        chunk_offsets = np.clip(offsets - (start - overlap), 0, len(chunk))
        yield _encode_ngrams(chunk, chunk_offsets, order)[overlap:], np.maximum(
            chunk_offsets - overlap, 0
        )


def _encode_ngrams(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    padded = np.concatenate([np.zeros(order, np.uint8), data])
    grams = np.full(len(data), _EMPTY_GRAM, np.int64)
    for step in range(order + 1):
        grams <<= 8
        grams |= padded[step : step + len(data)]
    for position in range(order):
        prefix_idx = offsets[:-1] + position
        prefix_idx = prefix_idx[prefix_idx < offsets[1:]]
        leading_bit = _LEADING_BITS[position + 1]
        grams[prefix_idx] = grams[prefix_idx] & (leading_bit - 1) | leading_bit
    return grams


def count_suffixes(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return partial counts of the n-grams and all their suffixes; callers must sum them by key."""
    levels = [np.unique(grams, return_counts=True)]
    while (has_context := _has_context(levels[-1][0])).any():
        keys, counts = levels[-1]
        suffixes, inverse = np.unique(
            _drop_oldest_byte(keys[has_context]), return_inverse=True
        )
        levels.append(
            (suffixes, np.bincount(inverse, counts[has_context]).astype(np.int64))
        )
    keys, counts = zip(*levels, strict=True)
    return np.concatenate(keys), np.concatenate(counts)


@dataclass(frozen=True)
class ContextTree:
    """Static PPM model for one language, storing symbol and escape code lengths in bits."""

    grams: np.ndarray
    symbol_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(cls, grams: np.ndarray, counts: np.ndarray) -> "ContextTree":
        """Build a tree from counts of distinct n-grams, which must include all their suffixes.

        An escape excludes the symbols seen in its context. They also occur in every shorter
        context, so exclusion only rescales the parent and can be included in the escape cost.
        """
        sort_idx = np.argsort(grams)
        grams, counts = grams[sort_idx], counts[sort_idx]
        contexts, node_idx, n_symbols = np.unique(
            grams >> 8, return_inverse=True, return_counts=True
        )
        mass = np.bincount(node_idx, counts) + n_symbols
        has_context = _has_context(grams)
        parent_counts = counts[
            np.searchsorted(grams, _drop_oldest_byte(grams[has_context]))
        ]
        excluded_mass = np.bincount(
            node_idx[has_context], parent_counts, len(contexts)
        )[1:]
        parent_mass = mass[np.searchsorted(contexts, _drop_oldest_byte(contexts[1:]))]
        # The root is at index 0; it escapes to a uniform distribution over unseen bytes.
        rescale = np.concatenate(
            [[max(256 - n_symbols[0], 1)], 1 - excluded_mass / parent_mass]
        )
        return cls(
            grams,
            np.log2(mass[node_idx] / counts),
            contexts,
            np.log2(mass / n_symbols * rescale),
        )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        while len(pending):
            idx, found = _lookup_sorted(self.grams, grams)
            bits[pending[found]] += self.symbol_bits[idx[found]]
            pending, grams = pending[~found], grams[~found]
            idx, found = _lookup_sorted(self.contexts, grams >> 8)
            bits[pending[found]] += self.escape_bits[idx[found]]
            has_context = _has_context(grams)
            pending = pending[has_context]
            grams = _drop_oldest_byte(grams[has_context])
        return bits


def _has_context(grams: np.ndarray) -> np.ndarray:
    return grams >> 8 != _EMPTY_GRAM


def _drop_oldest_byte(grams: np.ndarray) -> np.ndarray:
    leading_bit = _LEADING_BITS[np.searchsorted(_LEADING_BITS, grams, side="right") - 2]
    return grams & (leading_bit - 1) | leading_bit


def _lookup_sorted(
    sorted_keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    idx = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    return idx, sorted_keys[idx] == wanted
