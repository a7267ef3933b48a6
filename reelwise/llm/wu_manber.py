"""Wu-Manber (1994) multi-pattern search over sequences of integer symbols."""

from dataclasses import dataclass

import numpy as np

_MAX_BLOCK_SIZE = 3
_LANE_LENGTH = 256
_MIX = np.uint64(0x9E3779B97F4A7C15)
_HASH_BITS = np.uint64(32)


@dataclass(frozen=True)
class PatternTable:
    """Distinct equal-length patterns, stored as slices of ``symbols`` at the ``starts`` offsets.

    ``shifts`` maps the hash of a block of symbols to how far a window ending in that block can
    advance without missing a match. ``keys`` sorts the patterns into buckets by the hash of their
    last block, and within a bucket by the hash of their prefix.
    """

    length: int
    symbols: np.ndarray
    starts: np.ndarray
    keys: np.ndarray
    shifts: np.ndarray

    @classmethod
    def build(
        cls, symbols: np.ndarray, starts: np.ndarray, length: int
    ) -> tuple["PatternTable", np.ndarray]:
        """Return the table and the id assigned to the pattern at each offset in ``starts``."""
        keys = _bucket_keys(symbols, starts, length)
        order = np.argsort(keys, kind="stable")
        keys, starts = keys[order], starts[order]
        is_new = np.append(
            True, ~_windows_equal(symbols, starts[1:], symbols, starts[:-1], length)
        )
        pattern_ids = np.empty(len(order), np.int64)
        pattern_ids[order] = is_new.cumsum() - 1
        keys, starts = keys[is_new], starts[is_new]

        block_size = _block_size(length)
        n_blocks = min(len(symbols), len(starts) * length)
        max_shift = min(length - block_size + 1, np.iinfo(np.uint8).max)
        shifts = np.full(1 << (16 * n_blocks).bit_length(), max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            hashes = _hash_windows(
                symbols, starts + (length - block_size - shift), block_size
            )
            shifts[hashes & (len(shifts) - 1)] = shift
        return cls(length, symbols, starts, keys, shifts), pattern_ids

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern id of every match, including overlapping matches."""
        windows = self.stops(text)
        keys = _bucket_keys(text, windows, self.length)
        pattern_ids, ends = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )
        matches = [(windows[:0], pattern_ids[:0])]
        while (pending := pattern_ids < ends).any():
            windows = windows[pending]
            pattern_ids = pattern_ids[pending]
            ends = ends[pending]
            is_match = _windows_equal(
                text, windows, self.symbols, self.starts[pattern_ids], self.length
            )
            matches.append((windows[is_match], pattern_ids[is_match]))
            pattern_ids = pattern_ids + 1
        starts, matched_ids = zip(*matches, strict=True)
        return np.concatenate(starts), np.concatenate(matched_ids)

    def stops(self, text: np.ndarray) -> np.ndarray:
        """Return the start offsets of candidate windows that the shift table cannot skip.

        The text is split into lanes with one cursor each, so one vectorised step advances them all.
        """
        block_size = _block_size(self.length)
        n_windows = len(text) - self.length + 1
        cursors = np.arange(0, n_windows, _LANE_LENGTH)
        ends = np.minimum(cursors + _LANE_LENGTH, n_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            hashes = _hash_windows(
                text, cursors + (self.length - block_size), block_size
            )
            shifts = self.shifts[hashes & (len(self.shifts) - 1)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < ends
            cursors = cursors[in_bounds]
            ends = ends[in_bounds]
        return np.concatenate(candidates)


def _block_size(length: int) -> int:
    return min(_MAX_BLOCK_SIZE, (length + 1) // 2)


def _hash_windows(symbols: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a 32-bit hash of the ``width`` symbols at each start offset."""
    state = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        state = (state + symbols[starts + offset].astype(np.uint64)) * _MIX
    return state >> _HASH_BITS


def _bucket_keys(symbols: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    prefix_len = length - _block_size(length)
    return _hash_windows(
        symbols, starts + prefix_len, length - prefix_len
    ) << _HASH_BITS | _hash_windows(symbols, starts, prefix_len)


def _windows_equal(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    length: int,
) -> np.ndarray:
    is_equal = np.ones(len(left_starts), bool)
    for offset in range(length):
        is_equal &= left[left_starts + offset] == right[right_starts + offset]
    return is_equal
