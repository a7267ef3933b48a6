"""Longest common subsequence (LCS) in linear space (Hirschberg, 1975)."""

from collections.abc import Hashable, Sequence

import numpy as np


def find_lcs_positions(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``."""
    symbol_ids = {
        value: symbol_id for symbol_id, value in enumerate(set(left) & set(right))
    }
    positions = [i for i, value in enumerate(left) if value in symbol_ids]
    left_ids = [symbol_ids[left[i]] for i in positions]
    right_ids = [symbol_ids[value] for value in right if value in symbol_ids]
    return [positions[i] for i in _align(left_ids, right_ids)]


def _align(left: list[int], right: list[int]) -> list[int]:
    if left == right:
        return list(range(len(left)))
    if len(left) <= 1 or not right:
        return [i for i, value in enumerate(left) if value in right]
    mid = len(left) // 2
    prefix_lengths = _compute_lcs_prefix_lengths(left[:mid], right)
    suffix_lengths = _compute_lcs_prefix_lengths(left[mid:][::-1], right[::-1])[::-1]
    split_index = int((prefix_lengths + suffix_lengths).argmax())
    suffix_positions = _align(left[mid:], right[split_index:])
    return _align(left[:mid], right[:split_index]) + [mid + i for i in suffix_positions]


def _compute_lcs_prefix_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    right_values = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        extended_lengths = lengths[:-1] + (right_values == value)
        lengths[1:] = np.maximum.accumulate(np.maximum(lengths[1:], extended_lengths))
    return lengths
