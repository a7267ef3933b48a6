"""Plan a Hamming distance search using the general pigeonhole principle (Qin et al., 2018).

Split the bits into m partitions and assign thresholds of at least -1 that sum to d - m + 1. Any two
codes within distance d are then within the threshold in at least one partition. Every such
allocation gives exact results, so each code uses the one with the fewest estimated candidates.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import ceil, comb

import numpy as np

CODE_BITS = 64
# Cost of shuffling one probe, relative to verifying one candidate.
PROBE_COST = 4
_BLOCK_BITS = 11


def build_bitmask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit integer with only the given bits set."""
    return sum(-(1 << bit) if bit == CODE_BITS - 1 else 1 << bit for bit in bits)


def split_evenly(bits: Sequence[int], n_groups: int) -> list[list[int]]:
    """Split bits into consecutive groups whose sizes differ by at most one."""
    return [group.tolist() for group in np.array_split(np.array(bits, int), n_groups)]


def split_into_blocks(bits: Sequence[int]) -> list[list[int]]:
    """Split a partition's bits into blocks small enough for an exact histogram."""
    return split_evenly(bits, ceil(len(bits) / _BLOCK_BITS))


def choose_partition_count(n_codes: int, distance: int) -> int:
    """Return the lowest-cost partition count, assuming uniformly distributed codes.

    More codes require wider keys.
    """

    def estimate_cost(count: int) -> float:
        widths = [len(bits) for bits in split_evenly(range(CODE_BITS), count)]
        costs = [
            _hamming_ball_sizes(w, distance) * (PROBE_COST + n_codes / 2**w)
            for w in widths
        ]
        (thresholds,) = allocate_thresholds([cost[None, :] for cost in costs], distance)
        search_cost = sum(
            cost[t] for cost, t in zip(costs, thresholds, strict=True) if t >= 0
        )
        return search_cost + PROBE_COST * count

    return min(range(1, distance + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, n_codes: int, count: int
) -> list[list[int]]:
    """Greedily group the most correlated bits into ``count`` partitions, filling one at a time.

    ``cooccurrence[i, j]`` counts the codes with both bits set. Concentrating the skew in a few
    partitions keeps the others selective, so threshold allocation can favour them.
    """
    joint_prob = cooccurrence / max(n_codes, 1)
    covariance = joint_prob - np.outer(joint_prob.diagonal(), joint_prob.diagonal())
    scale = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    # Treat constant bits as fully correlated: like duplicate bits, they add no information.
    abs_corr = np.divide(
        np.abs(covariance), scale, out=np.ones_like(joint_prob), where=scale > 0
    )
    unassigned = list(range(CODE_BITS))
    partitions = []
    for size in map(len, split_evenly(unassigned, count)):
        bits: list[int] = []
        while len(bits) < size:
            bits.append(
                unassigned.pop(
                    abs_corr[np.ix_(unassigned, bits or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(bits)
    return partitions


def allocate_thresholds(costs: Sequence[np.ndarray], distance: int) -> np.ndarray:
    """Return the minimum-cost thresholds for each code (rows) and partition (columns).

    ``costs[p][c, t]`` is the cost of threshold t in partition p for code c. Dynamic programming
    allocates ``distance + 1`` units; a partition that receives u units has threshold u - 1.
    """
    n_codes, budget = len(costs[0]), distance + 1
    min_costs = np.full((n_codes, budget + 1), np.inf)
    min_costs[:, 0] = 0
    choices = []
    for cost in costs:
        option_costs = np.full((budget + 1, n_codes, budget + 1), np.inf)
        option_costs[0] = min_costs
        for units in range(1, budget + 1):
            option_costs[units, :, units:] = (
                min_costs[:, :-units] + cost[:, units - 1, None]
            )
        min_costs = option_costs.min(axis=0)
        choices.append(option_costs.argmin(axis=0))
    remaining = np.full(n_codes, budget)
    thresholds = []
    for choice in reversed(choices):
        units = choice[np.arange(n_codes), remaining]
        remaining = remaining - units
        thresholds.append(units - 1)
    return np.column_stack(thresholds[::-1])


@dataclass(frozen=True)
class Block:
    """The Hamming distance distribution over a subset of bits.

    ``shares[v, d]`` is the fraction of codes that differ from value v in exactly d of these bits.
    """

    bits: list[int]
    shares: np.ndarray

    @classmethod
    def from_histogram(
        cls, bits: list[int], codes: np.ndarray, counts: np.ndarray, distance: int
    ) -> "Block":
        """Build a block from ``codes`` and their ``counts``, considering only ``bits``."""
        values = np.arange(1 << len(bits))
        histogram = np.bincount(
            _extract_bits(codes, bits), counts / counts.sum(), len(values)
        )
        fractions = np.zeros((len(values), distance + 1))
        for flip_mask in _generate_flip_masks(range(len(bits)), distance).tolist():
            fractions[:, flip_mask.bit_count()] += histogram[values ^ flip_mask]
        return cls(bits, fractions)


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions, each a list of blocks, with the code statistics used to estimate costs."""

    partitions: list[list[Block]]
    n_codes: int
    distance: int

    @property
    def masks(self) -> list[int]:
        """The bitmask of each partition."""
        return [
            build_bitmask(_flatten_block_bits(blocks)) for blocks in self.partitions
        ]

    def thresholds(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's threshold in each partition; -1 means the partition is skipped."""
        return allocate_thresholds(
            [self._costs(blocks, codes) for blocks in self.partitions], self.distance
        )

    def probes(self, codes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (partition mask, indices into ``codes``, flip masks) per partition and threshold."""
        for blocks, thresholds in zip(
            self.partitions, self.thresholds(codes).T, strict=True
        ):
            bits = _flatten_block_bits(blocks)
            for threshold in np.unique(thresholds[thresholds >= 0]).tolist():
                row_indices = np.flatnonzero(thresholds == threshold)
                yield build_bitmask(bits), row_indices, _generate_flip_masks(
                    bits, threshold
                )

    def _costs(self, blocks: list[Block], codes: np.ndarray) -> np.ndarray:
        """Estimate candidate plus probe cost for each threshold, assuming independent blocks."""
        expected_counts = np.zeros((len(codes), self.distance + 1))
        expected_counts[:, 0] = self.n_codes
        for block in blocks:
            fractions = block.shares[_extract_bits(codes, block.bits)]
            for d in reversed(range(self.distance + 1)):
                expected_counts[:, d] = (
                    expected_counts[:, : d + 1] * fractions[:, d::-1]
                ).sum(axis=1)
        n_probes = _hamming_ball_sizes(len(_flatten_block_bits(blocks)), self.distance)
        return expected_counts.cumsum(axis=1) + PROBE_COST * n_probes


def _flatten_block_bits(blocks: list[Block]) -> list[int]:
    return [bit for block in blocks for bit in block.bits]


def _hamming_ball_sizes(width: int, distance: int) -> np.ndarray:
    return np.cumsum([float(comb(width, d)) for d in range(distance + 1)])


def _generate_flip_masks(bits: Sequence[int], max_flips: int) -> np.ndarray:
    subsets = (
        subset for count in range(max_flips + 1) for subset in combinations(bits, count)
    )
    return np.array([build_bitmask(subset) for subset in subsets], np.int64)


def _extract_bits(codes: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Extract the given bits from each code and pack them into the low bits of an integer."""
    return sum((codes >> bit & 1) << i for i, bit in enumerate(bits))
