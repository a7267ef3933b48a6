"""Exact Hamming distance self-join on 64-bit codes, in three phases: plan, probe and verify."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm import pigeonhole
from reelwise.llm.pigeonhole import CODE_BITS, Block, SearchPlan, build_bitmask
from reelwise.session import compute_partition_count
from reelwise.sources.sinks import literal_frame, saved

_BUCKET_COLUMNS = ["mask", "key"]
_PROBES_PER_BATCH = 2**18


def find_pairs_within_distance(
    codes_df: DataFrame,
    distance: int,
    partitions: int | None = None,
    bucket_limit: int = 512,
) -> DataFrame:
    """Return all code pairs ``a, b`` with a Hamming distance of at most ``distance``.

    ``codes_df`` must be materialised, with a distinct, non-null ``code`` column. A pair is emitted
    once per matching bucket. ``partitions`` is the number of bit partitions and defaults to the
    lowest-cost choice for the input size. Skewed buckets with more than ``bucket_limit`` codes are
    split on additional bits before comparison, again using the pigeonhole principle. Neither
    tuning parameter affects which pairs are found.
    """
    if not 0 <= distance < bucket_limit.bit_length():
        raise ValueError(
            "distance must be 0 or more, and bucket_limit at least 2 ** distance"
        )
    plan = plan_search(codes_df, distance, partitions)
    masks = plan.masks
    exploded_df = codes_df.withColumn("mask", F.explode(_long_array_literal(masks)))
    index_df = exploded_df.selectExpr("code", "mask", "code & mask AS key")
    probes_df = _generate_probes(codes_df, plan)
    pair_dfs = []
    while True:
        bucket_sizes_df = index_df.groupBy(*_BUCKET_COLUMNS).count()
        skewed_buckets_df = saved(bucket_sizes_df.filter(F.col("count") > bucket_limit))
        (n_skewed_rows,) = skewed_buckets_df.agg(F.sum("count")).first()
        if not n_skewed_rows:
            return reduce(
                DataFrame.union,
                pair_dfs,
                _verify_candidates(probes_df, index_df, distance),
            )
        non_skewed_dfs = (
            df.join(skewed_buckets_df, _BUCKET_COLUMNS, "left_anti")
            for df in (probes_df, index_df)
        )
        pair_dfs.append(_verify_candidates(*non_skewed_dfs, distance))
        splits = [
            (mask, split_mask)
            for mask in masks
            for split_mask in _build_split_masks(mask, distance)
        ]
        n_output_partitions = compute_partition_count(n_skewed_rows * (distance + 1))
        probes_df, index_df = (
            _split_buckets(
                df.join(skewed_buckets_df, _BUCKET_COLUMNS), splits, n_output_partitions
            )
            for df in (probes_df, index_df)
        )
        masks = sorted({mask | split_mask for mask, split_mask in splits})


def plan_search(
    codes_df: DataFrame, distance: int, partitions: int | None = None
) -> SearchPlan:
    """Partition the bits and build their histograms. The driver collects only fixed-size tables."""
    by_set_bit = (
        codes_df.selectExpr("code", f"explode(sequence(0, {CODE_BITS - 1})) AS bit")
        .filter("bit_get(code, bit) = 1")
        .groupBy("bit")
    )
    cooccurrence = np.zeros((CODE_BITS, CODE_BITS))
    bit_sums_sql = ", ".join(f"sum(bit_get(code, {bit}))" for bit in range(CODE_BITS))
    for bit, counts in by_set_bit.agg(F.expr(f"array({bit_sums_sql})")).collect():
        cooccurrence[bit] = counts
    n_codes = codes_df.count()
    n_bit_partitions = partitions or pigeonhole.choose_partition_count(
        n_codes, distance
    )
    bit_groups = pigeonhole.group_correlated_bits(
        cooccurrence, n_codes, n_bit_partitions
    )
    layout = [pigeonhole.split_into_blocks(bits) for bits in bit_groups]

    masks = _long_array_literal(
        [build_bitmask(bits) for blocks in layout for bits in blocks]
    )
    keys_df = codes_df.withColumn("mask", F.explode(masks)).selectExpr(
        "mask", "code & mask AS key"
    )
    histogram = keys_df.groupBy(*_BUCKET_COLUMNS).count().toArrow()
    bucket_masks, bucket_keys, counts = (
        column.to_numpy() for column in histogram.columns
    )

    def build_block(bits: list[int]) -> Block:
        in_block = bucket_masks == build_bitmask(bits)
        return Block.from_histogram(
            bits, bucket_keys[in_block], counts[in_block], distance
        )

    return SearchPlan(
        [[build_block(bits) for bits in blocks] for blocks in layout], n_codes, distance
    )


def _long_array_literal(values: list[int]) -> Column:
    return F.lit(values).cast("array<long>")


def _generate_probes(codes_df: DataFrame, plan: SearchPlan) -> DataFrame:
    """Generate a probe for every bucket within a code's threshold in each bit partition."""

    def generate_probe_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch["code"].to_numpy()
            for mask, row_indices, flip_masks in plan.probes(codes):
                for chunk in np.array_split(
                    row_indices,
                    1 + len(row_indices) * len(flip_masks) // _PROBES_PER_BATCH,
                ):
                    keys = ((codes[chunk] & mask)[:, None] ^ flip_masks).ravel()
                    probe_codes = codes[chunk].repeat(len(flip_masks))
                    masks = np.full(len(keys), mask, np.int64)
                    yield pa.record_batch(
                        {"code": probe_codes, "mask": masks, "key": keys}
                    )

    return codes_df.select("code").mapInArrow(
        generate_probe_batches, "code long, mask long, key long"
    )


def _verify_candidates(
    probes_df: DataFrame, index_df: DataFrame, distance: int
) -> DataFrame:
    """Join on bucket and filter by distance. Pairs are found both ways, so keep only ``b < a``."""
    left_df = probes_df.withColumnRenamed("code", "a")
    right_df = index_df.withColumnRenamed("code", "b")
    candidates_df = left_df.join(right_df, _BUCKET_COLUMNS)
    return candidates_df.filter(f"b < a AND bit_count(a ^ b) <= {distance}").select(
        "a", "b"
    )


def _build_split_masks(mask: int, distance: int) -> list[int]:
    """Split the bits outside ``mask`` into ``distance + 1`` masks; a match agrees on at least one."""
    unmasked_bits = [bit for bit in range(CODE_BITS) if not mask >> bit & 1]
    return [
        build_bitmask(bits)
        for bits in pigeonhole.split_evenly(unmasked_bits, distance + 1)
    ]


def _split_buckets(
    df: DataFrame, splits: list[tuple[int, int]], n_output_partitions: int
) -> DataFrame:
    """Replicate each row once per split mask, extending its bucket mask and key with those bits."""
    splits_df = F.broadcast(
        literal_frame(df.sparkSession, splits, "mask long, extra long")
    )
    bucket_exprs = ["mask | extra AS mask", "key | code & extra AS key"]
    return saved(df.join(splits_df, "mask").selectExpr("code", *bucket_exprs)).coalesce(
        n_output_partitions
    )
