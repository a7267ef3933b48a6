"""Tests that block and task sizes stay bounded as the table grows."""

import pyarrow as pa

from reelwise.operators import blocks


def test_block_and_task_sizes_are_bounded(spark):
    num_values = 200_000_000
    num_buckets = blocks.compute_bucket_count(spark, num_values)
    df = blocks.with_bucket(spark.range(50), "id", num_buckets)
    schema = pa.schema({"id": pa.int64()})
    mapped_df = blocks.map_blocks(
        df, num_buckets, lambda block: block.select(["id"]), schema
    )
    assert num_values / num_buckets <= 1_000_000
    assert num_values / mapped_df.rdd.getNumPartitions() <= 16_000_000
    assert sorted(row.id for row in mapped_df.collect()) == list(range(50))
