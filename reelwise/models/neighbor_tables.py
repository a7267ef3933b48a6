"""Operations on neighbour tables, independent of the similarity metric."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.columns import ITEM, NEIGHBOR, NEIGHBOR_COLUMNS, NEIGHBOR_RANK, SIMILARITY
from reelwise.models.neighbor_lists import collect_neighbor_lists
from reelwise.operators.blocks import compute_bucket_count, map_block_pairs, with_bucket
from reelwise.operators.components import connected_components
from reelwise.operators.packed import PACKED, unpack
from reelwise.operators.ranking import score_desc_order, rank_within, top_k
from reelwise.operators.skew import enable_skew_split
from reelwise.operators.stacking import union_by_name
from reelwise.session import materialize
from reelwise.sources import sinks

MAX_LINK_RANK = 3
PREVIOUS_RANK = "previous_rank"

_NEIGHBOR_ARROW_TYPES = (pa.string(), pa.string(), pa.int32(), pa.float64())


def select_top_neighbors(similarities: DataFrame, k: int) -> DataFrame:
    """Select each item's top ``k`` neighbours from directed similarities."""
    order = score_desc_order(SIMILARITY, NEIGHBOR)
    return top_k(similarities, [ITEM], order, k, NEIGHBOR_RANK).select(
        *NEIGHBOR_COLUMNS
    )


def reverse_neighbors(neighbors: DataFrame) -> DataFrame:
    """Swap item and neighbour in every pair and re-rank, without truncating the lists."""
    swapped = neighbors.selectExpr(
        f"{NEIGHBOR} AS {ITEM}", f"{ITEM} AS {NEIGHBOR}", SIMILARITY
    )
    ranked = rank_within(
        swapped, [ITEM], score_desc_order(SIMILARITY, NEIGHBOR), NEIGHBOR_RANK
    )
    return ranked.select(*NEIGHBOR_COLUMNS)


def join_neighbor_rank(
    neighbors: DataFrame, other: DataFrame, rank_col: str
) -> DataFrame:
    """Add each pair's rank in ``other`` as ``rank_col``, or null if the pair is absent.

    Equivalent to a left join on item and neighbour, but shuffles the tables as packed lists.
    Both inputs should already be saved.
    """
    num_buckets = compute_bucket_count(
        neighbors.sparkSession, neighbors.select().union(other.select()).count()
    )
    # Zero out the unused similarities, since equal values take no space when packed.
    inputs = neighbors, other.withColumn(SIMILARITY, F.lit(0.0))
    lists = (
        collect_neighbor_lists(df.select(*NEIGHBOR_COLUMNS), packed=True)
        for df in inputs
    )
    left, right = (with_bucket(df, ITEM, num_buckets) for df in lists)

    def join_blocks(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        ranks = (
            _explode_neighbor_lists(right_block)
            .drop_columns(SIMILARITY)
            .rename_columns([ITEM, NEIGHBOR, rank_col])
        )
        joined = _explode_neighbor_lists(left_block).join(
            ranks, [ITEM, NEIGHBOR], use_threads=False
        )
        return joined.sort_by([(ITEM, "ascending"), (NEIGHBOR_RANK, "ascending")])

    schema = pa.schema(
        [*zip(NEIGHBOR_COLUMNS, _NEIGHBOR_ARROW_TYPES), (rank_col, pa.int32())]
    )
    return map_block_pairs(left, right, num_buckets, join_blocks, schema)


def compute_neighbor_overlap(
    audience_neighbors: DataFrame, content_neighbors: DataFrame
) -> DataFrame:
    """For each item with audience neighbours, count how many are also content neighbours."""
    return (
        join_neighbor_rank(audience_neighbors, content_neighbors, "alike")
        .groupBy(ITEM)
        .agg(
            F.expr("count(*) AS audience_neighbors"),
            F.expr("count(alike) AS shared_neighbors"),
            F.expr(
                f"sum(IF(alike > 0, {SIMILARITY}, 0)) / sum({SIMILARITY}) AS explained_share"
            ),
        )
    )


def upsert_neighbor_lists(
    existing: DataFrame, items: DataFrame, updates: DataFrame
) -> DataFrame:
    """Replace the lists of ``items`` with ``updates`` and add each pair's ``previous_rank``."""
    # Nearly all lists are usually replaced, so select the few unchanged ones with a semi join.
    existing_ids = existing.filter(f"{NEIGHBOR_RANK} = 1").select(ITEM)
    unchanged = existing.join(
        sinks.saved(existing_ids.join(items, ITEM, "left_anti")), ITEM, "left_semi"
    )
    unchanged = unchanged.select(
        *NEIGHBOR_COLUMNS, F.col(NEIGHBOR_RANK).alias(PREVIOUS_RANK)
    )
    return union_by_name(
        [unchanged, join_neighbor_rank(sinks.saved(updates), existing, PREVIOUS_RANK)]
    )


def group_mutual_neighbors(
    items: DataFrame, neighbors: DataFrame, max_rank: int = MAX_LINK_RANK
) -> DataFrame:
    """Group ``items`` into connected components of the mutual nearest neighbour graph.

    Two items share an edge if each lists the other at ``max_rank`` or better.
    """
    edges = materialize(
        neighbors.filter(f"{NEIGHBOR_RANK} <= {max_rank}")
        .groupBy(
            F.least(ITEM, NEIGHBOR).alias("a"), F.greatest(ITEM, NEIGHBOR).alias("b")
        )
        .count()
        .filter("count = 2")
    )
    combined = union_by_name(
        [
            items.selectExpr(ITEM, f"{ITEM} AS group_id"),
            connected_components(edges).toDF(ITEM, "group_id"),
            edges.selectExpr(f"explode(array(a, b)) AS {ITEM}", "true AS linked"),
        ]
    )
    members = materialize(
        combined.groupBy(ITEM).agg(
            F.min("group_id").alias("group_id"), F.expr("int(count(linked)) AS links")
        )
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    members_with_size = members.join(enable_skew_split(group_sizes), "group_id")
    return members_with_size.select(ITEM, "group_id", "group_size", "links")


def _explode_neighbor_lists(packed_lists: pa.Table) -> pa.Table:
    sizes, neighbors, similarities = unpack(packed_lists[PACKED])
    items = packed_lists[ITEM].take(np.repeat(np.arange(len(sizes)), sizes))
    ranks = pc.list_flatten(packed_lists[NEIGHBOR_RANK])
    return pa.table([items, neighbors, ranks, similarities], names=NEIGHBOR_COLUMNS)
