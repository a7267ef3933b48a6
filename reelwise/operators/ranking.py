"""Deterministic ranking that avoids sorting a large group or table in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.functions.numbers import round_half_up
from reelwise.session import materialize

ROWS_PER_WINDOW = 500_000
# Up to this k, Spark pushes the per-group limit down to each map task, before the shuffle.
_MAX_PUSHDOWN_K = 1000
_NUM_SALTS = 256
# Up to this k, the top rows of all partitions are merged in a single task.
_MAX_MERGE_K = 50_000
# monotonically_increasing_id stores the row number in its low bits and the partition id above them.
_ROW_BITS = 33


def score_desc_order(score: str, tie_breaker: str) -> list[Column]:
    """Return the sort order for all rankings: rounded score descending, then id in byte order."""
    return [round_half_up(score).desc(), F.col(tie_breaker)]


def with_row_number(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    rank: str,
) -> DataFrame:
    """Add a 1-based row number within each group. Intended for groups of bounded size."""
    return df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )


def top_k(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
    rank: str | None = None,
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based rank column if ``rank`` is given.

    Large groups are ranked in two stages, so the final task receives only partial top-k results.
    ``order_by`` must end with a plain column that is unique within each group.
    """
    if k > _MAX_PUSHDOWN_K:
        salted_keys = [*group_by, F.pmod(F.xxhash64(order_by[-1]), F.lit(_NUM_SALTS))]
        df = (
            with_row_number(df, salted_keys, order_by, "_rank")
            .filter(f"_rank <= {k}")
            .drop("_rank")
        )
    top_df = with_row_number(df, group_by, order_by, "_rank").filter(f"_rank <= {k}")
    return top_df.withColumnRenamed("_rank", rank) if rank else top_df.drop("_rank")


def global_top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int | None, rank: str
) -> DataFrame:
    """Return the top ``k`` rows overall with a 1-based rank, or all rows if ``k`` is None."""
    if k is not None and k <= _MAX_MERGE_K:
        top_df = (
            df.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
        )
        return top_df.withColumn(rank, F.expr("int(monotonically_increasing_id() + 1)"))
    indexed_df, _ = with_global_index(df, order_by, rank)
    ranked_df = indexed_df.withColumn(rank, F.expr(f"int({rank} + 1)"))
    return ranked_df if k is None else ranked_df.filter(f"{rank} <= {k}")


def rank_within(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], rank: str
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size.

    If any group is too large for one task, the table is sorted globally and each row is ranked by
    its offset from the start of its group. ``df`` is read twice, so it should be materialized.
    """
    if df.groupBy(*group_by).count().filter(f"count > {ROWS_PER_WINDOW}").isEmpty():
        return with_row_number(df, group_by, order_by, rank)
    indexed_df, _ = with_global_index(df, [*group_by, *order_by], rank)
    group_offsets = materialize(
        indexed_df.groupBy(*group_by).agg(F.min(rank).alias("_first"))
    )
    joined_df = indexed_df.join(group_offsets, list(group_by))
    return joined_df.selectExpr(*df.columns, f"int({rank} - _first + 1) AS {rank}")


def with_global_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> tuple[DataFrame, int]:
    """Add a 0-based index in global sort order, and return the result with its row count.

    Rows are numbered within their range partition and offset by the sizes of the preceding
    partitions. The sort is materialized, which also pins its sampled range boundaries.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(index_col, F.monotonically_increasing_id())
    )
    partition_expr = f"int(shiftright({index_col}, {_ROW_BITS}))"
    sizes = dict(sorted_df.groupBy(F.expr(partition_expr)).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_expr}]"
    )
    global_index = F.expr(f"{offset_expr} + {index_col} % {1 << _ROW_BITS}")
    return sorted_df.withColumn(index_col, global_index), sum(sizes.values())
