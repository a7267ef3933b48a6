"""An approximate membership filter that drops unmatched rows before a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS_PER_HASH = 16
_MAX_BITMAP_WORDS = 2**20


def might_contain(lookup_df: DataFrame, column: str) -> Column:
    """Build a predicate that tests whether a row's 64-bit hash may be in ``lookup_df``.

    False positives are possible, but false negatives are not. The hashes are shared as a bitmap of
    at most 8 MB, which filters rows before a join shuffles them. With billions of hashes the bitmap
    saturates and every row reaches the join. ``lookup_df`` should be materialized. ``column`` may
    also be an expression over columns that both tables have, with the same types.
    """
    n_words = min(lookup_df.count() * _BITS_PER_HASH // 64 + 1, _MAX_BITMAP_WORDS)
    word_index = f"pmod(shiftright({column}, 6), {n_words})"
    bit_index = f"int({column} & 63)"
    zero_words = lookup_df.sparkSession.range(n_words).selectExpr(
        "id AS word", "0L AS bits"
    )
    bit_masks = zero_words.union(
        lookup_df.selectExpr(word_index, f"shiftleft(1L, {bit_index})")
    )
    words = bit_masks.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    bitmap = words.selectExpr(
        "sort_array(collect_list(struct(word, bits))).bits"
    ).scalar()
    return F.bit_get(bitmap[F.expr(word_index)], F.expr(bit_index)) == 1
