"""Text column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of Unicode letters, numbers and underscores.
WORD_PATTERN = r"[\p{L}\p{N}_]+"


def words(text_col: str) -> Column:
    """Tokenise a text column into lowercase words, preserving their order."""
    return F.regexp_extract_all(F.lower(text_col), F.lit(WORD_PATTERN), 0)


def unigrams_and_bigrams(tokens_col: str) -> Column:
    """Return the tokens of an array column followed by their space-joined bigrams."""
    bigram_count = f"greatest(size({tokens_col}) - 1, 0)"
    left, right = (
        F.expr(f"slice({tokens_col}, {start}, {bigram_count})") for start in (1, 2)
    )
    bigrams = F.zip_with(
        left, right, lambda first, second: F.concat_ws(" ", first, second)
    )
    return F.concat(tokens_col, bigrams)
