"""Item-item dot products over shared users.

Each user's history is split into bounded-size chunks, and chunk pairs are distributed across tasks
to avoid skew from heavy users. Each item pair is generated once per user, and the products are
partially aggregated within the task before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.columns import ITEM, NEIGHBOR, SIMILARITY, STRENGTH, USER
from reelwise.operators.skew import enable_skew_split
from reelwise.session import full_width, materialize

CHUNK_ITEMS = 500
NORM_EXPR = f"sqrt(sum(double({STRENGTH}) * {STRENGTH})) AS norm"
WEIGHT_EXPR = f"{STRENGTH} / norm AS weight"


def with_history_lengths(strengths: DataFrame) -> DataFrame:
    """Add the user's item count as ``length``."""
    lengths = strengths.groupBy(USER).agg(F.count("*").alias("length"))
    return strengths.join(enable_skew_split(lengths), USER)


def normalise_strengths(strengths: DataFrame) -> DataFrame:
    """L2-normalise strengths per item as ``weight`` and add the user's item count as ``length``."""
    norms = strengths.groupBy(ITEM).agg(F.expr(NORM_EXPR))
    with_norms = with_history_lengths(strengths).join(enable_skew_split(norms), ITEM)
    return materialize(with_norms.selectExpr(USER, ITEM, "length", WEIGHT_EXPR))


def products(weights: DataFrame, active_condition: str | None = None) -> DataFrame:
    """Return the weight product ``part`` for each user and item pair ``a, b``, with ``a < b``.

    Pairs in which neither entry satisfies ``active_condition`` are pruned before the shuffle.
    """
    chunk_pairs = (
        _assign_chunks(weights, active_condition)
        .withColumn("other", F.expr("explode(sequence(0, chunks_to_meet - 1))"))
        .selectExpr(
            USER,
            "least(chunk, other) low",
            "greatest(chunk, other) high",
            "chunk",
            "entry",
        )
        .repartition(full_width(weights.sparkSession), USER, "low", "high")
        .groupBy(USER, "low", "high")
        .agg(
            F.expr("collect_list(entry) FILTER (WHERE chunk = low) AS ours"),
            F.expr("collect_list(entry) FILTER (WHERE chunk = high) AS theirs"),
        )
    )
    # Within a single chunk, pair each entry only with earlier ones to avoid duplicates.
    partner_slots = "array_repeat(0Y, IF(low = high, place, size(theirs)))"
    return (
        chunk_pairs.selectExpr(
            "low", "high", "theirs", "posexplode(ours) AS (place, one)"
        )
        .selectExpr("theirs", "one", f"posexplode({partner_slots}) AS (at, unused)")
        .selectExpr(
            "least(one.item, theirs[at].item) AS a",
            "greatest(one.item, theirs[at].item) AS b",
            "one.weight * theirs[at].weight AS part",
        )
    )


def sum_by_pair(parts: DataFrame) -> DataFrame:
    """Sum the partial products of each item pair as ``similarity``."""
    return parts.groupBy("a", "b").agg(F.sum("part").alias(SIMILARITY))


def to_candidate_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Convert two item columns to candidate pairs for scoring, with ``a < b`` and zero ``part``."""
    non_self_pairs = df.filter(f"{left_col} != {right_col}")
    return non_self_pairs.selectExpr(
        f"least({left_col}, {right_col}) a",
        f"greatest({left_col}, {right_col}) b",
        "0D part",
    )


def add_profile_similarity(
    pairs: DataFrame, profiles: DataFrame, similarity_expr: str
) -> DataFrame:
    """Add ``similarity_expr`` to each pair's similarity.

    The expression refers to the items' ``profile`` values as ``of_a`` and ``of_b``. A pair is
    unchanged if either item is missing from the materialized ``profiles`` table.
    """
    for side in "ab":
        side_profiles = profiles.selectExpr(
            f"{ITEM} AS {side}", f"profile AS of_{side}"
        )
        pairs = pairs.join(side_profiles, side, "left")
    total_expr = (
        f"{SIMILARITY} + IF(of_a IS NULL OR of_b IS NULL, 0D, {similarity_expr})"
    )
    return pairs.selectExpr("a", "b", f"{total_expr} AS {SIMILARITY}")


def symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    """Expand each pair into two (item, neighbour, similarity) rows, one per direction."""
    return pairs.selectExpr(f"stack(2, a, b, b, a) AS ({ITEM}, {NEIGHBOR})", SIMILARITY)


def _assign_chunks(weights: DataFrame, active_condition: str | None) -> DataFrame:
    """Hash each entry into a ``chunk``.

    A user's active chunks are numbered first, and every chunk is paired with them.
    """
    if active_condition is None:
        with_counts = weights.selectExpr("*", "true AS is_active", "length AS n_active")
    else:
        flagged = weights.withColumn("is_active", F.expr(active_condition))
        counts = (
            flagged.filter("is_active")
            .groupBy(USER)
            .agg(F.count("*").alias("n_active"))
        )
        with_counts = flagged.join(enable_skew_split(counts), USER)
    item_hash = f"xxhash64({ITEM})"
    return with_counts.selectExpr(
        USER,
        f"int(ceil(n_active / {CHUNK_ITEMS})) AS active",
        f"int(ceil((length - n_active) / {CHUNK_ITEMS})) AS passive",
        f"int(IF(is_active, pmod({item_hash}, active), active + pmod({item_hash}, passive))) AS chunk",
        "IF(is_active, active + passive, active) AS chunks_to_meet",
        f"struct({ITEM} AS item, weight) AS entry",
    )
