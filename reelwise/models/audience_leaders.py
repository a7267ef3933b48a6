"""Approximate audience neighbours that prune most of the pairs generated by heavy users.

Each item skips its few heaviest viewers: two items that both skip a user are not paired through
that user. Instead, items that skip the same user, or the same two users, form a group, and each is
paired only with the group's k + 1 leaders, the items where those users have the highest weight. The
skipped contributions are added back for every candidate pair, so all similarities are true cosines.

A neighbour can therefore be missed only if the two items share several users and both skip them
all. Skipping one user is still exact, and recall degrades slowly as more are skipped.
"""

from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.columns import ITEM, SIMILARITY, USER
from reelwise.functions.numbers import round_half_up
from reelwise.models import co_viewing
from reelwise.models.neighbor_tables import select_top_neighbors
from reelwise.operators.ranking import score_desc_order, top_k
from reelwise.operators.skew import salted_join
from reelwise.session import materialize


def find_approximate_neighbors(
    strengths: DataFrame, k: int, n_skipped_users: int
) -> DataFrame:
    """Return each item's approximate ``k`` nearest neighbours. ``strengths`` should be saved."""
    if n_skipped_users < 1:
        raise ValueError(f"skipped_users must be positive, not {n_skipped_users}")
    weights = co_viewing.normalise_strengths(strengths)
    # A history of at most k + 1 items fits in a leader list, so skipping it prunes no pairs.
    long_histories = weights.filter(f"length > {k + 1}")
    skipped = materialize(
        top_k(
            long_histories, [ITEM], [F.desc("length"), USER], n_skipped_users, "place"
        )
    )
    ranks = range(1, n_skipped_users + 1)
    profile_exprs = (
        f"max(IF(place = {rank}, {value}, NULL)) AS {name}{rank}"
        for rank in ranks
        for name, value in (("user", f"xxhash64({USER})"), ("weight", "weight"))
    )
    profiles = materialize(
        skipped.groupBy(ITEM).agg(
            F.struct(*map(F.expr, profile_exprs)).alias("profile")
        )
    )

    marked_weights = weights.join(
        skipped.select(USER, ITEM, "place"), [USER, ITEM], "left"
    )
    partial_products = co_viewing.products(marked_weights, "place IS NULL")
    pairs = co_viewing.sum_by_pair(
        partial_products.union(_pair_with_leaders(profiles, k, ranks))
    )
    skipped_terms = (
        f"IF(of_a.user{i} = of_b.user{j}, of_a.weight{i} * of_b.weight{j}, 0)"
        for i, j in product(ranks, repeat=2)
    )
    similarities = co_viewing.add_profile_similarity(
        pairs, profiles, " + ".join(skipped_terms)
    )
    rounded = similarities.withColumn(SIMILARITY, round_half_up(SIMILARITY))
    return select_top_neighbors(co_viewing.symmetrise_pairs(rounded), k)


def _pair_with_leaders(profiles: DataFrame, k: int, ranks: range) -> DataFrame:
    """Pair each item with the top ``k + 1`` items of every skipped-user group it belongs to."""
    group_exprs = [
        f"profile.user{i}, profile.user{j}, profile.weight{i} + profile.weight{j}"
        for i, j in combinations_with_replacement(ranks, 2)
    ]
    memberships = (
        profiles.selectExpr(
            ITEM,
            f"stack({len(group_exprs)}, {', '.join(group_exprs)}) AS (one, other, weight)",
        )
        .dropna()
        .selectExpr(ITEM, "xxhash64(one, other) AS list", "weight")
    )
    top_items = top_k(memberships, ["list"], score_desc_order("weight", ITEM), k + 1)
    leaders = top_items.groupBy("list").agg(F.collect_list(ITEM).alias("leaders"))
    candidates = salted_join(memberships, leaders, "list", ITEM).withColumn(
        "leader", F.explode("leaders")
    )
    return co_viewing.to_candidate_pairs(candidates, ITEM, "leader")
