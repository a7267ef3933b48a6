"""Content-based item neighbours, ranked by cosine similarity of the full feature vectors.

    cosine = (matching categories + title dot product + length dot product) / (norm * norm)

The length features give nearly every pair a non-zero similarity, so an inverted index alone cannot
prune the search. It is pruned with upper bounds instead.

1. Items go into four indexes (the ``shelf`` column): one for each pair of studio, genre and
   language, and one by length, which also indexes them by their rarest title terms. Each index is
   partitioned into tiles that co-locate items with the same two categories or similar length.
   Items in a large category group (``crowd``) are indexed by all their terms. Elsewhere, long
   titles are not indexed by term: their weights are too small to yield a large dot product with
   a typical title.
2. A directory maps each combination of term, studio, genre and language to its tiles, with the
   range of lengths and the maximum title contribution in each.
3. Each query first searches its home tiles: the best tile for its own categories and, for a long
   item, the tile of the longest items. The k-th best score found in a tile is the query's lower
   bound (``floor``).
4. It then searches the remaining tiles whose upper bound reaches that lower bound, excluding items
   already compared in its own categories.

No tile that could contain a neighbour is skipped, so the result is exact. The approximate search
also prunes tiles that could improve a neighbour list only marginally.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.columns import ITEM, NEIGHBOR, NEIGHBOR_COLUMNS, NEIGHBOR_RANK
from reelwise.functions.numbers import TIE_MARGIN
from reelwise.models.catalogue import CATEGORY_COLUMNS, LENGTH_COLUMNS
from reelwise.models.content_similarity import (
    HOME_TILE_COLUMNS,
    SEARCHED_TILES,
    best_in_tile,
)
from reelwise.models.neighbor_tables import select_top_neighbors
from reelwise.operators import tiles
from reelwise.operators.membership import might_contain
from reelwise.operators.ranking import top_k
from reelwise.operators.tiles import TILE
from reelwise.session import run_concurrently, full_width, materialize

TILE_SIZE = 512
# Each query-tile pair shuffles a query and up to k matches, which costs as much as computing many
# thousands of scores.
MAX_TILE_SIZE = 65_536
CROWD_SIZE = 8 * MAX_TILE_SIZE
# Outside large groups, terms are indexed until the norm of the remaining title is at most this.
UNINDEXED_TITLE_NORM = 0.7
_MAX_LARGE_GROUPS = 100_000
# A title's ``head`` is the norm of this many of its largest weights (all, for a typical title).
HEAD_TERMS = 16

_RADIUS_EXPR = f"hypot({', '.join(LENGTH_COLUMNS)}) AS radius"
_HAS_TERMS_EXPR = "double(size(terms) > 0)"
_HEAD_NORM_EXPR = f"""IF(size(terms) <= {HEAD_TERMS}, 1D, sqrt(aggregate(
    slice(sort_array(weights, false), 1, {HEAD_TERMS}), 0D, (total, each) -> total + each * each
))) AS head"""
_IS_LONG_TITLE_EXPR = f"head <= {UNINDEXED_TITLE_NORM}"
_TAIL_BOUND_EXPR = "slack * tile_slack"
# The dot product of two titles is largest when their heads align and their remainders align.
_HEAD_BOUND_EXPR = "head * tile_head + sqrt(greatest(1 - head * head, 0)) * tile_rest"
_CATEGORY_COUNT_EXPR = " + ".join(
    f"int({name} IS NOT NULL)" for name in CATEGORY_COLUMNS
)
# A pattern is a bitmask of categories, with studio as the lowest bit.
_STUDIO, _GENRE, _LANGUAGE = 1, 2, 4
_ALL_CATEGORIES = _STUDIO | _GENRE | _LANGUAGE
_BY_LENGTH = 0
_HOME_INDEXES = (_GENRE | _LANGUAGE, _STUDIO | _GENRE)
# Maps each index, identified by the pattern it is sorted on, to the lookup patterns it serves.
_INDEX_PATTERNS = {
    _BY_LENGTH: [_BY_LENGTH, _GENRE, _LANGUAGE],
    _GENRE | _LANGUAGE: [_GENRE | _LANGUAGE],
    _STUDIO | _GENRE: [_STUDIO, _STUDIO | _GENRE, _ALL_CATEGORIES],
    _STUDIO | _LANGUAGE: [_STUDIO | _LANGUAGE],
}


def find_content_neighbors(
    queries: DataFrame, items: DataFrame, k: int, tolerance: float = 0.0
) -> DataFrame:
    """Find each query's ``k`` nearest ``items`` with positive similarity, excluding itself.

    Both inputs are materialized results of ``build_feature_vectors``. With a ``tolerance``, an item
    may be missed if its cosine distance from the query is at least ``1 - tolerance`` times that of
    the last neighbour.
    """
    if not 0 <= tolerance < 1:
        raise ValueError(f"tolerance must be at least 0 and below 1, not {tolerance}")
    return TileIndex(items, k).nearest(queries, tolerance)


def update_neighbors_incrementally(
    previous: DataFrame, vectors: DataFrame, changed: DataFrame, k: int
) -> DataFrame:
    """Update the ``previous`` neighbours to the exact ones for ``vectors`` after items ``changed``.

    A neighbour list is recomputed if its item or one of its neighbours was updated or deleted. Any
    other list can only gain changed items, so its item is compared against those alone.
    """
    invalidated = previous.join(changed.toDF(NEIGHBOR), NEIGHBOR, "left_semi").select(
        ITEM
    )
    stale = materialize(changed.union(invalidated).distinct())

    def filter_vectors(ids: DataFrame, how: str) -> DataFrame:
        return materialize(vectors.join(ids, ITEM, how))

    recomputed, new_matches = run_concurrently(
        previous.sparkSession,
        lambda: find_content_neighbors(filter_vectors(stale, "left_semi"), vectors, k),
        lambda: find_content_neighbors(
            filter_vectors(stale, "left_anti"), filter_vectors(changed, "left_semi"), k
        ),
    )
    candidates = (
        previous.join(stale, ITEM, "left_anti").union(new_matches).drop(NEIGHBOR_RANK)
    )
    return recomputed.union(select_top_neighbors(candidates, k))


class TileIndex:
    """A tiled catalogue index and its directory, for ``k``-nearest-neighbour search."""

    def __init__(self, items: DataFrame, k: int):
        items = items.withColumnRenamed(ITEM, "item")
        entries = materialize(_build_index_entries(items, k))
        self._k = k
        self._items = items.drop("tails")
        self._places = entries.select("item", TILE)
        self._homes = (
            entries.filter(f"term IS NULL AND shelf IN {_HOME_INDEXES}")
            .groupBy("item")
            .agg(F.min(TILE), F.max(TILE))
            .toDF("item", *HOME_TILE_COLUMNS)
        )
        self._directory, (self._category_counts,) = run_concurrently(
            items.sparkSession,
            partial(materialize, _directory(entries)),
            items.selectExpr(f"collect_set({_CATEGORY_COUNT_EXPR})").first,
        )

    def nearest(self, queries: DataFrame, tolerance: float) -> DataFrame:
        """Return each query's nearest neighbours, searching a tile at most once per query."""
        queries = queries.withColumnRenamed(ITEM, "query").withColumn(
            "floor", F.lit(0.0)
        )
        home_tiles = _to_query_tile_pairs(self._home_tiles(queries))
        n_home = home_tiles.count()
        home_matches = materialize(
            self._visit(queries, self._items, home_tiles, n_home)
        )

        lower_bounds = home_matches.groupBy("query").agg(
            F.max("kth_score").alias("floor")
        )
        searched = home_tiles.groupBy("query").agg(
            F.collect_list(TILE).alias(SEARCHED_TILES)
        )
        with_bounds = (
            queries.drop("floor").join(lower_bounds, "query", "left").fillna(0, "floor")
        )
        with_searched = with_bounds.join(searched, "query", "left")
        queries = materialize(
            with_searched.withColumn(
                SEARCHED_TILES, F.coalesce(SEARCHED_TILES, F.array())
            )
        )
        candidate_tiles = self._promising_tiles(queries, tolerance)
        remaining_tiles = _to_query_tile_pairs(
            candidate_tiles.join(home_tiles, ["query", TILE], "left_anti")
        )
        n_remaining = remaining_tiles.count()
        items = self._items.join(self._homes, "item", "left")
        matches = home_matches.union(
            self._visit(queries, items, remaining_tiles, n_remaining)
        )
        merged = tiles.merge_matches(matches, n_home + n_remaining, self._k)
        return tiles.explode_matches(merged).toDF(*NEIGHBOR_COLUMNS)

    def _home_tiles(self, queries: DataFrame) -> DataFrame:
        """Select the best well-populated tile for each query's categories.

        Queries in a large group also get one tile per term. A query dominated by its length
        features also probes the length index, since it is similar to long items of any category.
        """
        is_long = f"pattern = {_BY_LENGTH} AND term IS NULL AND 2 * radius * radius > norm * norm"
        probes = _generate_probes(queries, self._category_counts)
        home_probes = probes.filter(
            f"(pattern | {_STUDIO}) = (known | {_STUDIO}) OR {is_long}"
        )
        with_bounds = _with_similarity_bounds(
            home_probes, self._directory.filter(f"!by_term OR stock >= {self._k}")
        )
        group_keys = ["query", "term", F.col("pattern") == _BY_LENGTH]
        capped_count_desc = F.least("stock", F.lit(self._k + 1)).desc()
        return top_k(
            with_bounds, group_keys, [capped_count_desc, F.desc("bound"), TILE], 1
        )

    def _promising_tiles(self, queries: DataFrame, tolerance: float) -> DataFrame:
        """Select every tile in which an item could exceed a query's ``floor`` by the tolerance."""
        threshold = (
            f"floor + IF(floor > 0, {tolerance}D * (1 - floor), 0) - {TIE_MARGIN}"
        )
        untitled_bound = "bit_count(pattern) / sqrt(greatest(n_categories, 1))"
        titled_bound = "(bit_count(pattern) + slack) / sqrt(n_categories + 1)"
        any_length_bound = f"sqrt(pow(greatest({untitled_bound}, {titled_bound}), 2) + radius * radius) / norm"
        probes = _generate_probes(queries, self._category_counts).filter(
            f"{any_length_bound} >= {threshold}"
        )
        title_bound = f"least({_TAIL_BOUND_EXPR}, {_HEAD_BOUND_EXPR})"
        return _with_similarity_bounds(probes, self._directory, title_bound).filter(
            f"bound >= {threshold}"
        )

    def _visit(
        self, queries: DataFrame, items: DataFrame, query_tiles: DataFrame, count: int
    ) -> DataFrame:
        routed_queries = query_tiles.join(queries.drop("tails"), "query")
        tile_ids = materialize(query_tiles.select(TILE).distinct())
        members = self._places.join(tile_ids, TILE, "left_semi").join(items, "item")
        search_tile = partial(best_in_tile, k=self._k)
        return tiles.visit_tiles(
            routed_queries, count, members, search_tile, tiles.PACKED_MATCHES_SCHEMA
        )


def _to_query_tile_pairs(probes: DataFrame) -> DataFrame:
    return materialize(probes.select("query", TILE).distinct())


def _lookup_key(pattern: str, *extra_cols: str) -> Column:
    """Hash the categories selected by ``pattern``. A collision only costs an extra tile search."""
    category_exprs = [
        f"IF(getbit({pattern}, {bit}) = 1, {name}, NULL)"
        for bit, name in enumerate(CATEGORY_COLUMNS)
    ]
    return F.expr(f"xxhash64({', '.join([pattern, *category_exprs, *extra_cols])})")


def _explode_prefix_terms(
    df: DataFrame, term_count: str, default_slack: str
) -> DataFrame:
    """Emit each row once with a null ``term`` and once for each of its first ``term_count`` terms.

    If a term is the rarest that two titles share, their dot product is at most the product of
    their suffix norms from that term on. The row's suffix norm is returned as ``slack``.
    """
    passthrough_cols = [
        name for name in df.columns if name not in ("terms", "weights", "tails")
    ]
    return df.withColumn(
        "place", F.expr(f"explode(sequence(-1, {term_count} - 1))")
    ).selectExpr(
        *passthrough_cols,
        "get(terms, place) AS term",
        f"coalesce(get(tails, place), {default_slack}, 0D) AS slack",
    )


def _build_index_entries(items: DataFrame, k: int) -> DataFrame:
    """Build the index entries: one narrow row per item, index and term, with its ``tile``."""
    title_hash = "sha2(string(struct(terms, weights)), 224) AS title"
    indexed = (
        items.selectExpr(
            "*",
            f"{_HAS_TERMS_EXPR} AS titled",
            _RADIUS_EXPR,
            _HEAD_NORM_EXPR,
            title_hash,
        )
        .withColumn("n_categories", F.expr(_CATEGORY_COUNT_EXPR))
        .withColumn("shelf", F.explode(F.lit(list(_INDEX_PATTERNS))))
        .filter(f"studio IS NOT NULL OR shelf & {_STUDIO} = 0")
        .withColumn("crowd", _lookup_key("shelf"))
    )
    by_categories = indexed.filter(f"shelf != {_BY_LENGTH}")
    groups = by_categories.groupBy("crowd").agg(F.count("*").alias("crowd_size"))
    groups = groups.filter(f"crowd_size > {CROWD_SIZE}").orderBy(
        F.desc("crowd_size"), "crowd"
    )
    term_count_expr = f"""CASE WHEN crowd_size IS NOT NULL THEN size(terms)
        WHEN {_IS_LONG_TITLE_EXPR} THEN 0
        WHEN shelf = {_BY_LENGTH} THEN size(filter(tails, tail -> tail > {UNINDEXED_TITLE_NORM}))
        ELSE 0 END"""
    with_term_counts = indexed.join(
        F.broadcast(groups.limit(_MAX_LARGE_GROUPS)), "crowd", "left"
    ).selectExpr(
        "*",
        f"{term_count_expr} AS filed_terms",
        f"IF(shelf & {_STUDIO} > 0, studio, NULL) AS shelf_studio",
    )
    key_cols = [
        "term",
        "shelf",
        "shelf_studio",
        "genre_id",
        "language_code",
        "n_categories",
        "titled",
    ]
    entries = _explode_prefix_terms(
        with_term_counts, "filed_terms", "get(tails, filed_terms)"
    ).selectExpr(
        "item",
        *key_cols,
        *LENGTH_COLUMNS,
        "radius",
        "head",
        "slack",
        "IF(slack > 0, unhex(title), NULL) AS title",
    )
    # Entries that tie here for every query are ranked by id, so only the first k can be selected.
    # Keep one extra in case the query itself is among them.
    pruned = top_k(
        entries, [*key_cols, *LENGTH_COLUMNS, "title"], ["item"], k + 1
    ).drop("title", *LENGTH_COLUMNS)
    with_sections = pruned.selectExpr(
        "*",
        f"IF(shelf & {_GENRE} > 0, genre_id, NULL) AS shelf_genre",
        f"IF(shelf & {_LANGUAGE} > 0, language_code, NULL) AS shelf_language",
        f"shelf = {_BY_LENGTH} AND {_IS_LONG_TITLE_EXPR} AS aside",
        f"IF(shelf = {_BY_LENGTH} AND term IS NULL, floor(log2(radius)), NULL) AS octave",
    )
    section_cols = [*key_cols[:3], "shelf_genre", "shelf_language", "aside", "octave"]
    tile_size = max(TILE_SIZE, 4 * k)
    tiled = tiles.assign_tiles_by_section(
        with_sections,
        section_cols,
        [*key_cols[3:], "radius", "item"],
        tile_size,
        max(MAX_TILE_SIZE, tile_size),
    )
    return tiled.drop(*section_cols[3:]).withColumnRenamed("shelf_studio", "studio")


def _directory(entries: DataFrame) -> DataFrame:
    """Map each lookup key to its tiles, with the statistics used to bound similarity."""
    patterns_by_index = F.create_map(
        *(F.lit(value) for pair in _INDEX_PATTERNS.items() for value in pair)
    )
    return (
        entries.withColumn("pattern", F.explode(patterns_by_index[F.col("shelf")]))
        .withColumn("key", _lookup_key("pattern", "n_categories", "term"))
        .groupBy("key", TILE, "titled", F.expr(f"{_IS_LONG_TITLE_EXPR} AS wordy"))
        .agg(
            F.min("radius").alias("least_radius"),
            F.max("radius").alias("greatest_radius"),
            F.max("slack").alias("tile_slack"),
            F.max("head").alias("tile_head"),
            F.expr("sqrt(greatest(1 - pow(min(head), 2), 0)) AS tile_rest"),
            F.expr("count(term) > 0 AS by_term"),
            F.count("*").alias("stock"),
        )
    )


def _generate_probes(queries: DataFrame, category_counts: list[int]) -> DataFrame:
    """Generate one probe for each combination of categories and term that a query can match on.

    Items with missing categories have smaller norms, so each observed category count is probed
    separately.
    """
    bits = (
        f"IF({name} IS NULL, 0, {1 << bit})"
        for bit, name in enumerate(CATEGORY_COLUMNS)
    )
    repartitioned = queries.repartition(full_width(queries.sparkSession), "query")
    enriched = repartitioned.selectExpr(
        "*", _RADIUS_EXPR, _HEAD_NORM_EXPR, f"{' + '.join(bits)} AS known"
    )
    return (
        _explode_prefix_terms(enriched, "size(terms)", _HAS_TERMS_EXPR)
        .withColumn("pattern", F.expr(f"explode(sequence(0, {_ALL_CATEGORIES}))"))
        .withColumn(
            "n_categories", F.explode(F.lit(category_counts).cast("array<int>"))
        )
        .filter("(pattern & known) = pattern AND bit_count(pattern) <= n_categories")
        .withColumn("key", _lookup_key("pattern", "n_categories", "term"))
    )


def _with_similarity_bounds(
    probes: DataFrame, directory: DataFrame, title: str = _TAIL_BOUND_EXPR
) -> DataFrame:
    """Join each probe to its tiles and add an upper ``bound`` on the matching entries' similarity.

    If categories and title contribute ``shared``, an item whose length features have norm r has
    similarity at most (shared + radius * r) / (norm * sqrt(base + r^2)). This peaks at
    r = radius * base / shared, so the bound is evaluated at that r clamped to the tile's range.
    ``title`` is a SQL expression for the upper bound on the title dot product.
    """
    shared = f"(bit_count(pattern) + {title})"
    base = "(n_categories + titled)"
    peak_radius = f"coalesce(try_divide(radius * {base}, {shared}), greatest_radius)"
    # Filter before the join: most probed combinations of term and categories have no entries.
    return (
        probes.filter(might_contain(directory, "key"))
        .join(directory, "key")
        .withColumn(
            "r",
            F.expr(f"least(greatest({peak_radius}, least_radius), greatest_radius)"),
        )
        .withColumn(
            "bound", F.expr(f"({shared} + radius * r) / (norm * sqrt({base} + r * r))")
        )
    )
