"""Cosine similarity of item feature vectors: by component for given pairs, and batched per tile."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.columns import ITEM
from reelwise.models.catalogue import CATEGORY_COLUMNS, LENGTH_COLUMNS
from reelwise.operators import tiles
from reelwise.operators.arrays import encode, list_lengths, ranges

VECTOR_COLUMNS = (*CATEGORY_COLUMNS, *LENGTH_COLUMNS, "terms", "weights", "norm")
# Optional columns: the tiles a query has already searched, and an item's two home tiles.
SEARCHED_TILES = "searched_tiles"
HOME_TILE_COLUMNS = ("home_tile", "other_home_tile")

# A feature shared by more than this fraction of a block's pairs is cheaper as a dense column.
_DENSE_FEATURE_FRACTION = 1 / 500


def decompose_similarity(
    pairs: DataFrame, vectors: DataFrame, other_col: str
) -> DataFrame:
    """Split the cosine of ``content_id`` and ``other_col`` into title, category and length parts.

    The output is partitioned by ``content_id``, so partial aggregation reduces per-item sums
    before their shuffle.
    """
    for side, join_key in (("b", other_col), ("a", ITEM)):
        packed = vectors.select(
            F.col(ITEM).alias(join_key), F.struct(*VECTOR_COLUMNS).alias(side)
        )
        pairs = pairs.join(packed, join_key)
    product = " * ".join(
        f"{v}.weights[array_position({v}.terms, term) - 1]" for v in "ab"
    )
    shared_terms = "array_intersect(a.terms, b.terms)"
    dot_products = {
        "title_part": f"aggregate({shared_terms}, 0D, (total, term) -> total + {product})",
        "category_part": " + ".join(
            f"int(a.{name} = b.{name})" for name in CATEGORY_COLUMNS
        ),
        "length_part": " + ".join(f"a.{name} * b.{name}" for name in LENGTH_COLUMNS),
    }
    parts = {
        name: F.expr(f"({dot}) / (a.norm * b.norm)")
        for name, dot in dot_products.items()
    }
    return pairs.withColumns(parts).drop("a", "b")


def best_in_tile(visitors: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` most similar ``members`` for each query in ``visitors``, as packed matches.

    Self-matches and non-positive similarities are excluded. If ``visitors`` has a
    ``SEARCHED_TILES`` column, so are members with a home tile that the query already searched.
    """
    pair_filter = (
        partial(_is_unsearched_pair, visitors, members)
        if SEARCHED_TILES in visitors.column_names
        else None
    )
    matches = tiles.select_top_matches(
        _iter_cosine_similarities(visitors, members),
        visitors,
        members,
        k,
        0.0,
        pair_filter,
    )
    return tiles.pack_matches(matches, k)


def _is_unsearched_pair(
    visitors: pa.Table, members: pa.Table, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs whose query has searched neither of the member's home tiles."""
    tile_ids, (searched_codes, *home_codes) = encode(
        pc.list_flatten(visitors[SEARCHED_TILES]),
        *members.select(HOME_TILE_COLUMNS).columns,
    )
    query_rows = np.repeat(
        np.arange(visitors.num_rows), list_lengths(visitors[SEARCHED_TILES])
    )
    searched_keys = query_rows * len(tile_ids) + searched_codes
    return ~np.any(
        [
            np.isin(rows * len(tile_ids) + codes[columns], searched_keys)
            for codes in home_codes
        ],
        axis=0,
    )


class _Entries(NamedTuple):
    """The non-zero entries of a batch of unit vectors, in sparse coordinate (COO) format."""

    row: np.ndarray
    feature: np.ndarray
    weight: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Entries":
        return _Entries(*(column[indexer] for column in self))

    def as_matrix(self, rows: int, feature_mask: np.ndarray) -> np.ndarray:
        selected = self.take(feature_mask[self.feature])
        matrix = np.zeros((rows, feature_mask.sum()))
        matrix[selected.row, np.cumsum(feature_mask)[selected.feature] - 1] = (
            selected.weight
        )
        return matrix


def _build_normalised_entries(*tables: pa.Table) -> tuple[list[_Entries], int]:
    """Return each table's unit vectors in a shared feature space, and the number of features."""
    codes_by_table: list[list] = [[] for _ in tables]
    n_features = len(LENGTH_COLUMNS)
    for name in (*CATEGORY_COLUMNS, "terms"):
        columns = [
            pc.list_flatten(table[name]) if name == "terms" else table[name]
            for table in tables
        ]
        values, codes = encode(*columns)
        for table_codes, column_codes in zip(codes_by_table, codes):
            table_codes.append(n_features + column_codes)
        n_features += len(values)

    entries = []
    for table, codes in zip(tables, codes_by_table):
        rows = np.arange(table.num_rows)
        title_rows = np.repeat(rows, list_lengths(table["terms"]))
        row = np.concatenate(
            [np.tile(rows, len(LENGTH_COLUMNS + CATEGORY_COLUMNS)), title_rows]
        )
        feature = np.concatenate(
            [np.repeat(range(len(LENGTH_COLUMNS)), len(rows)), *codes]
        )
        weights = [table[name].to_numpy() for name in LENGTH_COLUMNS]
        weights += [table[name].is_valid().to_numpy() for name in CATEGORY_COLUMNS]
        weights += [pc.list_flatten(table["weights"]).to_numpy()]
        norms = table["norm"].to_numpy()
        entries.append(_Entries(row, feature, np.concatenate(weights) / norms[row]))
    return entries, n_features


def _iter_cosine_similarities(
    visitors: pa.Table, members: pa.Table
) -> Iterator[np.ndarray]:
    """Yield the similarity matrix one stripe of rows at a time, with self-matches set to -inf.

    Frequent features use dense matrix multiplication; rare ones are accumulated from posting lists.
    """
    (query_entries, member_entries), n_features = _build_normalised_entries(
        visitors, members
    )
    query_counts = np.bincount(query_entries.feature, minlength=n_features)
    member_counts = np.bincount(member_entries.feature, minlength=n_features)
    is_dense = (
        query_counts * member_counts
        > _DENSE_FEATURE_FRACTION * visitors.num_rows * members.num_rows
    )
    left = query_entries.as_matrix(visitors.num_rows, is_dense)
    right = member_entries.as_matrix(members.num_rows, is_dense).T.copy()

    sparse = query_entries.take(
        ~is_dense[query_entries.feature] & (member_counts[query_entries.feature] > 0)
    )
    sparse = sparse.take(np.argsort(sparse.row, kind="stable"))
    postings = member_entries.take(np.argsort(member_entries.feature))
    posting_offsets = np.cumsum(member_counts) - member_counts
    self_columns = (
        pc.index_in(visitors["query"], members["item"]).fill_null(-1).to_numpy()
    )

    for stripe in tiles.split_into_stripes(visitors, members):
        scores = left[stripe] @ right
        batch = sparse.take(
            slice(*np.searchsorted(sparse.row, [stripe.start, stripe.stop]))
        )
        n_postings = member_counts[batch.feature]
        posting_idx = ranges(posting_offsets[batch.feature], n_postings)
        flat_idx = (
            np.repeat(batch.row - stripe.start, n_postings) * members.num_rows
            + postings.row[posting_idx]
        )
        np.add.at(
            scores.ravel(),
            flat_idx,
            np.repeat(batch.weight, n_postings) * postings.weight[posting_idx],
        )
        self_rows = np.flatnonzero(self_columns[stripe] >= 0)
        scores[self_rows, self_columns[stripe][self_rows]] = -np.inf
        yield scores
