"""Item feature vectors: title TF-IDF, one-hot categories and scaled lengths.

Implemented as plain aggregations because MLlib's transformers differ slightly: its IDF omits the
+1 term, its scaler uses the sample standard deviation, and its vocabulary limit breaks ties
arbitrarily.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.columns import ITEM
from reelwise.functions.text import words, unigrams_and_bigrams
from reelwise.models.catalogue import (
    CATEGORY_COLUMNS,
    LENGTH_COLUMNS,
    impute_missing_values,
)
from reelwise.operators.ranking import global_top_k
from reelwise.operators.stacking import union_by_name
from reelwise.session import full_width

MIN_ITEMS_PER_TERM = 2


@dataclass(frozen=True)
class FeatureModel:
    """Parameters fitted on a catalogue and used to encode new items."""

    medians: Mapping[str, float]
    scales: Mapping[str, float]
    vocabulary: DataFrame
    categories: DataFrame

    def prepare(self, items: DataFrame) -> DataFrame:
        """Impute missing values, scale lengths and set unseen categories to null."""
        prepared = scale_lengths(
            impute_missing_values(items, self.medians), self.scales
        )
        for column in CATEGORY_COLUMNS:
            known_values = self.categories.filter(F.col("block") == column)
            known_values = known_values.selectExpr(
                f"feature AS {column}", "feature AS known"
            )
            joined = prepared.join(known_values, column, "left")
            prepared = joined.drop(column).withColumnRenamed("known", column)
        return prepared


def fit_vocabulary(items: DataFrame, vocab_size: int) -> DataFrame:
    """Return the ``vocab_size`` most frequent terms with their smoothed IDF.

    A term must appear in at least two titles. ``term_rank`` ranks terms by descending frequency.
    """
    term_stats = (
        _count_terms(_explode_title_terms(items))
        .groupBy("term")
        .agg(
            F.count("*").alias("item_count"), F.sum("appearances").alias("occurrences")
        )
        .filter(f"item_count >= {MIN_ITEMS_PER_TERM}")
    )
    top_terms = global_top_k(
        term_stats, [F.desc("occurrences"), "term"], vocab_size, "term_rank"
    )
    num_items = items.agg(F.count("*")).scalar()
    return top_terms.withColumn(
        "idf", F.ln((1 + num_items) / (1 + F.col("item_count"))) + 1
    )


def fit_scales(items: DataFrame) -> dict[str, float]:
    """Return each length column's population standard deviation, or 1 if it is constant."""
    exprs = (
        f"IF(min({name}) < max({name}), stddev_pop({name}), 1D)"
        for name in LENGTH_COLUMNS
    )
    return dict(zip(LENGTH_COLUMNS, items.selectExpr(*exprs).first()))


def fit_categories(items: DataFrame) -> DataFrame:
    """Return the distinct values of each category column as ``block, feature`` rows."""
    return items.unpivot([], list(CATEGORY_COLUMNS), "block", "feature").distinct()


def scale_lengths(items: DataFrame, scales: Mapping[str, float]) -> DataFrame:
    """Divide each length column by its scale, without centring."""
    return items.withColumns(
        {name: F.col(name) / scale for name, scale in scales.items()}
    )


def compute_title_weights(items: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute a TF-IDF weight per item and vocabulary term in its title, L2-normalised per item."""
    idf_lookup = vocabulary.select("term", "term_rank", "idf")
    term_counts = _count_terms(_explode_title_terms(items).join(idf_lookup, "term"))
    tf_idf = F.col("appearances") * F.col("idf")
    norm = F.sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy(ITEM)))
    return term_counts.select(
        ITEM, "term", "term_rank", (tf_idf / norm).alias("weight")
    )


def build_feature_rows(prepared_items: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build long-format vectors: ``content_id, block, feature, weight`` per non-zero entry."""
    title_rows = compute_title_weights(prepared_items, vocabulary).selectExpr(
        ITEM, "'title' AS block", "term AS feature", "weight"
    )
    stack_args = [f"'{name}', {name}, 1D" for name in CATEGORY_COLUMNS]
    stack_args += [f"'numeric', '{name}', {name}" for name in LENGTH_COLUMNS]
    metadata_rows = prepared_items.selectExpr(
        ITEM,
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (block, feature, weight)",
    )
    return union_by_name(
        [title_rows, metadata_rows.filter("feature IS NOT NULL AND weight != 0")]
    )


def build_feature_vectors(
    prepared_items: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Build one feature vector row per item for the neighbour search, dropping zero vectors.

    Each row holds the categories, the scaled lengths, the ``norm`` of the full vector and three
    parallel title arrays sorted rarest term first: ``terms``, their ``weights``, and ``tails``,
    the suffix L2 norms of the weights.
    """
    suffix_window = Window.partitionBy(ITEM).orderBy("term_rank")
    title_vectors = (
        compute_title_weights(prepared_items, vocabulary)
        .withColumn("tail", F.sqrt(F.expr("sum(weight * weight)").over(suffix_window)))
        .groupBy(ITEM)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(term_rank, weight, tail)), false) AS entries"
            )
        )
    )
    squared_norms = [
        f"int({name} IS NOT NULL)" for name in ("entries", *CATEGORY_COLUMNS)
    ]
    squared_norms += [f"{name} * {name}" for name in LENGTH_COLUMNS]
    vectors = prepared_items.join(title_vectors.hint("merge"), ITEM, "left").selectExpr(
        ITEM,
        *CATEGORY_COLUMNS,
        *LENGTH_COLUMNS,
        "coalesce(entries.term_rank, array()) AS terms",
        "coalesce(entries.weight, array()) AS weights",
        "coalesce(entries.tail, array()) AS tails",
        f"sqrt({' + '.join(squared_norms)}) AS norm",
    )
    return vectors.filter("norm > 0")


def _explode_title_terms(items: DataFrame) -> DataFrame:
    """Explode titles into one row per term occurrence, partitioned by item."""
    titles = items.select(ITEM, "title").repartition(
        full_width(items.sparkSession), ITEM
    )
    tokenized = titles.select(ITEM, words("title").alias("words"))
    return tokenized.select(
        ITEM, F.explode(unigrams_and_bigrams("words")).alias("term")
    )


def _count_terms(item_terms: DataFrame) -> DataFrame:
    return item_terms.groupBy(*item_terms.columns).agg(
        F.count("*").alias("appearances")
    )
