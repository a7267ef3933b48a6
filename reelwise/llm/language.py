"""Compression-based language identification: predict the language with the shortest code length."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.errors import InputError
from reelwise.llm import ppm
from reelwise.llm.batches import map_text_batches, iter_text_batches
from reelwise.llm.sharing import broadcast_model
from reelwise.sources.sinks import literal_frame, saved

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000
# An n-gram takes at most 32 bytes in its tree, so a model stays under 512 MB.
MAX_MODEL_GRAMS = 16_000_000


@dataclass(frozen=True)
class LanguageModel:
    """A byte-level PPM context tree for each language."""

    order: int
    trees: dict[str, ppm.ContextTree]

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact code length in bits of each full text (rows) per language (columns)."""
        bits = np.zeros((len(offsets) - 1, len(self.trees)))
        for ngrams, chunk_offsets in ppm.iter_byte_ngrams(data, offsets, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams, inverse = np.unique(
                encoded.dictionary.to_numpy(), return_inverse=True
            )
            ngram_indices = inverse[encoded.indices.to_numpy()]
            non_empty = np.flatnonzero(np.diff(chunk_offsets))
            for lang_idx, tree in enumerate(self.trees.values()):
                byte_costs = tree.code_lengths(unique_ngrams)[ngram_indices]
                bits[non_empty, lang_idx] += np.add.reduceat(
                    byte_costs, chunk_offsets[non_empty]
                )
        return bits

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return each text's predicted language, probability and bits per byte; null if empty."""
        bits = self.code_lengths(data, offsets)
        sizes = np.diff(offsets)
        min_bits = bits.min(axis=1)
        fields = {
            "lang": pa.array(list(self.trees)).take(bits.argmin(axis=1)),
            "score": 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            "bits_per_byte": min_bits / np.maximum(sizes, 1),
        }
        return pa.StructArray.from_arrays(
            fields.values(), list(fields), mask=pa.array(sizes == 0)
        )


def fit_language_model(
    labelled_df: DataFrame, order: int = 3, sample_bytes: int = 2 * 2**20
) -> LanguageModel:
    """Fit a model with contexts of up to ``order`` bytes on the ``text`` and ``lang`` columns.

    Each language is trained on full texts, sampled in hash order until they reach
    ``sample_bytes``, so the model does not depend on partitioning. Rows with a null label or a
    null or empty text are skipped, and texts are deduplicated. Empty input produces a model with
    no languages.
    """
    if not 0 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"order must be between 0 and {ppm.MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                chunks = (
                    ppm.iter_byte_ngrams(*text_batch, order)
                    for text_batch in iter_text_batches(texts)
                )
                for chunk, _ in chain.from_iterable(chunks):
                    ngrams, counts = ppm.count_suffixes(chunk)
                    langs = pa.repeat(lang, len(ngrams))
                    yield pa.record_batch({"lang": langs, "gram": ngrams, "n": counts})

    partial_counts = _sample_per_language(labelled_df, sample_bytes).mapInArrow(
        count_ngrams, "lang string, gram long, n long"
    )
    ngram_counts = saved(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    if ngram_counts.count() > MAX_MODEL_GRAMS:
        raise InputError(
            "the language model is too large to share; lower order or sample_bytes"
        )
    by_language = ngram_counts.toArrow().to_pandas().groupby("lang", sort=True)
    trees = {
        lang: ppm.ContextTree.from_counts(rows["gram"].to_numpy(), rows["n"].to_numpy())
        for lang, rows in by_language
    }
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte``, based only on each row's full ``text``.

    ``score`` is the posterior probability under a uniform prior over the model's languages.
    Ties go to the first language in code point order. A text that is null or has no letters gets
    ``und``, score 0 and null bits, as does every text if the model has no languages. Rows are
    scored independently, so duplicates are preserved and empty input gives empty output. Existing
    columns with these three names are overwritten; all others pass through.
    """
    return_type = "struct<lang: string, score: double, bits_per_byte: double>"
    prediction = F.lit(None).cast(return_type)
    if model.trees:
        model_bc = broadcast_model(docs.sparkSession, model)
        valid_text = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
        prediction = map_text_batches(
            lambda *text_batch: model_bc.value.predict(*text_batch),
            valid_text,
            return_type,
        )
    prediction_col = F.col("lang_pred")
    return docs.withColumn("lang_pred", prediction).withColumns(
        {
            "lang_pred": F.coalesce(prediction_col["lang"], F.lit(UNDETERMINED)),
            "score": F.coalesce(prediction_col["score"], F.lit(0.0)),
            "bits_per_byte": prediction_col["bits_per_byte"],
        }
    )


def is_recognised(min_score: float = 0.9, max_bits_per_byte: float = 7.0) -> Column:
    """Return a predicate for rows confidently identified as one of the model's languages.

    The score is only relative to the model's languages. Text in an unseen language is detected by
    its high bits per byte, since even the best model compresses it poorly.
    """
    is_confident = (F.col("score") >= min_score) & (
        F.col("bits_per_byte") <= max_bits_per_byte
    )
    return F.coalesce(is_confident, F.lit(False))


def _sample_per_language(labelled_df: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample each language's texts in hash order, pre-filtering before any text is shuffled."""
    texts = labelled_df.where("lang IS NOT NULL AND text != ''").selectExpr(
        "CAST(lang AS string) AS lang",
        "text",
        "octet_length(text) AS size",
        "shiftrightunsigned(xxhash64(text), 11) / pow(2, 53) AS draw",
    )
    thresholds = _compute_sampling_thresholds(texts, sample_bytes)
    candidates = (
        texts.join(F.broadcast(thresholds), "lang").where("draw <= cut").distinct()
    )
    lang_window = Window.partitionBy("lang").orderBy("draw")
    preceding_bytes = F.sum("size").over(lang_window) - F.col("size")
    sampled = candidates.withColumn("before", preceding_bytes).where(
        F.col("before") < sample_bytes
    )
    return sampled.select("lang", "text")


def _compute_sampling_thresholds(texts: DataFrame, sample_bytes: int) -> DataFrame:
    """Find each language's smallest power-of-two hash threshold that keeps enough distinct text."""
    buckets = (
        texts.select("lang", "draw", "size")
        .distinct()
        .groupBy("lang", F.expr("pow(2, ceil(log2(draw)))").alias("cut"))
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "filled", F.sum("size").over(Window.partitionBy("lang").orderBy("cut"))
        )
    )
    threshold = F.expr(
        f"coalesce(min(cut) FILTER (WHERE filled >= {sample_bytes}), 1D)"
    )
    thresholds = buckets.groupBy("lang").agg(threshold).take(MAX_LANGUAGES + 1)
    if len(thresholds) > MAX_LANGUAGES:
        raise InputError(f"column lang has more than {MAX_LANGUAGES} values")
    return literal_frame(texts.sparkSession, thresholds, "lang string, cut double")
