"""Jobs that return cleaned documents, as opposed to the reports in ``queries``.

Each job preserves its input columns, so its output can serve as another job's ``documents`` table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm.personal_data import find_personal_data
from reelwise.llm.quality import apply_quality_rules
from reelwise.llm.queries import read_table
from reelwise.llm.secret_scan import redact_secrets


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that filters rows or rewrites text, returning the columns of ``docs``.

    Non-text columns are temporarily nested in a struct so that the transform cannot overwrite them.
    """
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )
    passthrough = F.col("others")
    return transform(nested_df).select(
        *(c if c == "text" else passthrough[c].alias(c) for c in docs.columns)
    )


def refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, from ``text``."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def good_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the documents that pass all quality rules, unchanged."""
    docs = read_table(spark, sf_dir, "documents")
    return apply_preserving_columns(
        docs, lambda df: apply_quality_rules(df).filter("kept")
    )


def masked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all documents with secrets and PII replaced by placeholders such as [EMAIL].

    Secrets are redacted first, since a false card number match inside a key could split the key.
    """

    def redact(df: DataFrame) -> DataFrame:
        for scanner in (redact_secrets, find_personal_data):
            df = scanner(df).withColumn("text", F.col("redacted"))
        return df

    return refresh_char_counts(
        apply_preserving_columns(read_table(spark, sf_dir, "documents"), redact)
    )
