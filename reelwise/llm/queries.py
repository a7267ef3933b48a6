"""Queries that run each operator with default parameters on a full table in a data directory."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm import quality, spans
from reelwise.llm.decontamination import find_contamination
from reelwise.llm.language import fit_language_model, identify_languages
from reelwise.llm.line_dedup import drop_template_lines
from reelwise.llm.packing import pack_documents
from reelwise.llm.page_text import extract_main_text
from reelwise.llm.personal_data import RECOGNIZERS, find_personal_data
from reelwise.llm.secret_scan import BASE_PATTERNS, RANDOM_KIND, scan_secrets
from reelwise.llm.simhash import near_duplicate_groups
from reelwise.sources.inputs import default_path


def read_table(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from ``sf_dir``."""
    return spark.read.parquet(default_path(sf_dir, table))


def is_held_out() -> Column:
    """Flag the holdout set: a deterministic 20% of documents, plus those with a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return basic metrics per document, with flags for failing a base rule and passing all."""
    docs = read_table(spark, sf_dir, "documents")
    cascade = quality.plan_cascade(docs, quality.STYLE_RULES)
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )

    def build_report(doc: quality.TextMetrics) -> Column:
        base_failed = reduce(or_, (rule.rejects(doc) for rule in quality.BASE_RULES))
        return F.struct(
            *(getattr(doc, name).alias(name) for name in metric_names),
            base_failed.alias("base_failed"),
            (~base_failed & quality.first_failed_rule(doc, cascade).isNull()).alias(
                "kept"
            ),
        )

    return docs.select(
        "doc_id",
        F.inline(
            F.array(quality.evaluate_with_metrics("text", build_report, metric_names))
        ),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece within the packed 1,024-token sequences."""
    return with_checksums(pack_documents(read_table(spark, sf_dir, "documents"))).drop(
        "ids"
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main content as plain text, with its length and removed-line counts."""
    texts = extract_main_text(read_table(spark, sf_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "n_shared_lines", "n_marked_lines"
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report secrets per document: base pattern counts and digest, and all spans in start order."""
    kinds = [*BASE_PATTERNS, RANDOM_KIND]
    findings = scan_secrets(read_table(spark, sf_dir, "documents"))
    sorted_spans = spans.sort_spans(
        F.col("spans"), lambda s: s["start"], lambda s: _span_kind_rank(s, kinds)
    )
    return _summarise_spans(findings.withColumn("spans", sorted_spans), BASE_PATTERNS)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and summarise the matched items."""
    docs, benchmark = (
        read_table(spark, sf_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of base kinds, and all spans sorted by kind."""
    kinds = [recognizer.kind for recognizer in RECOGNIZERS]
    findings = find_personal_data(read_table(spark, sf_dir, "documents"))
    sorted_spans = spans.sort_spans(
        F.col("spans"), lambda s: _span_kind_rank(s, kinds), lambda s: s["start"]
    )
    base_kinds = [recognizer.kind for recognizer in RECOGNIZERS if recognizer.base]
    return _summarise_spans(findings.withColumn("spans", sorted_spans), base_kinds)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove recurring template lines from each document and report the dropped line numbers."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_template_lines(docs).withColumn(
        "n_dropped", F.size("dropped_lines").cast("long")
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training on labelled documents outside the holdout set."""
    docs = read_table(spark, sf_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    held_out = is_held_out().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "bits_per_byte")


def _span_kind_rank(span: Column, kinds: list[str]) -> Column:
    return F.array_position(F.lit(kinds), span["kind"])


def _summarise_spans(findings: DataFrame, base_kinds: Iterable[str]) -> DataFrame:
    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    base_spans = F.filter("spans", lambda span: span["base"])
    return findings.select(
        "doc_id",
        *map(count_spans, base_kinds),
        F.sha2(spans.format_spans(base_spans), 256).alias("base_sha256"),
        spans.format_spans(F.col("spans")).alias("spans"),
    )
