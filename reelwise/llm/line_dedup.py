"""Deduplicate lines across documents using template mining, as in log parsing.

Lines are routed through a fixed-depth parse tree (He et al., 2017), first by token count and then
by leading tokens. Lines in the same leaf are compared field by field, and fields that vary become
wildcards. A log parser learns templates incrementally; this module counts each field's values
instead, so the templates do not depend on row order or partitioning.

Lines are shuffled as hashes. Only texts that may lose a line are shuffled, once, to join them with
the line numbers to drop.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.llm.expressions import let, words
from reelwise.operators.membership import might_contain
from reelwise.sources.sinks import saved

WILDCARD = "<*>"
# Tokens assumed to be variable: numbers, dates, ids, email addresses and URLs.
_VARIABLE_TOKEN_PATTERN = r"(?<!\S)\S*?(?:[0-9@]|://)\S*"


@dataclass(frozen=True)
class TemplateTree:
    """Configuration for parsing lines into templates.

    The first ``leading_tokens`` tokens select the leaf. Each remaining token is a field, except
    that long lines are split into ``max_fields`` equal groups of tokens. ``similarity`` is the
    minimum fraction of a line's fields that its template keeps, starting with the fields whose
    values are most frequent in the leaf.
    """

    leading_tokens: int = 2
    max_fields: int = 16
    similarity: float = 0.5

    def __post_init__(self):
        if (
            self.leading_tokens < 0
            or self.max_fields < 1
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(f"out of range: {self}")


def drop_template_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    min_texts: int = 3,
    passage_words: int = 50,
    keep_first: bool = True,
) -> DataFrame:
    """Remove recurring lines from ``text`` and record their line numbers in ``dropped_lines``.

    A line is recurring if its template appears in at least ``min_texts`` distinct texts, or if it
    is part of a passage: one or more consecutive lines totalling more than ``passage_words`` words,
    each with a template that also appears in another text. Blank lines do not end a passage. With
    ``keep_first``, each template is kept in the text with the smallest ``doc_id``, so it is never
    removed from the corpus entirely. Exact duplicate texts count once and are rewritten
    identically; removing them is left to document deduplication.

    Lines are split on line feeds, numbered from 0 and never truncated. Blank lines and null texts
    are preserved, and a text that loses every line becomes empty. All rows are returned, including
    duplicates. Null ids sort last, and ties between ids are broken by text hash. An existing
    ``dropped_lines`` column is overwritten; other columns pass through. Empty input gives empty
    output.
    """
    if min_texts < 2:
        raise ValueError("min_texts must be at least 2")
    lines = saved(_filter_candidate_lines(_parse_lines(docs, tree), tree))
    lines = saved(_with_templates(lines, tree))

    first_text_key = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_key"))[
        "text_key"
    ]
    n_texts = F.count_distinct("text_key").alias("n_texts")
    templates = lines.groupBy("template").agg(first_text_key.alias("first"), n_texts)
    shared_lines = _with_run_word_counts(
        _shuffle_join(lines, saved(templates.filter("n_texts > 1")), "template")
    )
    lines_to_drop = shared_lines.filter(
        (F.col("n_texts") >= min_texts) | (F.col("run_words") > passage_words)
    )
    if keep_first:
        lines_to_drop = lines_to_drop.filter("text_key != first")
    line_numbers = F.sort_array(F.collect_set("line_no")).alias("numbers")
    return _rewrite_documents(
        docs, saved(lines_to_drop.groupBy("doc_id", "text_key").agg(line_numbers))
    )


def _shuffle_join(
    left: DataFrame, right: DataFrame, on: Column | str, how: str = "inner"
) -> DataFrame:
    """Join with a sort-merge hint to prevent a broadcast.

    The right side grows with the corpus, and its file size understates its in-memory size.
    """
    return left.join(right.hint("merge"), on, how)


def _parse_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return one row per non-blank line, with its ``tokens``, ``n_words`` and ``leaf`` hash.

    ``line_no`` indexes all lines of the text, while ``place`` indexes only non-blank lines.
    """
    line = F.col("line")
    masked_line = let(
        F.regexp_replace(line, _VARIABLE_TOKEN_PATTERN, WILDCARD),
        # Leave numeric-only lines unmasked, or they would become all wildcards and match each other.
        lambda masked: F.when(masked.rlike(r"\p{L}"), masked).otherwise(line),
    )
    numbered_lines = F.transform(
        F.split("text", "\n"),
        lambda x, i: F.struct(i.alias("line_no"), x.alias("line")),
    )
    non_blank_lines = F.filter(numbered_lines, lambda x: x["line"].rlike(r"\S"))
    tokenised = (
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
        .select(
            "doc_id", "text_key", F.posexplode(non_blank_lines).alias("place", "filled")
        )
        .select("doc_id", "text_key", "place", "filled.*")
        .withColumn(
            "tokens", words(F.when(line.rlike("[0-9@/]"), masked_line).otherwise(line))
        )
    )
    leaf = F.xxhash64(F.size("tokens"), F.slice("tokens", 1, tree.leading_tokens))
    return tokenised.drop("line").withColumns(
        {"n_words": F.size("tokens"), "leaf": leaf}
    )


def _hash_fields(tokens: Column, tree: TemplateTree) -> Column:
    n_tokens = (F.size(tokens) - tree.leading_tokens).cast("long")
    n_fields = F.least(n_tokens, F.lit(tree.max_fields)).cast("int")

    def get_offset(field_idx: Column) -> Column:
        return (field_idx * n_tokens / n_fields).cast("int") + tree.leading_tokens

    return F.transform(
        F.array_repeat(F.lit(0), n_fields),
        lambda _, i: F.hash(
            F.slice(tokens, get_offset(i) + 1, get_offset(i + 1) - get_offset(i))
        ),
    )


def _filter_candidate_lines(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Keep lines whose leaf spans multiple texts, replacing ``tokens`` with hashed ``fields``."""
    is_shared = F.expr("min(text_key) != max(text_key) AS is_shared")
    leaves = saved(
        lines.groupBy("leaf").agg(is_shared).filter("is_shared").select("leaf")
    )
    # A plain filter would be pushed down below the projection and make Spark recompute the tokens.
    candidate_fields = F.when(
        might_contain(leaves, "leaf"), F.array(_hash_fields(F.col("tokens"), tree))
    )
    return _shuffle_join(
        lines.withColumn("fields", F.explode(candidate_fields)).drop("tokens"),
        leaves,
        "leaf",
    )


def _with_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Replace each line's leaf and fields with its template hash.

    A line that shares too few fields with the other lines in its leaf becomes its own template.
    """
    lines = lines.withColumn("wording", F.xxhash64("leaf", "fields"))
    field_values = (
        lines.select("leaf", "fields")
        .distinct()
        .select(
            F.xxhash64("leaf", "fields").alias("wording"),
            F.ceil(F.size("fields") * tree.similarity).cast("int").alias("n_kept"),
            F.expr(
                "explode(transform(fields, (field, at) -> xxhash64(leaf, at, field))) AS value"
            ),
        )
    )
    shared_values = saved(
        field_values.groupBy("value").agg(F.count("*").alias("n")).filter("n > 1")
    )
    ranked = F.sort_array(F.collect_list(F.struct("n", "value")), asc=False).alias(
        "ranked"
    )
    constant_fields_sql = "filter(ranked, field -> field.n >= ranked[n_kept - 1].n)"
    templates = (
        _shuffle_join(field_values, shared_values, "value")
        .groupBy("wording", "n_kept")
        .agg(ranked)
        .filter("size(ranked) >= n_kept")
        .selectExpr("wording", f"xxhash64({constant_fields_sql}) AS template")
    )
    return _shuffle_join(lines, saved(templates), "wording", "left").selectExpr(
        "doc_id",
        "text_key",
        "line_no",
        "place",
        "n_words",
        "nvl(template, wording) AS template",
    )


def _with_run_word_counts(lines: DataFrame) -> DataFrame:
    """Add ``run_words``, the word count of the run of consecutive lines that each line is in."""
    doc_keys = ["doc_id", "text_key"]
    # Deduplicate so that lines from duplicate rows are counted once.
    lines = lines.drop("template").repartition(*doc_keys).distinct()
    run_id = F.col("place") - F.row_number().over(
        Window.partitionBy(*doc_keys).orderBy("place")
    )
    run_words = F.sum("n_words").over(Window.partitionBy(*doc_keys, "run"))
    return lines.withColumn("run", run_id).withColumn("run_words", run_words)


def _rewrite_documents(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("own_key"))
    join_condition = F.expr("row.doc_id <=> doc_id AND own_key = text_key")
    may_change = might_contain(
        lines_to_drop.selectExpr("text_key AS own_key"), "own_key"
    )
    joined = _shuffle_join(
        rows.filter(may_change), lines_to_drop, join_condition, "left"
    )
    rows = joined.unionByName(rows.filter(~may_change), allowMissingColumns=True)
    text = F.col("row.text")
    drop_indices = F.col("numbers")

    def rebuild_text(lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), drop_indices
        )
        return F.concat_ws("\n", F.transform(keep_indices, lambda i: lines[i]))

    cleaned_text = F.when(drop_indices.isNull(), text).otherwise(
        let(F.split(text, "\n"), rebuild_text)
    )
    row = F.col("row").withField("text", cleaned_text)
    row = row.withField("dropped_lines", F.coalesce(drop_indices, F.array()))
    return rows.select(row.alias("row")).select("row.*")
