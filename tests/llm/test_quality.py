"""Tests for quality metrics against a Python reference, rule ordering and short-circuiting."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from reelwise.llm import quality, queries
from reelwise.llm.quality import QualityRule, CascadeStep
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_executed_plan,
    folder_of,
    generate_text,
    read_fixture_rows,
    read_fixture_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_folder


def reference_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_python_reference(spark, tmp_path):
    rng = random.Random(1)
    fuzz_texts = [
        "".join(rng.choices("ab  \n\t\r#é ", k=rng.randrange(400))) for _ in range(200)
    ]
    half_repeated = " ".join(["x"] * 25 + [f"w{n}" for n in range(25)])
    texts = [
        *read_fixture_texts(),
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        half_repeated,
        generate_text(rng, 100_000),
    ]
    result_df = queries.quality_verdicts(
        spark, folder_of(tmp_path, documents=make_documents(spark, texts))
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result_df))
    rows = result_df.collect()
    assert_same_rows(
        (row[:-1] for row in rows),
        ((n, *reference_quality_metrics(t)) for n, t in enumerate(texts)),
    )
    assert not any(row.kept and row.base_failed for row in rows)


def test_filter_agrees_with_quality_labels(spark):
    labels = {
        row["doc_id"]: row["quality"] for row in read_fixture_rows("labels", "sf0.01")
    }
    rows = queries.quality_verdicts(spark, data_folder("sf0.01")).collect()
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert (
        sum(row.kept == labels[row.doc_id] for row in eval_rows)
        >= 0.99 * len(eval_rows)
        > 0
    )


def test_each_rule_rejects_matching_text(spark):
    rng = random.Random(2)
    clean_text = generate_text(rng, 80)
    # Synthetic, deliberately corrupted texts.
    texts_by_rule = {
        "too_short": generate_text(rng, 49),
        "repeated_phrases": "buy this thing today " * 20,
        "word_length": clean_text.replace(" ", "longandlonger "),
        "symbols": clean_text.replace(" ", "# "),
        "few_letters": clean_text
        + "".join(f" {number}" for number in range(1000, 1030)),
        "repeated_lines": clean_text + "\nagain" * 5,
        "bullet_lines": "\n".join(f"- {generate_text(rng, 12)}" for _ in range(6)),
        "cut_off_lines": "\n".join(f"{generate_text(rng, 12)}... " for _ in range(6)),
        "shouting": clean_text.upper(),
        "broken_encoding": clean_text.replace("a", "\N{REPLACEMENT CHARACTER}"),
        "placeholder": f"Lorem ipsum dolor sit amet {clean_text}",
        "rude": f"{clean_text} Blörp!",
        None: f"{clean_text} blörpish",
    }
    rules = [*quality.RULES, quality.make_blocklist_rule("rude", ["BLÖRP", "a.c"])]
    result_df = quality.apply_quality_rules(
        make_documents(spark, texts_by_rule.values()), rules
    )
    expected = [(i, name, name is None) for i, name in enumerate(texts_by_rule)]
    assert_same_rows(result_df.select("doc_id", "rejected_by", "kept"), expected)


def test_placeholder_detection_is_case_insensitive(spark):
    # The placeholder texts are synthetic.
    clean_text = generate_text(random.Random(4), 80)
    placeholders = ["Lorem Ipsum", "LOREM IPSUM DOLOR SIT", "lorem ipsum"]
    texts = [f"{clean_text} {suffix}" for suffix in [*placeholders, "lorem"]]
    result_df = quality.apply_quality_rules(make_documents(spark, texts))
    expected = [*["placeholder"] * len(placeholders), None]
    assert_same_rows(
        result_df.select("doc_id", "rejected_by"), list(enumerate(expected))
    )


def test_orders_rules_by_marginal_rejections_per_cost(spark):
    rng = random.Random(3)
    docs_df = make_documents(
        spark, [f"{'ab'[i % 2]} {generate_text(rng, 400)}" for i in range(300)]
    )
    rules = [
        QualityRule("slow_and_idle", lambda doc: doc.n_repeat_words < 0),
        QualityRule(
            "slow_copy",
            lambda doc: (doc.n_repeat_words >= 0) & doc.text.startswith("a"),
        ),
        QualityRule(
            "slow", lambda doc: (doc.n_repeat_words >= 0) & doc.text.startswith("b b")
        ),
        QualityRule("fast", lambda doc: doc.text.startswith("a")),
    ]
    fast_step, slow_step, *_ = quality.plan_cascade(docs_df, rules)
    assert (fast_step.rule.name, slow_step.rule.name) == ("fast", "slow")
    assert (
        fast_step.rejected_share == 0.5
        and fast_step.nanoseconds < slow_step.nanoseconds
    )


def test_cascade_short_circuits_after_first_rejection(spark):
    rules = [
        quality.BASE_RULES[0],
        QualityRule("fails", lambda doc: F.raise_error(doc.text) == 1),
    ]
    cascade = [CascadeStep(rule, 1, 1) for rule in rules]
    rejected_by = quality.evaluate_with_metrics(
        "text", lambda doc: quality.first_failed_rule(doc, cascade)
    )
    assert (
        make_documents(spark, ["short"]).select(rejected_by).first()[0] == "too_short"
    )


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    text = generate_text(random.Random(4), 60)
    docs_df = with_conflicting_columns(
        make_documents(spark, [None, text], (1, text), (None, "")), "kept", "words"
    )
    result_df = quality.apply_quality_rules(docs_df)
    assert result_df.columns == [*docs_df.columns, "rejected_by"]
    expected = [(doc_id, doc_id == 1, "theirs") for doc_id in (0, 1, 1, None)]
    assert_same_rows(result_df.select("doc_id", "kept", "words"), expected)
    assert quality.apply_quality_rules(make_documents(spark, [])).isEmpty()
