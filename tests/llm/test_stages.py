"""Tests for resuming an interrupted pipeline."""

import pytest

from reelwise.llm.stages import run_stages
from tests.llm.support import make_documents, folder_of


def test_reruns_only_incomplete_or_stale_stages(spark, tmp_path, output):
    source = folder_of(
        tmp_path, documents=make_documents(spark, [None, "é", "two", "three"])
    )
    started_stages = []

    def run_pipeline(**conditions: str):
        def make_stage(name: str):
            def filter_documents(spark, docs_df, source):
                started_stages.append(name)
                return docs_df.filter(conditions[name])

            return name, filter_documents

        started_stages.clear()
        return run_stages(spark, list(map(make_stage, conditions)), source, output)

    with pytest.raises(Exception, match="stopped"):
        run_pipeline(
            texts="text IS NOT NULL", none="assert_true(doc_id < 3, 'stopped') IS NULL"
        )

    docs_df, funnel = run_pipeline(texts="text IS NOT NULL", none="doc_id > 5")
    assert started_stages == ["none"] and docs_df.isEmpty()
    assert funnel == [
        {"stage": "texts", "documents": 3, "text_bytes": 10},
        {"stage": "none", "documents": 0, "text_bytes": 0},
    ]
    assert (
        run_pipeline(texts="text IS NOT NULL", none="doc_id > 5")[1] == funnel
        and not started_stages
    )

    make_documents(spark, [], (9, "late")).write.parquet(
        f"{source}/documents.parquet", mode="append"
    )
    docs_df, _ = run_pipeline(texts="text IS NOT NULL", none="doc_id > 5")
    assert started_stages == ["texts", "none"] and docs_df.collect() == [(9, "late")]
