"""Tests for the physical plan and session properties that the jobs rely on at scale."""

from unittest.mock import Mock

import pytest

from reelwise.models import interactions, trending
from reelwise.operators.ranking import score_desc_order, top_k
from reelwise.session import new_scratch_folder, get_checkpoint_folder
from reelwise.sources.inputs import Inputs


@pytest.fixture
def qualified(spark, awkward):
    return interactions.filter_qualified_views(
        Inputs(spark, awkward).read("train_views"), 0.6
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(qualified, plan_of):
    plan = plan_of(interactions.compute_strengths(qualified))
    assert "GreaterThanOrEqual(watch_ratio,0.6)" in plan
    assert (
        "ReadSchema: struct<adventurer_id:string,content_id:string,watch_ratio:double>"
        in plan
    )


def test_trending_scores_plan_has_no_join(qualified, plan_of):
    plan = plan_of(trending.scores(qualified, 48))
    assert "partial_sum" in plan and "Join" not in plan and "Cartesian" not in plan


def test_top_k_applies_group_limit_before_shuffle(qualified, plan_of):
    plan = plan_of(
        top_k(
            qualified,
            ["publisher_id"],
            score_desc_order("watch_ratio", "content_id"),
            10,
        )
    )
    assert "row_number(), 10, Partial" in plan


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_folder(spark)
    second = new_scratch_folder(spark)
    assert first != second and first.startswith(spark.sparkContext.getCheckpointDir())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session)
