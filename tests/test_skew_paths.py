"""Job results are unchanged when low thresholds force the code paths for large or skewed data."""

import pytest

from reelwise.jobs import JOBS
from reelwise.models import co_viewing, trending, votes
from reelwise.operators import arrays, blocks, kmeans, medians, ranking
from reelwise.plans import definitions
from tests.support import assert_matches_definition, connect_duckdb


@pytest.fixture(scope="module")
def shared_output(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("output"))


@pytest.fixture(autouse=True)
def low_limits(monkeypatch, without_broadcasts):
    monkeypatch.setattr(votes, "LONG_HISTORY", 12)
    monkeypatch.setattr(co_viewing, "CHUNK_ITEMS", 6)
    monkeypatch.setattr(arrays, "VALUES_PER_STEP", 300)
    monkeypatch.setattr(blocks, "VALUES_PER_BLOCK", 5000)
    monkeypatch.setattr(trending, "PAGE_SIZE", 12)
    monkeypatch.setattr(ranking, "ROWS_PER_WINDOW", 3)
    monkeypatch.setattr(medians, "DIRECT_ROWS", 0)
    monkeypatch.setattr(kmeans, "GATHERED_TASKS", 0)


@pytest.mark.parametrize(
    "name",
    [
        "cf_rec_explanations",
        "history_coherence",
        "content_rec_explanations",
        "new_item_features",
        "persona_summaries",
        "publisher_cohorts",
    ],
)
def test_job_matches_its_definition(spark, awkward, shared_output, name):
    result = JOBS[name](spark, awkward, shared_output)
    labels_path = (
        None
        if definitions.is_standalone(name)
        else f"{shared_output}/persona_members_k5"
    )
    assert_matches_definition(result, connect_duckdb(awkward, labels_path), name)
