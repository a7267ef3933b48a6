"""Tests that building histories for selected users takes one shuffle. All IDs are synthetic."""

import random

from reelwise.models import recommenders
from reelwise.sources.inputs import Inputs
from reelwise.sources.sinks import literal_frame
from tests.made_up import view, write_tables
from tests.test_shuffle_sizes import IDS, collect_with_shuffle_bytes


def test_warm_user_histories_shuffle_each_view_once(
    spark, tmp_path, without_broadcasts
):
    rng = random.Random(1)
    ratios = {
        (user, item): rng.random() for user in IDS[:300] for item in rng.sample(IDS, 60)
    }
    views = [
        view(*pair, ratio) for pair, ratio in rng.sample([*ratios.items()], len(ratios))
    ]
    views += [view("u", "i", ratio) for ratio in (1.0, 1.0, None, float("nan"))]
    views += [view("u", "j", None), view("u", None), view(None, "i")]
    train_df = Inputs(spark, write_tables(tmp_path, train_views=views)).read(
        "train_views"
    )
    warm_users = [*IDS[1:300], "u", "u", None]
    labels = [(IDS[0], "train_only"), *((user, "warm") for user in warm_users)]
    cohorts_df = literal_frame(spark, labels, "adventurer_id string, cohort string")

    rows, shuffle_bytes = collect_with_shuffle_bytes(
        recommenders.get_warm_user_histories(train_df, cohorts_df, 0.6)
    )
    expected = [
        (*pair, int(ratio >= 0.6))
        for pair, ratio in ratios.items()
        if pair[0] != IDS[0]
    ]
    assert sorted(rows) == sorted([*expected, ("u", "i", 2), ("u", "j", 0)])
    assert shuffle_bytes / len(views) < 22
