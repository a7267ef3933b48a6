"""Tests for trained models: accuracy on held-out data and absence of temporal leakage."""

import numpy as np
import pandas as pd
import pytest
from reelwise.columns import ITEM, USER
from reelwise.models import factors
from reelwise.plans import subscribers
from reelwise.sources.sinks import literal_frame
from tests.made_up import view, write_tables
from tests.support import assert_same_rows, connect_duckdb


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


def test_heavy_user_gets_top_unseen_items_from_full_catalog(spark):
    rng = np.random.default_rng(5)
    user_factors, item_factors = (
        rng.normal(size=(n, factors.NUM_FACTORS)) for n in (1_000, 9_000)
    )
    ranked = np.argsort(-user_factors @ item_factors.T, axis=1)
    seen_items = ranked[0, :700]
    top_items_by_user = [ranked[0, 700:710], *ranked[1:, :10]]

    def make_vector_df(vectors, id_col):
        rows = ((str(i), vector) for i, vector in enumerate(vectors))
        return literal_frame(spark, rows, f"{id_col} string, vector array<double>")

    seen_df = literal_frame(
        spark, [("0", str(n)) for n in seen_items], f"{USER} string, {ITEM} string"
    )
    recommendations_df = factors.recommend(
        make_vector_df(user_factors, USER),
        make_vector_df(item_factors, ITEM),
        seen_df,
        10,
    )
    expected = [
        (str(user), rank, str(item))
        for user, top_items in enumerate(top_items_by_user)
        for rank, item in enumerate(top_items, 1)
    ]
    assert sorted(row[:3] for row in recommendations_df.collect()) == sorted(expected)


@pytest.mark.parametrize("cancel_day, risk", [(70, 1.0), (71, 0.0)])
def test_churn_risk_equals_label_for_single_class_data(
    spark, tmp_path, output, cancel_day, risk
):
    users = [f"u{i}" for i in range(20)]
    source = write_tables(
        tmp_path,
        train_views=[view("u0", "i", day=10)],
        subscriptions=[(user, "p", 5) for user in users],
        cancellations=[(user, None, cancel_day) for user in users],
    )
    risks_df = subscribers.churn_risk_model(spark, source, output)
    assert_same_rows(
        risks_df.select("adventurer_id", "risk"), [(user, risk) for user in users]
    )
