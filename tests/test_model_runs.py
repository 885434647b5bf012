"""The layered bid model, the choice of settings, published recommendations and part prices."""

from __future__ import annotations

import os

import pytest
from bidforge.operators.ranking import SCENARIO_COLUMNS
from bidforge.plans import jobs


def test_choice_of_settings(spark, small_root):
    settings = {"weak": {"reg_param": 100.0, "max_iter": 1}, "usual": {"reg_param": 0.01, "max_iter": 20}}
    rows = jobs.choose_bid_model(spark, small_root, settings, folds=3).collect()
    pairs = jobs.active_pairs(spark, small_root)
    assert len(rows) == 6 and len({r["setting"] for r in rows if r["is_chosen"]}) == 1
    for name in settings:
        own = [r for r in rows if r["setting"] == name]
        assert sum(r["num_pairs"] for r in own) == pairs.count()
        assert sum(r["num_projects"] for r in own) == pairs.select("post_id_project").distinct().count()
        known = [r["auc"] for r in own if r["auc"] is not None]
        assert own[0]["mean_auc"] == pytest.approx(sum(known) / len(known))
    assert max(r["mean_auc"] for r in rows) == next(r["mean_auc"] for r in rows if r["is_chosen"])


def test_part_prices_cover_every_part_with_a_drawing(spark, small_root):
    found = jobs.predict_part_prices(spark, small_root).cache()
    assert found.count() == jobs.match_drawings(spark, small_root).select("post_id").distinct().count()
    assert found.filter("pred_price is null or isnan(pred_price) or (is_held_out and rate_mean is null)").isEmpty()
