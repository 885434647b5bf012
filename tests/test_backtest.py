"""The date that parts earlier from later quotes, and the hits counted after it."""

from __future__ import annotations

import pytest
from bidforge.plans import jobs

DAY = 86_400_000_000


def test_backtest_counts_stay_within_bidders(spark, small_root):
    hits = jobs.backtest_bid_model(spark, small_root, k=3)
    assert hits.count() > 0
    assert hits.filter("num_bidders < 1 or hits > least(3, num_bidders) or popular_hits > least(3, num_bidders)").isEmpty()
    assert jobs.backtest_bid_model(spark, small_root, cutoff="1990-01-01").isEmpty()
