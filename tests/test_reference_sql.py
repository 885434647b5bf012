"""Every fully determined job equals its reference SQL, on a small snapshot and on the odd-rows snapshot."""

from __future__ import annotations

import pytest

from bidforge.plans import jobs
from bidforge.plans.reference_sql import REFERENCE_SQL
from rows import diff, duck

NAMES = sorted(REFERENCE_SQL)


@pytest.fixture(scope="module")
def small_duck(small_root):
    return duck(small_root)


@pytest.fixture(scope="module")
def odd_duck(odd_root):
    return duck(odd_root)


@pytest.mark.parametrize("name", NAMES)
def test_small_snapshot(spark, small_root, small_duck, name):
    report = diff(getattr(jobs, name)(spark, small_root), small_duck, REFERENCE_SQL[name])
    assert report is None, report


@pytest.mark.parametrize("name", NAMES)
def test_odd_snapshot(spark, odd_root, odd_duck, name):
    report = diff(getattr(jobs, name)(spark, odd_root), odd_duck, REFERENCE_SQL[name])
    assert report is None, report
