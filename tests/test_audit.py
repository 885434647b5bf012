"""Audit searches against a plain scan of the same tables."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from bidforge.plans import jobs

TABLES = ("posts", "postmeta", "usermeta", "manufacturer_profiles", "project_sheets", "part_specs", "quote_sheets")


def _text(v):
    if v is None:
        return None
    if hasattr(v, "strftime"):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    return str(v)


def plain_find(root: str, needle: str) -> Counter:
    hits = Counter()
    for name in TABLES:
        t = pq.read_table(f"{root}/{name}.parquet")
        cols = t.column_names
        for row in t.to_pylist():
            for c in cols:
                v = _text(row[c])
                if v is not None and needle in v:
                    hits[(name, _text(row[cols[0]]), c, v)] += 1
    return hits


@pytest.mark.parametrize("needle", ["BRK", "1001", "ä", " ", "tbd"])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_find_text_matches_plain_scan(spark, request, which, needle):
    root = request.getfixturevalue(which)
    got = Counter(tuple(r) for r in jobs.find_text(spark, root, needle).collect())
    assert got == plain_find(root, needle)


def test_find_text_rejects_empty_needle(spark, small_root):
    with pytest.raises(ValueError):
        jobs.find_text(spark, small_root, "")
