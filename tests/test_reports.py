"""Approval leads, price trends, link checks and capability shares on small made-up rows with hand-worked results."""

from __future__ import annotations

import datetime as dt

import pytest

from bidforge.operators import drawings, enrich, pairs, prices


def test_approval_lead_by_agency(spark):
    projects = spark.createDataFrame(
        [(1, " 7 ", "20240104"), (2, "7", "20240114"), (3, "7", None), (4, "n/a", "junk"), (5, None, "20240301")], "post_id bigint, agency string, approval_date string")
    posts = spark.createDataFrame([(i, dt.datetime(2024, 1, 1) if i < 5 else None) for i in range(1, 6)], "ID bigint, post_date timestamp_ntz")
    got = {(r.agency, r.created_Ym): tuple(r)[2:] for r in enrich.approval_lead_by_agency(projects, posts).collect()}
    assert got[(7, "2024-01")] == (3, 8.0, pytest.approx(12.0), pytest.approx(100 / 3))
    assert got[(None, "2024-01")] == (1, None, None, 100.0) and got[(None, "0-0")] == (1, None, None, 0.0)


def test_purchase_price_trend(spark):
    day = lambda month: dt.datetime(2024, month, 5)
    rows = [(1, day(1), 10.0, 1.0, "usd"), (1, day(3), 12.0, None, "USD "), (1, day(3), 18.0, 2.0, "USD"), (1, day(2), 99.0, -1.0, "USD"), (1, day(2), 7.0, 1.0, None),
            (None, day(1), 1.0, 1.0, "USD"), (2, day(1), 0.0, 1.0, "EUR"), (2, day(2), 3.0, 1.0, "EUR"), (2, None, 3.0, 1.0, "EUR")]
    orders = spark.createDataFrame(rows, "part_id bigint, ordered_at timestamp_ntz, rate double, quantity double, currency string")
    got = sorted(tuple(r) for r in prices.purchase_price_trend(orders, spark.createDataFrame([(1, "BRK ")], "post_id bigint, name string")).collect())
    assert got == [(1, "", "2024-02", "BRK ", 1, 7.0, None, None), (1, "USD", "2024-01", "BRK ", 1, 10.0, None, None), (1, "USD", "2024-03", "BRK ", 2, 15.0, 10.0, 1.5),
                   (2, "EUR", "2024-01", None, 1, 0.0, None, None), (2, "EUR", "2024-02", None, 1, 3.0, 0.0, None)]


def test_capability_match_rate(spark):
    quoted = spark.createDataFrame([([1, 1, 2], 1, 0), ([2], 0, 0), ([1], 1, 1), ([], 0, None)], "competing_manufacturers array<bigint>, req_milling int, req_turning int")
    makers = spark.createDataFrame([(1, 1, None), (2, 0, 0), (3, 1, 1)], "post_id bigint, cnc_milling int, cnc_turning int")
    got = {r.post_id: tuple(r)[1:] for r in pairs.capability_match_rate(quoted, makers).collect()}
    assert got == {1: (3, 2, pytest.approx(200 / 3), 4, 3, 75.0), 2: (2, 1, 50.0, 4, 2, 50.0), 3: (0, 0, None, 4, 4, 100.0)}


def test_drawing_sizes_that_only_look_like_numbers_are_null(spark):
    # Made-up measure files; Java would read "10D" and "1f" as numbers.
    content = '[{"label": {"size": {"nominal_size": "%s"}, "size_tolerance": {"deviation_lower": "", "deviation_upper": null}}}]'
    files = spark.createDataFrame([(f"/d/b/P{i}.pdf-Results/Page1/Sheet1/Canvas1/Sectional1/Measure.json", content % v) for i, v in enumerate(["10D", "1f", "2.5"])], "file_path string, content string")
    assert sorted((r.name, r.nominal_size) for r in drawings.drawing_rows(files).collect()) == [("P0", None), ("P1", None), ("P2", 2.5)]
