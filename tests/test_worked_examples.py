"""Small made-up cases worked out by hand, one for each rule that a reader may get wrong."""

from __future__ import annotations

import datetime as dt

import pytest

from bidforge.operators import drawings, enrich, metrics, pairs


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_approval_lead_time(spark):
    texts = ["20220206", "20220123", "", "n/a", "20220231", None]
    projects = spark.createDataFrame([(i, "7", t) for i, t in enumerate(texts)], "post_id bigint, agency string, approval_date string")
    posts = spark.createDataFrame([(i, dt.datetime(2022, 1, 23, 11)) for i in range(5)], "ID bigint, post_date timestamp_ntz")
    found = {r.post_id: r.approval_lead_days for r in enrich.approval_lead_time(projects, posts).collect()}
    assert found == {0: 13, 1: -1, 2: None, 3: None, 4: None}


def test_quotes_resolve_their_bids(spark):
    quotes = spark.createDataFrame(
        [(5, 50, 7, [1, 1, 2, 99], [99]), (6, 50, 7, [], [])],
        "post_id bigint, project bigint, agency bigint, bids array<bigint>, chosen_bids array<bigint>")
    bids = spark.createDataFrame([(1, 9), (2, 9), (3, None)], "post_id bigint, manufacturer bigint")
    assert rows(enrich.enrich_quotes(quotes, bids)) == [(5, 50, 7, [9, 9], [], 2, True), (6, 50, 7, [], [], 0, False)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_project_part_totals(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        projects = spark.createDataFrame([(1, "[1,1,99]"), (2, ""), (3, None), (4, "1")], "post_id bigint, parts string")
        specs = spark.createDataFrame([(1, "BRK-1", "5", None, None)], "post_id bigint, name string, quantity string, machining_process string, material string")
        assert rows(enrich.project_part_totals(projects, specs)) == [
            (1, 3, "[1-4)", 10, "[10-30)"), (2, 1, "[1-4)", 0, "[0-1)"), (3, 0, "<1", 0, "[0-1)"), (4, 1, "[1-4)", 5, "[1-10)")]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_success_by_competition(spark):
    quotes = spark.createDataFrame([(3, True), (3, True), (1, True), (1, False), (1, False), (1, False)], "num_candidates int, is_bid_chosen boolean")
    assert rows(metrics.success_by_competition(quotes)) == [(1, 1, 3, 25.0), (3, 2, None, None)]


def test_win_rate_percentiles(spark):
    rates = spark.createDataFrame([("2024-01", 0.0), ("2024-01", 50.0), ("2024-01", 100.0), ("2024-02", 40.0)], "bid_Ym string, success_rate double")
    found = {month: percentiles for month, *percentiles in rows(metrics.win_rate_percentiles(rates))}
    assert found == {"2024-01": pytest.approx([5, 25, 50, 75, 95, 99]), "2024-02": [40.0] * 6}


def test_match_drawings(spark):
    parts = spark.createDataFrame([(1, "AB1"), (2, "Z"), (3, ""), (4, None)], "post_id bigint, name string")
    names = spark.createDataFrame([("AB1",), ("AB10",), ("ab1",)], "name string")
    assert rows(drawings.match_drawings(parts, names)) == [(1, "AB1", "AB1"), (1, "AB1", "AB10")]


def test_crossed_features_name_missing_values(spark):
    one = spark.createDataFrame([(5, 17, None, 1)], "post_id_quote bigint, post_id_manuf bigint, plan string, one_manufacturer int")
    crossed = pairs.cross_features(one, [("post_id_manuf", "plan"), ("post_id_manuf", "one_manufacturer")])
    assert rows(crossed) == [(5, 17, "17_None", "17_1")]
