"""Bid lines, response times and price comparisons on small made-up rows with odd values."""

from __future__ import annotations

import datetime as dt

from bidforge.operators import bidding as B
from bidforge.operators.prices import estimate_project_cost

POSTMETA = "meta_id bigint, post_id bigint, meta_key string, meta_value string"


def test_bid_lines_take_latest_values_and_skip_hidden_keys(spark):
    # Made-up attribute writes of two bids; bid 11 rewrites its first price, bid 12 has a text price.
    writes = spark.createDataFrame([
        (1, 11, "bid_parts_0_part", "501"), (2, 11, "bid_parts_0_unit_price", "3.5"), (3, 11, "bid_parts_0_won", "1"),
        (4, 11, "bid_parts_1_part", " 502 "), (5, 11, "bid_parts_1_qty", "1,000"), (6, 11, "_bid_parts_0_part", "field_x"),
        (9, 11, "bid_parts_0_unit_price", "4.0"), (7, 12, "bid_parts_0_part", "501"), (8, 12, "bid_parts_0_unit_price", "tbd"),
        (10, 99, "bid_parts_0_part", "501"), (11, 12, "bid_parts_20240105123_part", "503"),
    ], POSTMETA)
    bids = spark.createDataFrame([(11, 7, " usd"), (12, None, None)], "post_id bigint, manufacturer bigint, currency string")
    got = sorted(tuple(r) for r in B.bid_lines(writes, bids).collect())
    assert got == [(11, 7, 0, 501, None, 4.0, 1, "USD"), (11, 7, 1, 502, None, None, 0, "USD"), (12, None, 0, 501, None, None, 0, ""),
                   (12, None, 20240105123, 503, None, None, 0, "")]
    spread = B.bid_price_spread(B.bid_lines(writes, bids)).collect()
    assert sorted((r.part_id, r.currency) for r in spread) == [(501, ""), (501, "USD"), (502, "USD"), (503, "")]
    by_part = {r.part_id: r for r in spread if r.currency}
    assert (by_part[501].num_bid_lines, by_part[501].num_bids, by_part[501].num_manufacturers) == (1, 1, 1)
    assert by_part[501].unit_price_min == by_part[501].unit_price_max == 4.0
    assert by_part[502].unit_price_mean is None and by_part[502].price_spread_ratio is None


def test_response_days_floor_and_go_negative(spark):
    quotes = spark.createDataFrame(
        [(1, dt.datetime(2022, 1, 10, 12, 0), [21, 22, 22, 23, 99]), (2, None, [21])],
        "post_id bigint, post_date timestamp_ntz, bids array<bigint>")
    bids = spark.createDataFrame(
        [(21, 5, dt.datetime(2022, 1, 12, 11, 59)), (22, 6, dt.datetime(2022, 1, 10, 8, 0)), (23, None, None)],
        "post_id bigint, manufacturer bigint, post_date timestamp_ntz")
    got = {(r.post_id_quote, r.bid_id): r.response_days for r in B.bid_response_time(quotes, bids).collect()}
    assert got == {(1, 21): 1, (1, 22): -1, (1, 23): None, (2, 21): None}
    summary = {(r.manufacturer, r.bid_Ym): r for r in B.manufacturer_response_summary(B.bid_response_time(quotes, bids)).collect()}
    assert set(summary) == {(5, "2022-01"), (6, "2022-01")}
    assert summary[(5, "2022-01")].num_timed_bids == 1 and summary[(6, "2022-01")].num_bids_before_quote == 1


def test_prices_are_compared_within_one_currency(spark):
    lines = spark.createDataFrame(
        [(501, 10.0, "USD"), (501, 20.0, "USD"), (501, 70.0, "ILS"), (502, 5.0, "USD"), (503, 4.0, "")], "part_id bigint, unit_price double, currency string")
    parts = spark.createDataFrame([(501, "BRK-1"), (502, "BRK-2 "), (503, "BRK-3")], "post_id bigint, name string")
    bought = spark.createDataFrame([("BRK-1", 11.0, "usd "), ("BRK-1", 13.0, "USD"), ("BRK-1", 99.0, None), ("BRK-2", 4.0, "USD"), ("BRK-3", 2.0, None)],
                                   "memo string, rate double, currency string")
    got = {(r.post_id, r.currency): (r.bid_unit_price_mean, r.purchase_rate_mean, r.bid_to_purchase_ratio) for r in B.bid_vs_purchase_price(lines, parts, bought).collect()}
    assert got == {(501, "USD"): (15.0, 12.0, 1.25), (501, "ILS"): (70.0, None, None), (502, "USD"): (5.0, None, None), (503, ""): (4.0, 2.0, 2.0)}


def test_award_options_compare_whole_and_split_orders(spark):
    quotes = spark.createDataFrame([(1, [11, 12, 12, 13, 99]), (2, [13])], "post_id bigint, bids array<bigint>")
    lines = spark.createDataFrame([
        (11, "USD", 501, 2.0, 10.0), (11, "USD", 501, 1.0, 5.0), (11, "USD", 502, 1.0, 30.0),
        (12, "USD", 501, 2.0, 20.0), (12, "USD", 502, 1.0, 10.0), (12, "USD", 503, 0.0, 10.0), (12, "USD", None, 1.0, 1.0),
        (13, "EUR", 501, 1.0, 1.0), (13, "EUR", 502, 1.0, float("inf")), (13, "USD", 501, 1.0, 7.0),
    ], "bid_id bigint, currency string, part_id bigint, quantity double, unit_price double")
    got = {tuple(r) for r in B.award_options(quotes, lines).collect()}
    assert got == {(1, "USD", 3, 2, 17.0, 50.0, 12), (1, "EUR", 1, 1, 1.0, 1.0, 13), (2, "EUR", 1, 1, 1.0, 1.0, 13), (2, "USD", 1, 1, 7.0, 7.0, 13)}


def test_project_cost_takes_known_then_similar_prices(spark):
    projects = spark.createDataFrame([(1, "[501,501,502,503,999]"), (2, None)], "post_id bigint, parts string")
    specs = spark.createDataFrame([(501, "A", "2", None), (502, "B", "3", None), (503, "C", "tbd", None)],
                                  "post_id bigint, name string, quantity string, machining_process string")
    parts = spark.createDataFrame([(501, "A"), (502, "B"), (503, " ")], "post_id bigint, name string")
    features = spark.createDataFrame([(501, 1, 5.0, "4-8"), (502, 2, 6.0, "4-8"), (503, 0, 0.0, "0-1")],
                                     "post_id bigint, num_werk_results bigint, max_enclosing_cuboid_volume double, max_enclosing_cuboid_volume_bucketed string")
    bought = spark.createDataFrame([("A", 10.0, " usd"), ("A", 20.0, "USD"), ("A", None, "USD"), ("B", 9.0, "EUR"), (" ", 1.0, "USD")],
                                   "memo string, rate double, currency string")
    got = sorted(tuple(r) for r in estimate_project_cost(projects, specs, parts, features, bought).collect())
    assert got == [(1, 5, 2, 1, 2, 60.0, 45.0), (2, 0, 0, 0, 0, 0.0, 0.0)]
