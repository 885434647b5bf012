"""Column functions on made-up odd values: id lists, typed reads, bins, calendar parts, countries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bidforge.functions.bins import bin_label, price_bucket
from bidforge.functions.calendar import add_calendar_columns
from bidforge.functions.countries import country_iso
from bidforge.functions.idlists import parse_id_list
from bidforge.functions.values import to_bigint, to_double, truncated_int

ID_LISTS = [
    (None, []), ("", []), ("   ", []), ("1004545", [1004545]), (" 12 ", [12]), ("[1,2,2]", [1, 2, 2]),
    ("[ 3 , 4 ]", [3, 4]), ("[]", []), ('a:2:{i:0;s:7:"1004545";i:1;s:7:"1004546";}', [1004545, 1004546]),
    ("a:2:{i:0;i:5;i:1;i:5;}", [5, 5]), ("a:0:{}", []), ("tbd", []), ("[1,x]", []), ("1,2", []),
    ("99999999999999999999", []),
]


@pytest.mark.parametrize("text,ids", ID_LISTS)
def test_parse_id_list(spark, text, ids):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(parse_id_list("v")).first()[0] == ids


@pytest.mark.parametrize("text,as_int,as_num,truncated", [
    ("12", 12, 12.0, 12), (" 7 ", 7, 7.0, 7), ("2.5", None, 2.5, 2), ("-2.5", None, -2.5, -2), ("1,000", None, None, None),
    ("approx 100", None, None, None), ("", None, None, None), (None, None, None, None), ("1e3", None, 1000.0, 1000),
    ("NaN", None, None, None), ("+4", 4, 4.0, 4),
])
def test_typed_reads(spark, text, as_int, as_num, truncated):
    r = spark.createDataFrame([(text,)], "v string").select(to_bigint("v"), to_double("v"), truncated_int("v")).first()
    assert tuple(r) == (as_int, as_num, truncated)


@pytest.mark.parametrize("value,label", [(None, None), (0, "<1"), (1, "[1-4)"), (3.99, "[1-4)"), (4, "[4-11)"), (20, ">=20"), (1e9, ">=20")])
def test_bin_label(spark, value, label):
    df = spark.createDataFrame([(None if value is None else float(value),)], "v double")
    assert df.select(bin_label("v", [1, 4, 11, 20])).first()[0] == label


@pytest.mark.parametrize("price,bucket", [(-1.0, 0), (0.5, 0), (1.0, 1), (1.4, 1), (900.0, 26), (999.0, 26), (1000.0, 27), (2000.0, 37), (1e6, 37)])
def test_price_bucket(spark, price, bucket):
    assert spark.createDataFrame([(price,)], "v double").select(price_bucket("v")).first()[0] == bucket


def test_calendar_columns(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 7, 4, 10, 0),), (None,)], "t timestamp_ntz")
    rows = add_calendar_columns(df, "bid", "t").drop("t").collect()
    assert [tuple(r) for r in rows] == [(2021, 7, 4, "2021-07", "2021-7"), (0, 0, 0, "0-0", "0-0")]


@pytest.mark.parametrize("text,code", [("IL", "IL"), ("Israel", "IL"), (" IL", None), ("china ", None), ("China", "CN"),
                                       ("Hong Kong", "HK"), ("", None), (None, None), ("il", None)])
def test_country_iso(spark, text, code):
    assert spark.createDataFrame([(text,)], "v string").select(country_iso("v")).first()[0] == code
