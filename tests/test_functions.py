"""Column expressions on small hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ordertide.functions import (
    delivery_days,
    delivery_status,
    normalize_key,
    parse_decimal,
    parse_timestamp,
    payment_segment,
    ratio_half_up,
    review_sentiment,
)


def one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("x")).collect()]


def test_parse_timestamp_accepts_iso_forms_only(spark):
    vals = ["2022-03-27", " 2022-03-27 10:15:00\t", "2023-02-07T07:37:47", "31/01/2022 10:15", "2022-02-30 00:00:00", "", None, "2022-03-27 10:15"]
    got = one(spark, [(v,) for v in vals], "s string", parse_timestamp(F.col("s")))
    assert got == [
        dt.datetime(2022, 3, 27),
        dt.datetime(2022, 3, 27, 10, 15),
        dt.datetime(2023, 2, 7, 7, 37, 47),
        None,
        None,
        None,
        None,
        None,
    ]


def test_parse_decimal_plain_numbers_only(spark):
    vals = ["123.45", " 20.48 ", "108,55", "NaN", "NA", "", "1e5", "-3.5", ".5", None]
    got = one(spark, [(v,) for v in vals], "s string", parse_decimal(F.col("s")))
    assert got == [Decimal("123.45"), Decimal("20.48"), None, None, None, None, None, Decimal("-3.50"), Decimal("0.50"), None]


def test_normalize_key_strips_all_white_space_and_is_idempotent(spark):
    vals = ["\tab \n", " AB", "", "   ", None]
    got = one(spark, [(v,) for v in vals], "s string", normalize_key(F.col("s")))
    assert got == ["AB", "AB", "", "", None]
    twice = one(spark, [(v,) for v in vals], "s string", normalize_key(normalize_key(F.col("s"))))
    assert twice == got


def test_delivery_timing_edge_cases(spark):
    rows = [
        (dt.datetime(2021, 1, 1, 23, 59), dt.datetime(2021, 1, 2, 0, 1), dt.datetime(2021, 1, 10)),
        (dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 10), dt.datetime(2021, 1, 10)),
        (dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 10, 9), dt.datetime(2021, 1, 10)),
        (dt.datetime(2021, 1, 1), None, dt.datetime(2021, 1, 10)),
        (dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 5), None),
    ]
    df = spark.createDataFrame(rows, "p timestamp_ntz, d timestamp_ntz, e timestamp_ntz")
    actual, early = delivery_days(F.col("p"), F.col("d"), F.col("e"))
    got = df.select(actual, early, delivery_status(F.col("d"), F.col("e"))).collect()
    assert [tuple(r) for r in got] == [
        (1, 8, "on_time"),
        (9, 0, "on_time"),
        (9, 0, "late"),
        (None, None, "not_delivered"),
        (4, None, "late"),
    ]


def test_segments_and_sentiment(spark):
    got = one(spark, [(v,) for v in [0, 1, 6, 7, None]], "n bigint", payment_segment(F.col("n")))
    assert got == ["short_emi", "full_payment", "short_emi", "long_emi", "long_emi"]
    got = one(spark, [(v,) for v in [5.0, 4.0, 3.5, 3.0, 2.9, None]], "s double", review_sentiment(F.col("s")))
    assert got == ["positive", "positive", "neutral", "neutral", "negative", "negative"]


def test_ratio_half_up_is_exact(spark):
    pairs = [(1, 8), (5, 1000), (-5, 1000), (2, 3), (1, 0), (None, 3), (10**20 + 5, 10**21)]
    rows = [(None if n is None else Decimal(n), Decimal(d)) for n, d in pairs]
    got = one(spark, rows, "n decimal(38,0), d decimal(38,0)", ratio_half_up(F.col("n"), F.col("d"), 2))
    assert got == [Decimal("0.13"), Decimal("0.01"), Decimal("-0.01"), Decimal("0.67"), None, None, Decimal("0.10")]
