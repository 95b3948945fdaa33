"""Cleaning steps and their order, on small hand-made extracts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ordertide.operators import cleaning
from ordertide.schemas import STAGING_SCHEMAS


def test_standardize_columns_trims_and_lowers(spark):
    df = spark.createDataFrame([(1, 2)], "` Order_ID ` int, `\tSELLER_ID\n` int")
    assert cleaning.standardize_columns(df).columns == ["order_id", "seller_id"]


def test_standardize_columns_refuses_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`Order_ID` int, ` order_id` int")
    with pytest.raises(cleaning.ColumnCollision):
        cleaning.standardize_columns(df)


def test_empty_rows_and_repeats(spark):
    rows = [(None, None), ("", None), ("a", 1), ("a", 1), (None, 2), (None, 2)]
    df = spark.createDataFrame(rows, "s string, n int")
    assert cleaning.drop_empty_rows(df).count() == 5
    got = sorted(cleaning.drop_duplicate_rows(df).collect(), key=str)
    assert len(got) == 4


def test_duplicate_removal_keeps_earliest_position(spark):
    rows = [("a", (0, 5)), ("a", (0, 2)), ("b", (0, 9))]
    df = spark.createDataFrame(rows, f"s string, {cleaning.POSITION} struct<file:int,row:int>")
    got = {r["s"]: r[cleaning.POSITION]["row"] for r in cleaning.drop_duplicate_rows(df).collect()}
    assert got == {"a": 2, "b": 9}


def test_staging_cleanup_order(spark):
    # Made-up order rows: a padded key, a key differing only in case, an
    # empty row, an exact repeat and unparseable values.
    rows = [
        ("\tab ", "c1", "delivered", "2021-01-01 10:00:00", "", None, None, "31/01/2021 10:00"),
        ("AB", "c1", "delivered", "2021-01-01 10:00:00", "", None, None, "31/01/2021 10:00"),
        ("AB", "c1", "delivered", "2021-01-01 10:00:00", "", None, None, "31/01/2021 10:00"),
        (None, None, None, None, None, None, None, None),
        (None, "c2", "shipped", "2021-02-30 00:00:00", "2021-03-01", None, None, None),
    ]
    raw = spark.createDataFrame(rows, STAGING_SCHEMAS["stg_orders"].simpleString().replace("timestamp_ntz", "string"))
    out = cleaning.clean_staging(raw, STAGING_SCHEMAS["stg_orders"]).collect()
    assert len(out) == 3
    keys = sorted((r["order_id"] or "-") for r in out)
    assert keys == ["-", "AB", "AB"]
    bad = [r for r in out if r["customer_id"] == "C2"][0]
    assert bad["order_purchase_timestamp"] is None and bad["order_approved_at"] == dt.datetime(2021, 3, 1)
    assert all(r["order_estimated_delivery_date"] is None for r in out)


def test_payment_type_stays_text(spark):
    raw = spark.createDataFrame([("o1", 1, "card", 2, " 12.50 ")], STAGING_SCHEMAS["stg_order_payments"].simpleString().replace("decimal(18,2)", "string"))
    r = cleaning.clean_staging(raw, STAGING_SCHEMAS["stg_order_payments"]).first()
    assert r["payment_type"] == "card" and r["payment_value"] == Decimal("12.50")


def test_trim_truncate_law(spark):
    text = "x" * 300
    rows = [(" " + text + "\n", "  "), (None, "a\nb ")]
    out = cleaning.trim_truncate_strings(spark.createDataFrame(rows, "a string, b string")).collect()
    assert len(out[0]["a"]) == 255 and out[0]["b"] == ""
    assert out[1]["a"] is None and out[1]["b"] == "a\nb"


def test_incremental_cleanup_nulls_empty_text_before_repeats(spark):
    rows = [("r1", "", 5), ("r1", None, 5), (" r1 ", None, 5)]
    df = spark.createDataFrame(rows, "review_id string, order_id string, review_score bigint")
    out = cleaning.clean_incremental(df).collect()
    # '' becomes NULL first, so the first two rows are one; the padded id
    # stays a separate row after trimming.
    assert len(out) == 2
    assert all(r["review_id"] == "r1" and r["order_id"] is None for r in out)
