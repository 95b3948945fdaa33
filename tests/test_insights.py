"""Reports of :mod:`ordertide.plans.insights` against SQL and by hand-worked
cases (made-up ids, places and reviews)."""

from __future__ import annotations

from decimal import Decimal as D
from statistics import median

import pytest
from ordertide.incremental.history import load_history
from ordertide.operators.ranking import median_within
from ordertide.plans import insights
from ordertide.sources.store import TableStore


def test_payment_gaps(spark):
    items = [("A", D(10), D(2)), ("A", D(1), D(0)), ("B", D(5), None), ("C", D(5), D(1)), ("D", D(5), D(1)), ("E", D(5), D(1)), ("", D(1), D(1)), (None, D(1), D(1))]
    paid = [("A", D("12.95")), ("B", D(5)), ("C", D("5.94")), ("D", D(4)), ("D", D(3)), ("F", D(1)), ("G", None)]
    money = "decimal(18,2)"
    out = insights.order_payment_gaps_of(
        spark.createDataFrame(items, f"order_id string, price {money}, freight_value {money}"),
        spark.createDataFrame(paid, f"order_id string, payment_value {money}"),
    )
    assert {r.order_id: (r.gap, r.status) for r in out.collect()} == {
        "A": (D("-0.05"), "settled"),
        "B": (None, "unknown"),
        "C": (D("-0.06"), "underpaid"),
        "D": (D("1.00"), "overpaid"),
        "E": (None, "unpaid"),
        "F": (None, "no_items"),
        "G": (None, "unknown"),
    }


def test_medians_of_a_hot_key(spark):
    values = [(i % 3 if i % 2 else 7, float(i * 37 % 101) if i % 11 else None) for i in range(400)] + [(7, float("nan")), (9, None)]
    got = {r.k: r.m for r in median_within(spark.createDataFrame(values, "k bigint, v double"), "k", "v", "m").collect()}
    assert got == {k: median(v for key, v in values if key == k and v is not None and v == v) for k in (0, 1, 2, 7)}


def test_places(spark):
    rows = [(1, 1.0, 5.0, "São  Paulo", "sp"), (1, 2.0, 6.0, "são paulo ", "SP"), (1, 90.0, None, "SAO PAULO", " rj"), (1, 3.0, 7.0, "Osasco", ""), (2, None, None, " ", None), (None, 1.0, 1.0, "x", "y")]
    names = "geolocation_zip_code_prefix bigint, geolocation_lat double, geolocation_lng double, geolocation_city string, geolocation_state string"
    got = sorted(tuple(r) for r in insights.zip_prefix_places_of(spark.createDataFrame(rows, names)).collect())
    assert got == [(1, "são paulo", "SP", 2.5, 6.0, 4, 2), (2, None, None, None, None, 1, 0)]


def test_complaint_terms(spark):
    rows = [("a", 1, "Atraso!", "ATRASO, não 2chegou"), ("b", 5, None, "não"), ("c", None, "não", "não"), ("d", 2, "", "123"), ("a", 1, "Atraso!", "ATRASO, não 2chegou")]
    reviews = spark.createDataFrame(rows, "review_id string, review_score bigint, review_comment_title string, review_comment_message string")
    got = {r.term: tuple(r)[1:] for r in insights.complaint_terms_of(reviews).collect()}
    assert got == {"atraso": (1, 1, 1.0, 2.0), "chegou": (1, 1, 1.0, 2.0), "não": (2, 1, 0.5, 1.0)}
    assert [r.lift for r in insights.complaint_terms_of(reviews.filter("review_id = 'b'")).collect()] == [None]


def test_history_keeps_versions_and_loads_twice_alike(spark):
    store = TableStore.fresh(spark, "history")
    first = [("same", None), ("changed", 1), ("gone", 1), ("back", 1)]
    second = [("same", None), ("changed", None), ("new", 1)]
    for number, rows in ((1, first), (2, second), (2, second), (3, [*second, ("back", 1)])):
        load_history(spark.createDataFrame(rows, "id string, v int"), "h", "id", store, number)
    assert sorted(tuple(r) for r in store.read("h").fillna(-1).collect()) == sorted(
        [("same", -1, 1, -1), ("changed", 1, 1, 2), ("changed", -1, 2, -1), ("gone", 1, 1, 2), ("back", 1, 1, 2), ("back", 1, 3, -1), ("new", 1, 2, -1)]
    )
