"""Reports on prices, places and repeat purchases, against SQL or a plain
replay in Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from ordertide.operators.asof import with_previous
from ordertide.plans import places, pricing, retention
from ordertide.plans.insights import first_versions
from ordertide.plans.layers import Layers


def order_times(spark, folder) -> dict:
    times = {}
    for r in Layers(spark, folder).table("stg_orders").collect():
        if at := r.order_purchase_timestamp:
            times[r.order_id] = min(times.get(r.order_id, at), at)
    return times


def test_price_moves_equal_a_replay(spark, odd):
    times = order_times(spark, odd)
    items = [(r.order_id, r.order_item_id, r.product_id, times.get(r.order_id), r.price) for r in first_versions(spark, odd, "stg_order_items").collect()]
    items = [i for i in items if None not in (i[0], *i[2:])]
    sales = defaultdict(list)
    for _, _, product, at, price in items:
        sales[product].append((at, -price))
    expected = Counter()
    for item in items:
        at, price = max((s for s in sales[item[2]] if s[0] < item[3]), default=(None, None))
        expected[*item, at, price and -price, price and item[4] + price] += 1
    assert Counter(tuple(r) for r in pricing.item_price_moves(spark, odd).collect()) == expected


def test_a_hot_group_looks_back_across_ranges(spark):
    rows = spark.range(5000).selectExpr("if(id % 3 = 0, 'a', if(id % 3 = 1, 'hot', NULL)) AS g", "id AS at", "id * 2 AS v").repartition(7)
    got = with_previous(rows, "g", "at", "v").collect()
    assert len(got) == 5000 and all((r.previous_at, r.previous_value) == ((None, None) if r.at < 3 else (r.at - 3, 2 * r.at - 6)) for r in got)


def test_places_within_reach(spark):
    # Two points either side of the date line, the pole, and a grid.
    points = [(1, 0.0, 179.9), (2, 0.0, -179.9), (3, 89.9, 10.0), (4, 89.9, -170.0), (5, None, 1.0)]
    points += [(10 + i, -20 + i % 9 * 0.2, -45 + i // 9 * 0.2) for i in range(81)]
    a = spark.createDataFrame(points, "a int, lat double, lng double")

    def km(p, q):
        (_, y1, x1), (_, y2, x2) = ([v if i == 0 else math.radians(v) for i, v in enumerate(r)] for r in (p, q))
        return 2 * 6371 * math.asin(math.sqrt(math.sin((y1 - y2) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x1 - x2) / 2) ** 2))

    known = [p for p in points if p[1] is not None]
    expected = {(p[0], q[0]) for p in known for q in known if km(p, q) <= 50}
    assert {(1, 2), (3, 4)} <= expected
    got = places.places_within(a, a.withColumnRenamed("a", "b"), 50.0).collect()
    assert {(r.a, r.b) for r in got} == expected and len(got) == len(expected)


def test_city_spellings(spark):
    known = [("SP", "sao paulo")] * 3 + [("SP", "santos"), ("SP", "santo"), ("RJ", "rio"), ("SP", "ab")]
    odd = {"sao paulo": 1, "soa paulo": 2, "sao palo": 1, "santoss": 1, "xsanto": 1, "campinas": 1, "b": 1, "saopaul": 1}
    customers = [(f"{c}{i}", "SP", c) for c, n in odd.items() for i in range(n)] + [("r", "RJ", "sao paulo"), (None, "MG", "ab")]
    got = places.city_spellings_of(spark.createDataFrame(customers, "customer_id string, state string, city string"), spark.createDataFrame(known, "state string, city string"))
    assert {tuple(r) for r in got.collect()} == {
        ("SP", "soa paulo", 2, "sao paulo"),
        ("SP", "sao palo", 1, "sao paulo"),
        ("SP", "santoss", 1, "santos"),
        ("SP", "xsanto", 1, "santo"),
        ("SP", "campinas", 1, None),
        ("SP", "b", 1, "ab"),
        ("SP", "saopaul", 1, "sao paulo"),
        ("RJ", "sao paulo", 1, None),
        ("MG", "ab", 0, None),
    }


def test_buyers_from_summaries_are_near_exact_counts(spark, odd):
    times, t = order_times(spark, odd), Layers(spark, odd).table
    persons, buyers, category, sold = defaultdict(set), defaultdict(set), {}, defaultdict(set)
    for r in t("stg_customers").collect():
        persons[r.customer_id] |= {r.customer_unique_id} - {None}
    for r in t("stg_orders").collect():
        buyers[r.order_id] |= persons.get(r.customer_id, set())
    for r in t("stg_products").filter("product_category_name IS NOT NULL").collect():
        name = r.product_category_name.strip(" ")
        category[r.product_id] = min(category.get(r.product_id, name), name)
    for r in t("stg_order_items").collect():
        if at := times.get(r.order_id):
            sold[category.get(r.product_id), at.year * 12 + at.month - 1] |= buyers[r.order_id]
    last = max(month for _, month in sold)
    got = {(r.category, r.month): (r.buyers_month, r.buyers_12_months) for r in retention.active_buyers_rolling(spark, odd).collect()}
    expected = {}
    for name in {c for c, _ in sold}:
        for month in range(min(m for c, m in sold if c == name), last + 1):
            year = set().union(*(sold.get((name, m), set()) for m in range(month - 11, month + 1)))
            expected[name, f"{month // 12}-{month % 12 + 1:02d}"] = (len(sold.get((name, month), ())), len(year))
    assert set(got) == set(expected)
    assert all(abs(a - b) <= max(1, 0.05 * b) for k in got for a, b in zip(got[k], expected[k]))
