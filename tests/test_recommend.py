"""Recommendations: measured against the most popular products, and by hand."""

from __future__ import annotations

from datetime import datetime

from ordertide.plans import recommend
from ordertide.plans.layers import Layers


def test_as_good_as_the_most_popular_and_never_owned(spark, sf01):
    t = Layers(spark, sf01).table
    bought = recommend.purchases_of(*(t(n) for n in ("stg_customers", "stg_orders", "stg_order_items", "stg_products")))
    recommended = recommend.product_recommendations_of(bought)
    share = recommend.recommendation_hits(recommended, bought).first().share
    rows = recommended.toPandas()
    products = bought.products.toPandas()
    orders = bought.orders.toPandas()
    assert set(rows.customer_unique_id) == set(orders.customer_unique_id)
    by_person = rows.sort_values("position").groupby("customer_unique_id")
    assert (by_person.position.apply(list).map(lambda p: p == list(range(1, 11)))).all()
    assert by_person.score.apply(lambda s: s.is_monotonic_decreasing).all() and rows.score.notna().all()
    assert not rows.duplicated(["customer_unique_id", "product_id"]).any()
    learned = products[~products.held_back]
    assert rows.merge(learned, on=["customer_unique_id", "product_id"]).empty
    popular = list(learned.product_id.value_counts().index)
    own = learned.groupby("customer_unique_id").product_id.apply(set)
    hits = 0
    for person, basket in products[products.held_back].groupby("customer_unique_id").product_id:
        mine = own.get(person, set())
        hits += not set(basket).isdisjoint([p for p in popular[: 10 + len(mine)] if p not in mine][:10])
    assert share >= hits / orders.held_back.sum() - 0.03


def test_what_follows_a_category_comes_first(spark):
    """Buyers of lamps come back for bulbs.  P has lamps only, Q nothing that is
    known, R a held-back order, and S has bought everything."""
    day = lambda d: datetime(2023, 1, d)
    sold = [(f"N{i}", f"N{i}-{k}", day(k), p) for i in range(4) for k, p in ((1, "lamp"), (2, "bulb"), (3, "sofa"))]
    sold += [("P", "P-1", day(1), "lamp"), ("Q", "Q-1", day(1), None), ("R", "R-1", day(1), "lamp"), ("R", "R-2", day(1), "bulb"), ("U", "U-1", None, "bulb")]
    sold += [("S", "S-1", day(1), p) for p in ("lamp", "bulb", "sofa", "rug")] + [(None, "X-1", day(1), "rug")] + [(f"M{i}", f"M{i}-1", day(1), "rug") for i in range(3)]
    customers = spark.createDataFrame([(p, o) for p, o, _, _ in sold], "customer_unique_id string, customer_id string")
    orders = spark.createDataFrame([(o, o, at) for _, o, at, _ in sold], "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz")
    items = spark.createDataFrame([(o, p) for _, o, _, p in sold], "order_id string, product_id string")
    products = spark.createDataFrame([("lamp", " light "), ("lamp", None), ("bulb", "parts"), ("rug", None)], "product_id string, product_category_name string")
    bought = recommend.purchases_of(customers, orders, items, products)
    recommended = recommend.product_recommendations_of(bought, top=2)
    best = {}
    for r in recommended.orderBy("position").collect():
        best.setdefault(r.customer_unique_id, []).append(r.product_id)
    assert best["P"] == ["bulb", "rug"] and best["R"] == ["bulb", "rug"]
    assert best["Q"] == ["lamp", "bulb"] and best["N0"] == ["rug", "sofa"]
    assert "S" not in best and "U" not in best and None not in best
    # R's bulb, and the sofa of each N.
    assert tuple(recommend.recommendation_hits(recommended, bought).first()) == (5, 5, 1.0)


def test_nothing_bought(spark, sf001):
    t = Layers(spark, sf001).table
    bought = recommend.purchases_of(*(t(n).limit(0) for n in ("stg_customers", "stg_orders", "stg_order_items", "stg_products")))
    recommended = recommend.product_recommendations_of(bought)
    assert recommended.count() == 0
    assert tuple(recommend.recommendation_hits(recommended, bought).first()) == (0, 0, None)


def test_products_are_chosen_without_a_shuffle_of_all_that_are_offered(spark, odd):
    t = Layers(spark, odd).table
    bought = recommend.purchases_of(*(t(n) for n in ("stg_customers", "stg_orders", "stg_order_items", "stg_products")))
    recommended = recommend.product_recommendations_of(bought)
    assert "hashpartitioning" not in recommended._jdf.queryExecution().executedPlan().toString()
