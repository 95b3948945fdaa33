"""Models on small hand-made tables (made-up ids and values)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ordertide.plans import models
from ordertide.schemas import STAGING_SCHEMAS

D = Decimal
T0 = dt.datetime(2023, 1, 1, 10)


def table(spark, name, rows):
    return spark.createDataFrame(rows, STAGING_SCHEMAS[name])


def orders(spark, rows):
    return table(spark, "stg_orders", [(o, c, "delivered", T0, T0, None, dlv, est) for o, c, dlv, est in rows])


def test_payments_are_not_multiplied_by_reviews(spark):
    o = orders(spark, [("O1", "C1", None, None), ("O2", "C2", None, None)])
    p = table(spark, "stg_order_payments", [("O1", 1, "card", 1, D("60.00")), ("O1", 2, "voucher", 3, D("40.00"))])
    r = table(
        spark,
        "stg_order_reviews",
        [("R1", "O1", 5, None, None, T0, T0 + dt.timedelta(days=2)), ("R2", "O1", 2, None, None, T0, T0)],
    )
    pr = {x["order_id"]: x for x in models.int_payments_reviews(o, p, r).collect()}
    one = pr["O1"]
    assert (one["total_paid"], one["avg_review_score"], one["min_review_score"]) == (D("100.00"), 3.5, 2)
    assert (one["max_installments"], one["payment_types_used"], one["review_response_days"]) == (3, "card,voucher", 2)
    none = pr["O2"]
    assert none["total_paid"] is None and none["payment_types_used"] is None
    oe = models.int_orders_enriched(o)
    seg = {x["order_id"]: x["payment_segment"] for x in models.mart_payments(models.int_payments_reviews(o, p, r), oe).collect()}
    sent = {x["order_id"]: x["sentiment"] for x in models.mart_delivery_reviews(oe, models.int_payments_reviews(o, p, r)).collect()}
    assert seg == {"O1": "short_emi", "O2": "long_emi"} and sent == {"O1": "neutral", "O2": "negative"}


def test_customer_value(spark):
    late = (T0 + dt.timedelta(days=9), T0 + dt.timedelta(days=5))
    o = orders(spark, [("O1", "C1", *late), ("O2", "C9", None, None)])
    items = table(
        spark,
        "stg_order_items",
        [
            ("O1", 1, "P1", "S1", T0, D("10.00"), D("0.00")),
            ("O1", 2, "P1", "S1", T0, D("20.00"), D("0.00")),
            ("O1", 3, "P2", "S1", T0, D("30.00"), D("0.00")),
        ],
    )
    ie = models.int_order_items_enriched(
        items, table(spark, "stg_products", []), table(spark, "stg_sellers", [])
    )
    cust = table(spark, "stg_customers", [("C1", "u1", 1, "city", "SP"), ("C2", "u2", 2, "town", "RJ")])
    geo = table(spark, "stg_geolocation", [(1, -10.0, -40.0, "city", "SP"), (1, -12.0, -42.0, "city", "SP")])
    cg = models.int_customers_geo(cust, geo)
    got = {r["customer_id"]: r for r in models.mart_customer(cg, models.int_orders_enriched(o), ie).collect()}
    c1 = got["C1"]
    assert (c1["total_orders"], c1["lifetime_value"], c1["avg_order_value"], c1["late_deliveries"]) == (1, D("60.00"), D("20.00"), 3)
    assert (c1["lat"], c1["lng"]) == (-11.0, -41.0)
    c2 = got["C2"]
    assert (c2["total_orders"], c2["lifetime_value"], c2["late_deliveries"], c2["lat"]) == (0, None, 0, None)


def test_order_revenue_skips_items_with_missing_parts(spark):
    o = orders(spark, [("O1", "C1", None, None), ("O2", "C1", None, None)])
    items = table(
        spark,
        "stg_order_items",
        [("O1", 1, "P1", "S1", T0, D("10.00"), D("1.00")), ("O1", 2, "P1", "S1", T0, D("20.00"), None)],
    )
    got = {r["order_id"]: r["total_revenue"] for r in models.mart_orders(o, items).collect()}
    assert got == {"O1": D("11.00"), "O2": D("0.00")}


def test_reviews_and_payments_by_order(spark):
    """Three orders: reviewed and paid, without either, and one without dates."""
    day = lambda n: T0 + dt.timedelta(days=n)
    o = table(
        spark,
        "stg_orders",
        [
            ("O1", "C1", "delivered", T0, T0, None, day(9), day(5)),
            ("O2", "C2", "delivered", T0, T0, None, day(2), day(5)),
            ("O3", "C3", "created", None, None, None, None, None),
        ],
    )
    p = table(spark, "stg_order_payments", [("O1", 1, "card", 7, D("60.00")), ("O3", 1, "voucher", 1, D("5.00"))])
    r = table(spark, "stg_order_reviews", [("R1", "O1", 4, None, None, T0, day(3)), ("R2", "O3", 3, None, None, T0, None)])
    enriched, paid = models.int_orders_enriched(o), models.int_payments_reviews(o, p, r)
    delivery = {x["order_id"]: tuple(x)[1:] for x in models.mart_delivery_reviews(enriched, paid).collect()}
    assert delivery["O1"] == ("C1", 2023, "2023-01", "late", 9, -4, 4.0, 3, "positive")
    assert delivery["O2"] == ("C2", 2023, "2023-01", "on_time", 2, 3, None, None, "negative")
    assert delivery["O3"][:3] == ("C3", None, None) and delivery["O3"][-3:] == (3.0, None, "neutral")
    payments = {x["order_id"]: tuple(x)[1:] for x in models.mart_payments(paid, enriched).collect()}
    assert payments == {
        "O1": ("C1", D("60.00"), 7, "card", 2023, "2023-01", "long_emi"),
        "O2": ("C2", None, None, None, 2023, "2023-01", "long_emi"),
        "O3": ("C3", D("5.00"), 1, "voucher", None, None, "full_payment"),
    }


def test_monthly_sales_of_products_and_sellers(spark):
    """Two orders, one of them late, an item without an order, and a seller
    listed twice, whose items therefore count for both places."""
    o = orders(spark, [("O1", "C1", T0 + dt.timedelta(days=3), T0 + dt.timedelta(days=1)), ("O2", "C1", None, None)])
    items = table(
        spark,
        "stg_order_items",
        [
            ("O1", 1, "P1", "S1", T0, D("10.00"), D("1.00")),
            ("O1", 2, "P1", "S1", T0, D("15.01"), D("0.00")),
            ("O2", 1, "P2", "S2", T0, D("26.01"), D("0.00")),
            ("O9", 1, "P1", "S2", T0, D("5.00"), None),
        ],
    )
    products = table(spark, "stg_products", [("P1", "toys", *[None] * 7)])
    sellers = table(spark, "stg_sellers", [("S1", 1, "a", "SP"), ("S1", 2, "b", "RJ")])
    enriched, dated = models.int_order_items_enriched(items, products, sellers), models.int_orders_enriched(o)
    got = {tuple(r) for r in models.mart_product(enriched, dated).collect()}
    assert got == {
        ("P1", "toys", 2023, "2023-01", 1, D("52.02"), D("12.51"), 1),
        ("P2", None, 2023, "2023-01", 1, D("26.01"), D("26.01"), 2),
        ("P1", "toys", None, None, 1, None, D("5.00"), 3),
    }
    got = {tuple(r) for r in models.mart_seller(enriched, dated).collect()}
    assert got == {
        *(("S1", *place, 2023, "2023-01", 1, D("26.01"), D("12.51"), 3.0, 2) for place in (("a", "SP"), ("b", "RJ"))),
        ("S2", None, None, 2023, "2023-01", 1, D("26.01"), D("26.01"), None, 0),
        ("S2", None, None, None, None, 1, None, D("5.00"), None, 0),
    }


def test_an_order_listed_twice_has_two_purchase_times(spark):
    from ordertide.plans.analytics import unique_customer_value_of

    later = T0 + dt.timedelta(days=120)
    o = table(spark, "stg_orders", [("O1", "C1", "created", t, None, None, None, None) for t in (T0, later)])
    people = table(spark, "stg_customers", [("C1", "u1", 1, "city", "SP")])
    row = unique_customer_value_of(people, o, table(spark, "stg_order_items", [])).first()
    assert (row.orders, row.first_purchase, row.last_purchase, row.repeat_buyer) == (1, T0, later, False)


def test_top_sellers_keep_ties(spark):
    from ordertide.plans.analytics import top_sellers_by_gmv_of

    rows = [("a", "1", 50), ("b", "2", 30), ("c", "3", 30), ("d", "4", 20), ("e", "5", 20), ("f", "6", 1), ("g", "7", None)]
    fact = spark.createDataFrame(rows, "seller_id string, order_id string, v int").selectExpr("seller_id", "order_id", "cast(v as decimal(18,2)) item_total")
    got = {r.seller_id: (r.seller_rank, str(r.share_pct)) for r in top_sellers_by_gmv_of(fact, top=4).collect()}
    assert got == {"a": (1, "33.11"), "b": (2, "19.87"), "c": (2, "19.87"), "d": (4, "13.25"), "e": (4, "13.25")}


def test_sketches_stay_near_exact_counts(spark):
    from ordertide.plans import approx

    fact = spark.range(60_000).selectExpr("CASE WHEN id % 3 = 0 THEN 'hot' ELSE concat('s', id % 500) END AS seller_id", "'2023-01' AS order_month", "cast(id % 20011 AS string) AS customer_id")
    true = {r.seller_id: r.n for r in fact.distinct().groupBy("seller_id").count().toDF("seller_id", "n").collect()}
    got = {r.seller_id: r.approx_customers for r in approx.approx_seller_month_customers_of(fact).collect()}
    assert set(got) == set(true) and all(abs(got[s] - n) <= 0.05 * n for s, n in true.items())
    hot = approx.hot_keys(fact, "seller_id").collect()
    assert [(r.seller_id, r.approx_rows) for r in hot] == [("hot", 20_000)]
