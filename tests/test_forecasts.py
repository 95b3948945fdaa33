"""Late deliveries: held-out accuracy, and hand-worked odd cases."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pandas as pd

from ordertide.plans import forecasts
from ordertide.plans.layers import Layers


def ranked_right(late: pd.Series, risk: pd.Series) -> float:
    """Share of (late, punctual) pairs in which the late one has more risk."""
    ranks = risk.rank()
    n = late.sum()
    return (ranks[late].sum() - n * (n + 1) / 2) / (n * (len(late) - n))


def test_later_orders_are_ranked_and_priced_right(spark, sf01):
    out = forecasts.late_delivery_risk(spark, sf01).toPandas()
    assert out.order_id.is_unique and out.late_risk.between(0, 1).all()
    done = out[out.late.notna()]
    late = done.late.astype(bool)
    assert len(done) > 1000
    assert ranked_right(late, done.late_risk) >= ranked_right(late, -done.promised_days) - 0.01
    assert ((done.late_risk - late) ** 2).mean() < 0.95 * late.mean() * (1 - late.mean())


def test_orders_at_purchase_and_without_anything_to_learn(spark):
    day = datetime(2023, 7, 1)
    later = lambda d: day + timedelta(days=d)
    orders = [("A", day, later(9), later(5)), ("A", later(1), later(3), later(6)), ("B", later(1), None, later(8)), ("C", None, None, later(1)), ("D", day, day, None), (None, day, day, day), ("E", later(-1), later(9), later(2))]
    times = ("order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")
    known = forecasts.orders_at_purchase(
        spark.createDataFrame(orders, "order_id string, " + ", ".join(f"{t} timestamp_ntz" for t in times)),
        spark.createDataFrame([("A", None)], "order_id string, freight_value decimal(18,2)"),
        spark.createDataFrame([("A", None)], "order_id string, distance_km double"),
    )
    risks = lambda since: {r.order_id: tuple(r)[1:] for r in forecasts.late_delivery_risk_of(known, since).collect()}
    assert risks("2023-07-01") == {"A": (5, False, 2 / 3), "B": (7, None, 2 / 3)}
    assert risks("2023-01-01") == {"A": (5, False, 0.5), "B": (7, None, 0.5), "E": (3, True, 0.5)}


def test_sales_are_foreseen_better_than_by_repeating_the_last_weeks(spark, sf01):
    start = date(2023, 10, 2)
    t = Layers(spark, sf01).table
    weekly = forecasts.weekly_sales(t("stg_order_items"), t("stg_orders"), t("stg_products")).toPandas()
    out = forecasts.sales_forecast(spark, sf01).toPandas()
    assert set(out.category) == set(weekly[weekly.week_start < start].category)
    assert len(out) == 8 * out.category.nunique() and not out.duplicated(["category", "week_start"]).any()
    assert (out.forecast >= 0).all()
    lately = weekly[(weekly.week_start < start) & (weekly.week_start >= start - timedelta(weeks=8))].groupby("category").items_sold.sum() / 8
    repeated = out.category.map(lately).fillna(0)
    assert (out.forecast - out.items_sold).abs().sum() <= (repeated - out.items_sold).abs().sum()


def test_sales_follow_the_season_by_half_and_the_share_of_the_year(spark):
    start = date(2023, 10, 2)
    week = lambda n: start + timedelta(weeks=n)
    # Eight weeks at 10 a year ago, then one at 40; lately 20 a week; "old" sold long ago only.
    rows = [("a", week(n), 10) for n in range(-60, -52)] + [("a", week(-52), 40)] + [("a", week(n), 20) for n in range(-8, 0)] + [("a", week(1), 7), ("old", week(-90), 5), ("new", week(0), 3)]
    out = forecasts.sales_forecast_of(spark.createDataFrame(rows, "category string, week_start date, items_sold bigint"), start)
    got = {(r.category, r.week_start): (r.items_sold, round(r.forecast, 6)) for r in out.collect()}
    assert len(got) == 16 and got["a", week(0)] == (0, 40.0) and got["a", week(1)] == (7, 20.0)
    assert all(got["old", week(n)] == (0, 0.0) for n in range(8))
    assert forecasts.sales_forecast_of(spark.createDataFrame([], "category string, week_start date, items_sold bigint"), start).count() == 0
