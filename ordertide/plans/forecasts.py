"""Forecasts of late deliveries and of sales, learned from earlier orders."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.plans.analytics import delivery_distance_of
from ordertide.plans.insights import first_versions, stored
from ordertide.plans.layers import Layers
from ordertide.sources.store import TableStore

#: What is known of an order when it is placed.
SIGNS = ("days", "km", "far_unknown", "items", "freight")
#: Longer promises are all equally safe.
LONGEST_PROMISE = 60


def orders_at_purchase(orders: DataFrame, items: DataFrame, distances: DataFrame) -> DataFrame:
    """One row per order with a purchase and an estimate: ``purchased``,
    ``promised_days``, ``late`` (NULL if undelivered) and SIGNS.  Where an
    order id repeats, its earliest times count."""
    times = {"purchased": "order_purchase_timestamp", "delivered": "order_delivered_customer_date", "estimate": "order_estimated_delivery_date"}
    known = orders.filter("order_id IS NOT NULL").groupBy("order_id").agg(*(F.min(c).alias(n) for n, c in times.items())).filter("purchased IS NOT NULL AND estimate IS NOT NULL")
    basket = items.groupBy("order_id").agg(F.count("*").alias("items"), F.sum("freight_value").alias("freight"))
    furthest = distances.groupBy("order_id").agg(F.max("distance_km").alias("km"))
    promised = F.datediff("estimate", "purchased").cast("bigint")
    signs = {
        "days": F.greatest(F.lit(0), F.least(promised, F.lit(LONGEST_PROMISE))),
        "km": F.coalesce(F.col("km") / 1000, F.lit(0)),
        "far_unknown": F.col("km").isNull(),
        "items": F.log1p(F.coalesce("items", F.lit(0))),
        "freight": F.log1p(F.greatest(F.coalesce("freight", F.lit(0)), F.lit(0))),
    }
    rows = known.join(basket, "order_id", "left").join(furthest, "order_id", "left")
    return rows.select("order_id", "purchased", promised.alias("promised_days"), (F.col("delivered") > F.col("estimate")).alias("late"), *(signs[s].cast("double").alias(s) for s in SIGNS))


def late_delivery_risk_of(known: DataFrame, since: str) -> DataFrame:
    """The probability that each order purchased from ``since`` on arrives
    late, by a logistic regression on the orders before; ``known`` is as from
    :func:`orders_at_purchase` and is read several times.

    Without both late and punctual orders to learn from, all have the same
    risk: the earlier share of late ones, drawn a little towards one half.
    """
    start = F.lit(since).cast("timestamp_ntz")
    earlier = known.filter((F.col("purchased") < start) & F.col("late").isNotNull())
    n, late = earlier.agg(F.count("*"), F.count_if("late")).first()
    if 0 < late < n:
        rows = VectorAssembler(inputCols=list(SIGNS), outputCol="signs").transform(earlier.withColumn("label", F.col("late").cast("double")))
        model = LogisticRegression(featuresCol="signs", regParam=1e-4).fit(rows.select("signs", "label"))
        odds = reduce(add, (F.col(s) * float(w) for s, w in zip(SIGNS, model.coefficients, strict=True)), F.lit(float(model.intercept)))
        risk = 1 / (1 + F.exp(-odds))
    else:
        risk = F.lit((late + 1) / (n + 2))
    return known.filter(F.col("purchased") >= start).select("order_id", "promised_days", "late", risk.alias("late_risk"))


def late_delivery_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    """:func:`late_delivery_risk_of` the orders from July 2023 on."""
    t = Layers(spark, raw_dir).table
    distances = delivery_distance_of(t("stg_order_items"), t("stg_orders"), t("stg_customers"), t("stg_sellers"), t("stg_geolocation"))
    store = TableStore.fresh(spark, "late-delivery")
    store.replace(orders_at_purchase(t("stg_orders"), t("stg_order_items"), distances), "orders_at_purchase")
    return late_delivery_risk_of(store.read("orders_at_purchase"), "2023-07-01")


# -- sales by category --------------------------------------------------------

#: A category's latest weeks count against its share of the year as far as they
#: go beyond this many items.
USUAL_ITEMS = 100
YEAR = 52


def weekly_sales(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Items sold per ``category`` and week (``week_start``, a Monday).  Items
    without a time or a category are left out."""
    times = orders.groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("_at")).filter("_at IS NOT NULL")
    named = products.groupBy("product_id").agg(F.min(F.trim("product_category_name")).alias("category")).filter("category IS NOT NULL")
    week = F.date_trunc("week", "_at").cast("date").alias("week_start")
    return items.select("order_id", "product_id").join(times, "order_id").join(named, "product_id").groupBy("category", week).agg(F.count("*").alias("items_sold"))


def sales_forecast_of(weekly: DataFrame, start: date, weeks: int = 8) -> DataFrame:
    """Expected items per category in each of the ``weeks`` from ``start`` (a
    Monday) on, beside those sold; ``weekly`` is as from :func:`weekly_sales`
    and is read several times.

    All categories' sales of the last ``weeks`` are shared out by what each
    sold in a year and, the more items it sells, by what it sold lately.  They
    then follow the same season a year ago by half, in proportion: the other
    half is put down to growth and chance.
    """
    back = lambda n: start - timedelta(weeks=n)
    between = lambda first, end: F.coalesce(F.sum(F.when((F.col("week_start") >= first) & (F.col("week_start") < end), F.col("items_sold"))), F.lit(0))
    known = weekly.filter(F.col("week_start") < start)
    sums = {"_year": between(back(YEAR), start), "_lately": between(back(weeks), start)}
    season = {f"_{w}": between(back(YEAR - w), back(YEAR - w - 1)) for w in range(weeks)}
    total = known.agg(*(c.alias(n) for n, c in sums.items()), *(c.alias(n) for n, c in season.items()), between(back(YEAR + weeks), back(YEAR)).alias("_before")).first()
    swing = lambda w: (total[f"_{w}"] * weeks / total["_before"]) ** 0.5 if total["_before"] and total[f"_{w}"] else 1.0
    ahead = F.explode(F.array(*(F.struct(F.lit(back(-w)).alias("week_start"), F.lit(swing(w)).alias("_swing")) for w in range(weeks))))
    usual = F.col("_year") * (total["_lately"] / max(total["_year"], 1))
    level = usual * (F.col("_lately") + USUAL_ITEMS) / (usual + USUAL_ITEMS) / weeks
    rows = known.groupBy("category").agg(*(c.alias(n) for n, c in sums.items())).select("category", level.alias("_level"), ahead.alias("_week")).select("category", "_level", "_week.*")
    return rows.join(weekly, ["category", "week_start"], "left").select(
        "category", "week_start", F.coalesce("items_sold", F.lit(0)).alias("items_sold"), (F.col("_level") * F.col("_swing")).alias("forecast")
    )


def sales_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """:func:`sales_forecast_of` the eight weeks from 2 October 2023 on."""
    t = Layers(spark, raw_dir).table
    weekly = weekly_sales(first_versions(spark, raw_dir, "stg_order_items"), t("stg_orders"), t("stg_products"))
    return sales_forecast_of(stored(weekly, "weekly_sales"), date(2023, 10, 2))
