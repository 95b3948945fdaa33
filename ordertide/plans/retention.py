"""Whether and when people buy again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.operators.keys import join_null_safe
from ordertide.plans.analytics import person_orders
from ordertide.plans.insights import stored
from ordertide.plans.layers import Layers
from ordertide.sources.store import TableStore


def dated_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders with a time, of known persons."""
    return person_orders(customers, orders).filter("customer_unique_id IS NOT NULL AND order_id IS NOT NULL AND order_time IS NOT NULL")


def second_purchase_curve_of(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """The share of persons who have not bought again, by days since their
    first order (the Kaplan-Meier estimate).  Those who never did count as
    waiting until the last day of all, and no longer."""
    days = dated_orders(customers, orders).select("customer_unique_id", F.col("order_time").cast("date").alias("day"))
    per_day = stored(days.groupBy("customer_unique_id", "day").agg(F.count("*").alias("orders")), "order_days")
    last = per_day.agg(F.max("day")).first()[0]
    first = per_day.groupBy("customer_unique_id").agg(F.min(F.struct("day", "orders")).alias("first"))
    later = per_day.join(first, "customer_unique_id").filter("day > first.day").groupBy("customer_unique_id").agg(F.min("day").alias("again"))
    persons = first.join(later, "customer_unique_id", "left")
    again = F.when(F.col("first.orders") > 1, F.col("first.day")).otherwise(F.col("again"))
    waits = persons.select(F.datediff(F.coalesce(again, F.lit(last)), "first.day").cast("bigint").alias("days"), again.isNotNull().alias("back"))
    # One row per number of days from here on.
    counts = waits.groupBy("days").agg(F.count("*").alias("persons"), F.count_if("back").alias("returned"))
    onwards = Window.orderBy(F.desc("days"))
    rows = counts.withColumn("at_risk", F.sum("persons").over(onwards)).filter("returned > 0")
    waiting = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return rows.select("days", "at_risk", "returned", waiting.alias("share_waiting"))


def second_purchase_curve(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = Layers(spark, raw_dir).table
    return second_purchase_curve_of(t("stg_customers"), t("stg_orders"))


def buying_sessions_of(customers: DataFrame, orders: DataFrame, gap: str = "30 days") -> DataFrame:
    """Runs of orders of one person, each less than ``gap`` after the one
    before: when they began and ended, and how many orders they hold."""
    dated = dated_orders(customers, orders)
    session = F.session_window("order_time", gap)
    return dated.groupBy("customer_unique_id", session).agg(F.min("order_time").alias("began_at"), F.max("order_time").alias("ended_at"), F.count("*").alias("orders")).drop("session_window")


def buying_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = Layers(spark, raw_dir).table
    return buying_sessions_of(t("stg_customers"), t("stg_orders"))


# -- buyers by category, from summaries that are kept -------------------------

#: 2 ** 13 buckets: a relative standard deviation of about 1.2 %.
LG_K = 13
SUMMARIES = "category_month_buyers"


def store_buyer_summaries(store: TableStore, items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> None:
    """Write one mergeable sketch of the buyers for each category and month to
    ``store``.  A missing category is one of its own."""
    months = orders.groupBy("order_id").agg(F.date_trunc("month", F.min("order_purchase_timestamp")).cast("date").alias("month")).filter("month IS NOT NULL")
    buyers = orders.select("order_id", "customer_id").distinct().join(customers.select("customer_id", "customer_unique_id").distinct(), "customer_id").select("order_id", "customer_unique_id")
    category = products.groupBy("product_id").agg(F.min(F.trim("product_category_name")).alias("category"))
    sold = items.select("order_id", "product_id").distinct().join(months, "order_id").join(category, "product_id", "left")
    rows = sold.select("order_id", "category", "month").distinct().join(buyers, "order_id", "left")
    store.replace(rows.groupBy("category", "month").agg(F.hll_sketch_agg("customer_unique_id", LG_K).alias("buyers")), SUMMARIES)


def active_buyers_of(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Estimated different buyers of each category in each month, and in the
    ``months`` that end with it, from the stored summaries alone."""
    last = summaries.agg(F.max("month")).first()[0]
    spans = summaries.groupBy("category").agg(F.min("month").alias("first"))
    every = spans.select("category", F.explode(F.sequence("first", F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    # Each summary counts for its own month and those after it.
    reach = summaries.select("category", "buyers", F.col("month").alias("of"), F.explode(F.sequence("month", F.add_months("month", months - 1), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    merged = reach.groupBy("category", "month").agg(F.hll_union_agg("buyers").alias("all"), F.max(F.when(F.col("of") == F.col("month"), F.col("buyers"))).alias("own"))
    estimate = lambda c: F.coalesce(F.hll_sketch_estimate(c), F.lit(0)).cast("double")
    out = join_null_safe(every, merged, ["category", "month"], "left")
    return out.select("category", F.date_format("month", "yyyy-MM").alias("month"), estimate("own").alias("buyers_month"), estimate("all").alias(f"buyers_{months}_months"))


def active_buyers_rolling(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = Layers(spark, raw_dir).table
    store = TableStore.fresh(spark, "buyer-summaries")
    store_buyer_summaries(store, *(t(n) for n in ("stg_order_items", "stg_orders", "stg_customers", "stg_products")))
    return active_buyers_of(store.read(SUMMARIES))
