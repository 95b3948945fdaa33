"""Intermediate tables, the sales fact and the marts.

Every model is a pure function of DataFrames.  Joins are plain equi-joins
on exact text keys; Spark chooses broadcast or sort-merge from runtime
sizes, and adaptive execution splits a skewed key (one seller holds a
tenth of all items) across tasks.  Children are aggregated per order
before they meet, so payments are never multiplied by reviews.

Staged rows are used as they are: a key listed twice in a dimension yields
its items twice, exactly as the join says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.functions.business import (
    calendar_columns,
    delivery_days,
    delivery_status,
    item_total,
    payment_segment,
    review_sentiment,
)
from ordertide.functions.numeric import mean_half_up, ratio_half_up, to_cents
from ordertide.operators.ranking import global_rank
from ordertide.schemas import BUCKETED
from ordertide.sources.store import Built, TableStore

SUM_MONEY = T.DecimalType(38, 2)


def _month_cols(ts: F.Column) -> dict[str, F.Column]:
    cal = calendar_columns(ts)
    return {"order_year": cal["order_year"], "order_month": cal["order_month"]}


def int_customers_geo(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Each distinct customer row with the mean coordinates of every point
    of its zip prefix (unrounded; NULL for an unknown prefix).  Points are
    averaged per prefix before the join, so the join sees one row per
    prefix."""
    centroids = geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix")).agg(
        F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng")
    )
    distinct_customers = customers.select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"
    ).distinct()
    return distinct_customers.join(centroids, "customer_zip_code_prefix", "left").select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        "lat",
        "lng",
    )


def int_orders_enriched(orders: DataFrame) -> DataFrame:
    """Every order row with delivery days and a delivery status."""
    actual, early = delivery_days(
        F.col("order_purchase_timestamp"),
        F.col("order_delivered_customer_date"),
        F.col("order_estimated_delivery_date"),
    )
    return orders.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        actual.alias("actual_delivery_days"),
        early.alias("early_vs_late_days"),
        delivery_status(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")).alias(
            "delivery_status"
        ),
    )


def int_order_items_enriched(items: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Every item row with its product's category and weight, its seller's
    place, and price plus freight."""
    p = products.select("product_id", "product_category_name", "product_weight_g")
    s = sellers.select("seller_id", "seller_city", "seller_state", "seller_zip_code_prefix")
    return (
        items.join(p, "product_id", "left")
        .join(s, "seller_id", "left")
        .select(
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            "price",
            "freight_value",
            item_total(F.col("price"), F.col("freight_value")).alias("item_total"),
            "product_category_name",
            "product_weight_g",
            "seller_city",
            "seller_state",
            "seller_zip_code_prefix",
        )
    )


def payments_by_order(payments: DataFrame) -> DataFrame:
    types = F.array_join(F.array_sort(F.collect_set("payment_type")), ",")
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").cast(SUM_MONEY).alias("total_paid"),
        F.max("payment_installments").cast("bigint").alias("max_installments"),
        F.nullif(types, F.lit("")).alias("payment_types_used"),
    )


def reviews_by_order(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("order_id").agg(
        F.avg("review_score").cast("double").alias("avg_review_score"),
        F.min("review_score").cast("bigint").alias("min_review_score"),
        F.datediff(
            F.max("review_answer_timestamp").cast("date"), F.min("review_creation_date").cast("date")
        )
        .cast("bigint")
        .alias("review_response_days"),
    )


def int_payments_reviews(orders: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per distinct (order, customer): amount paid, largest installment
    count, sorted distinct payment types, and review score and response
    time.  Each child is summarized per order first."""
    keys = orders.select("order_id", "customer_id").distinct()
    return (
        keys.join(payments_by_order(payments), "order_id", "left")
        .join(reviews_by_order(reviews), "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            "total_paid",
            "max_installments",
            "payment_types_used",
            "avg_review_score",
            "min_review_score",
            "review_response_days",
        )
    )


def fact_order_items(items_enriched: DataFrame, orders_enriched: DataFrame, payments_reviews: DataFrame) -> DataFrame:
    """One row per enriched item and matching order row (items without an
    order drop out), with the order's review score."""
    o = orders_enriched.select(
        "order_id",
        "customer_id",
        "delivery_status",
        "actual_delivery_days",
        "order_purchase_timestamp",
    )
    pr = payments_reviews.select("order_id", "avg_review_score")
    cal = calendar_columns(F.col("order_purchase_timestamp"))
    return (
        items_enriched.join(o, "order_id", "inner")
        .join(pr, "order_id", "left")
        .select(
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            "customer_id",
            "price",
            "freight_value",
            "item_total",
            "product_category_name",
            "delivery_status",
            "actual_delivery_days",
            "avg_review_score",
            cal["order_date"].alias("order_date"),
            cal["order_month"].alias("order_month"),
            cal["order_year"].alias("order_year"),
        )
    )


def mart_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue per order row: items' price plus freight, 0 without items."""
    revenue = items.groupBy("order_id").agg(
        F.sum(item_total(F.col("price"), F.col("freight_value"))).alias("_revenue")
    )
    return orders.join(revenue, "order_id", "left").select(
        "order_id",
        "customer_id",
        F.col("order_purchase_timestamp").cast("date").alias("order_date"),
        F.coalesce(F.col("_revenue"), F.lit(0)).cast(SUM_MONEY).alias("total_revenue"),
        "order_status",
    )


def mart_customer(customers_geo: DataFrame, orders_enriched: DataFrame, items_enriched: DataFrame) -> DataFrame:
    """Customer value per (customer id, person id) over customer rows joined
    to their orders and those orders' items.  Late deliveries count joined
    rows, so a late order with three items counts three times.

    The join is never materialized.  Items are summed per order first (the
    largest input shrinks to one row per order before any join), orders per
    customer id next, and customer rows per group last.  Every customer row
    of a group has the same customer id and therefore the same orders, so
    with k rows in a group each sum over the joined rows is k times the
    per-customer sum, averages are unchanged, and distinct orders are the
    customer's distinct orders."""
    per_order_items = items_enriched.groupBy("order_id").agg(
        F.sum("item_total").alias("_value"),
        F.count("item_total").alias("_valued"),
        F.count(F.lit(1)).alias("_items"),
    )
    orders = orders_enriched.select("order_id", "customer_id", "delivery_status").join(
        per_order_items, "order_id", "left"
    )
    joined_rows = F.greatest(F.coalesce(F.col("_items"), F.lit(0)), F.lit(1))
    per_customer = orders.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("_orders"),
        F.sum("_value").alias("_value"),
        F.sum("_valued").alias("_valued"),
        F.sum(F.when(F.col("delivery_status") == "late", joined_rows)).alias("_late"),
    )
    groups = customers_geo.groupBy("customer_id", "customer_unique_id").agg(
        F.min("customer_city").alias("customer_city"),
        F.min("customer_state").alias("customer_state"),
        F.round(F.avg("lat"), 5).alias("lat"),
        F.round(F.avg("lng"), 5).alias("lng"),
        F.count(F.lit(1)).alias("_k"),
    )
    k = F.col("_k")
    return groups.join(per_customer, "customer_id", "left").select(
        "customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "lat",
        "lng",
        F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        (F.col("_value") * k).cast(SUM_MONEY).alias("lifetime_value"),
        mean_half_up(to_cents(F.col("_value")), F.col("_valued"), 2).cast(SUM_MONEY).alias("avg_order_value"),
        (F.coalesce(F.col("_late"), F.lit(0)) * k).cast("bigint").alias("late_deliveries"),
    )


def mart_delivery_reviews(orders_enriched: DataFrame, payments_reviews: DataFrame) -> DataFrame:
    """Delivery timing against review score and sentiment, per order row."""
    pr = payments_reviews.select("order_id", "avg_review_score", "review_response_days")
    month = _month_cols(F.col("order_purchase_timestamp"))
    return orders_enriched.join(pr, "order_id", "left").select(
        "order_id",
        "customer_id",
        month["order_year"].alias("order_year"),
        month["order_month"].alias("order_month"),
        "delivery_status",
        "actual_delivery_days",
        "early_vs_late_days",
        "avg_review_score",
        "review_response_days",
        review_sentiment(F.col("avg_review_score")).alias("sentiment"),
    )


def mart_payments(payments_reviews: DataFrame, orders_enriched: DataFrame) -> DataFrame:
    """Payment behaviour per order with an installment segment."""
    o = orders_enriched.select("order_id", "order_purchase_timestamp")
    month = _month_cols(F.col("order_purchase_timestamp"))
    return payments_reviews.join(o, "order_id", "left").select(
        "order_id",
        "customer_id",
        "total_paid",
        "max_installments",
        "payment_types_used",
        month["order_year"].alias("order_year"),
        month["order_month"].alias("order_month"),
        payment_segment(F.col("max_installments")).alias("payment_segment"),
    )


def _items_with_month(items_enriched: DataFrame, orders_enriched: DataFrame, extra: list[str]) -> DataFrame:
    o = orders_enriched.select("order_id", "order_purchase_timestamp", *extra)
    return items_enriched.join(o, "order_id", "left").withColumns(_month_cols(F.col("order_purchase_timestamp")))


def product_months(items_enriched: DataFrame, orders_enriched: DataFrame) -> DataFrame:
    """Monthly product sales.  Items without an order fall under a NULL year
    and month."""
    rows = _items_with_month(items_enriched, orders_enriched, [])
    return rows.groupBy("product_id", "product_category_name", "order_year", "order_month").agg(
        F.count_distinct("order_id").cast("bigint").alias("total_orders"),
        F.sum("item_total").cast(SUM_MONEY).alias("total_revenue"),
        mean_half_up(F.sum(to_cents(F.col("price"))), F.count("price"), 2).cast(SUM_MONEY).alias("avg_price"),
    )


def ranked_products(product_months: DataFrame) -> DataFrame:
    """One revenue rank over all product-months."""
    return global_rank(product_months, "total_revenue", "revenue_rank").select(
        "product_id",
        "product_category_name",
        "order_year",
        "order_month",
        "total_orders",
        "total_revenue",
        "avg_price",
        "revenue_rank",
    )


def mart_product(items_enriched: DataFrame, orders_enriched: DataFrame) -> DataFrame:
    return ranked_products(product_months(items_enriched, orders_enriched))


def mart_seller(items_enriched: DataFrame, orders_enriched: DataFrame) -> DataFrame:
    """Monthly seller performance.  Delivery days are averaged and late rows
    counted per item row."""
    rows = _items_with_month(items_enriched, orders_enriched, ["actual_delivery_days", "delivery_status"])
    return rows.groupBy("seller_id", "seller_city", "seller_state", "order_year", "order_month").agg(
        F.count_distinct("order_id").cast("bigint").alias("total_orders"),
        F.sum("item_total").cast(SUM_MONEY).alias("total_gmv"),
        mean_half_up(F.sum(to_cents(F.col("price"))), F.count("price"), 2).cast(SUM_MONEY).alias("avg_item_price"),
        ratio_half_up(F.sum("actual_delivery_days"), F.count("actual_delivery_days"), 1)
        .cast("double")
        .alias("avg_delivery_days"),
        F.count_if(F.col("delivery_status") == "late").cast("bigint").alias("late_orders"),
    )


# Model -> the tables it reads, in the order its function takes them.
MODEL_INPUTS: dict[str, tuple[str, ...]] = {
    "int_customers_geo": ("stg_customers", "stg_geolocation"),
    "int_orders_enriched": ("stg_orders",),
    "int_order_items_enriched": ("stg_order_items", "stg_products", "stg_sellers"),
    "int_payments_reviews": ("stg_orders", "stg_order_payments", "stg_order_reviews"),
    "fact_order_items": ("int_order_items_enriched", "int_orders_enriched", "int_payments_reviews"),
    "mart_orders": ("stg_orders", "stg_order_items"),
    "mart_customer": ("int_customers_geo", "int_orders_enriched", "int_order_items_enriched"),
    "mart_delivery_reviews": ("int_orders_enriched", "int_payments_reviews"),
    "mart_payments": ("int_payments_reviews", "int_orders_enriched"),
    "mart_product": ("int_order_items_enriched", "int_orders_enriched"),
    "mart_seller": ("int_order_items_enriched", "int_orders_enriched"),
}

MODEL_FUNCTIONS = {
    "int_customers_geo": int_customers_geo,
    "int_orders_enriched": int_orders_enriched,
    "int_order_items_enriched": int_order_items_enriched,
    "int_payments_reviews": int_payments_reviews,
    "fact_order_items": fact_order_items,
    "mart_orders": mart_orders,
    "mart_customer": mart_customer,
    "mart_delivery_reviews": mart_delivery_reviews,
    "mart_payments": mart_payments,
    "mart_product": mart_product,
    "mart_seller": mart_seller,
}

# Build order: every model after the tables it reads.
MODEL_ORDER = tuple(MODEL_FUNCTIONS)


def build_model(store: TableStore, df: DataFrame, name: str) -> Built:
    """Write the rows of model or staging table ``name`` in its layout."""
    if key := BUCKETED.get(name):
        df = df.repartition(store.buckets, key)
    return store.build(df, name, MODEL_PARTITIONING.get(name), key)


# Models written in folders by purchase year, so readers of one year skip
# the others.
MODEL_PARTITIONING = {
    "fact_order_items": ["order_year"],
    "mart_delivery_reviews": ["order_year"],
    "mart_payments": ["order_year"],
    "mart_product": ["order_year"],
    "mart_seller": ["order_year"],
}
