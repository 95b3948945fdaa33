"""How the prices of products move from sale to sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators.asof import with_previous
from ordertide.plans.insights import first_versions
from ordertide.plans.layers import Layers


def item_price_moves_of(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each item sold with the price at the same product's latest earlier sale:
    the lowest, if that moment saw several.  Items of one order are sold at
    the same time, so none precedes another.  Items without order, product,
    price or time are left out."""
    times = orders.groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("purchased_at")).filter("purchased_at IS NOT NULL")
    sold = items.select("order_id", "order_item_id", "product_id", "price").filter("order_id IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL").join(times, "order_id")
    prices = sold.groupBy("product_id", "purchased_at").agg(F.min("price").alias("_price"))
    moves = with_previous(prices, "product_id", "purchased_at", "_price").drop("_price")
    return sold.join(moves, ["product_id", "purchased_at"]).select(
        "order_id",
        "order_item_id",
        "product_id",
        "purchased_at",
        "price",
        "previous_at",
        F.col("previous_value").alias("previous_price"),
        (F.col("price") - F.col("previous_value")).cast("decimal(19,2)").alias("price_change"),
    )


def item_price_moves(spark: SparkSession, raw_dir: str) -> DataFrame:
    return item_price_moves_of(first_versions(spark, raw_dir, "stg_order_items"), Layers(spark, raw_dir).table("stg_orders"))
