"""Jobs that build one staging or model table from a folder of raw
extracts, write it to a fresh store under the session's work folder, and
return it read back."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordertide.plans.layers import build_and_write


def _job(table: str) -> Callable[[SparkSession, str], DataFrame]:
    def build(spark: SparkSession, raw_dir: str) -> DataFrame:
        return build_and_write(spark, raw_dir, table)

    build.__name__ = table
    return build


stg_orders = _job("stg_orders")
stg_order_items = _job("stg_order_items")
stg_order_payments = _job("stg_order_payments")
stg_order_reviews = _job("stg_order_reviews")
stg_customers = _job("stg_customers")
stg_products = _job("stg_products")
stg_sellers = _job("stg_sellers")
stg_geolocation = _job("stg_geolocation")
int_customers_geo = _job("int_customers_geo")
int_orders_enriched = _job("int_orders_enriched")
int_order_items_enriched = _job("int_order_items_enriched")
int_payments_reviews = _job("int_payments_reviews")
fact_order_items = _job("fact_order_items")
mart_orders = _job("mart_orders")
mart_customer = _job("mart_customer")
mart_delivery_reviews = _job("mart_delivery_reviews")
mart_payments = _job("mart_payments")
mart_product = _job("mart_product")
mart_seller = _job("mart_seller")
