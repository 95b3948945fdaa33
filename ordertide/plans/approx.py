"""Approximate aggregates with stated error bounds.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-
Khanna summaries; both are merged across tasks, so memory per group is
bounded whatever the group's size.  Hot keys come from one exact count by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.plans.analytics import delivery_values
from ordertide.plans.layers import Layers
from ordertide.sources.store import session_work_root

# Accuracy of the distinct-count sketches: 2 ** 13 buckets (a relative
# standard deviation of 1.2%), or the deviation itself.  Three of them stay
# inside the 5% (customers) and 2% (persons) bounds the reports promise.
CUSTOMER_LG_K = 13
PERSON_RSD = 0.005

# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_seller_month_customers_of(fact: DataFrame, lg_k: int = CUSTOMER_LG_K) -> DataFrame:
    """Items (exact) and approximate distinct customers per seller and
    month.  Most groups are tiny, so their sketches must start small."""
    return fact.groupBy("seller_id", "order_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("items"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)), F.lit(0)).cast("double").alias("approx_customers"),
    )


def approx_seller_month_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx_seller_month_customers_of(Layers(spark, raw_dir).table("fact_order_items"))


def approx_persons_by_state_of(customers: DataFrame, rsd: float = PERSON_RSD) -> DataFrame:
    """Rows (exact) and approximate distinct persons per customer state."""
    return customers.groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("approx_persons"),
    )


def approx_persons_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx_persons_by_state_of(Layers(spark, raw_dir).table("stg_customers"))


def approx_delivery_days_quantiles_of(
    orders_enriched: DataFrame, customers: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Exact count and approximate median and 90th percentile of delivery
    days per customer state."""
    v = delivery_values(orders_enriched, customers)
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return (
        v.groupBy("customer_state")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
        .select(
            "customer_state",
            "n",
            F.col("_q")[0].cast("bigint").alias("approx_p50"),
            F.col("_q")[1].cast("bigint").alias("approx_p90"),
        )
    )


def approx_delivery_days_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    layers = Layers(spark, raw_dir)
    return approx_delivery_days_quantiles_of(layers.table("int_orders_enriched"), layers.table("stg_customers"))


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows (NULL is a key), with
    their row counts and shares.  The rows are counted by key once; the total
    and the shares both come from that small, checkpointed result."""
    session_work_root(df.sparkSession)
    counts = df.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("approx_rows")).checkpoint(eager=True)
    total = F.lit(counts.agg(F.sum("approx_rows")).first()[0] or 0).cast("bigint")
    return counts.filter(F.col("approx_rows") >= F.lit(min_share) * total).withColumn(
        "share", (F.col("approx_rows") / total).cast("double")
    )


def approx_hot_sellers_of(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``min_share`` of all item rows."""
    return hot_keys(items, "seller_id", min_share)


def approx_hot_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx_hot_sellers_of(Layers(spark, raw_dir).table("stg_order_items"))
