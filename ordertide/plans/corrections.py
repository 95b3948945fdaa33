"""What cleaning rejected, and which reported totals changed, so that sources
and readers of reports can be told."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.functions.parse import parse_decimal, parse_timestamp
from ordertide.plans.analytics import SUM_MONEY
from ordertide.plans.layers import Layers
from ordertide.plans.models import int_payments_reviews
from ordertide.schemas import DEFAULT_MANIFEST, STAGING_SCHEMAS
from ordertide.sources.extracts import read_extract
from ordertide.sources.store import TableStore

TABLES = ("stg_orders", "stg_order_items", "stg_order_payments", "stg_order_reviews")


def rejected_of(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """The rows of ``raw`` with a date or an amount that cleaning turns into
    NULL, and ``_rejected``: the columns and values concerned."""
    parsers = {T.TimestampNTZType: parse_timestamp, T.DecimalType: parse_decimal}
    found = []
    for f in schema.fields:
        if parse := parsers.get(type(f.dataType)):
            value = F.col(f.name).cast("string")
            found.append(F.when(value.isNotNull() & parse(F.col(f.name)).isNull(), F.struct(F.lit(f.name).alias("column_name"), value.alias("value"))))
    return raw.withColumn("_rejected", F.array_compact(F.array(*found))).filter(F.size("_rejected") > 0)


def keep_rejected(raw: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Keep the rows with rejected values, as they came, in a table
    ``rejected_<raw table>`` of ``store``; return how often each value occurs."""
    counts = []
    for table, rows in raw.items():
        source = DEFAULT_MANIFEST[table]
        store.replace(rejected_of(rows, STAGING_SCHEMAS[table]), f"rejected_{source}")
        values = store.read(f"rejected_{source}", ["_rejected"]).select(F.lit(source).alias("table_name"), F.explode("_rejected").alias("_v"))
        counts.append(values.groupBy("table_name", "_v.column_name", "_v.value").agg(F.count("*").alias("row_count")))
    return reduce(DataFrame.unionByName, counts)


def rejected_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    return keep_rejected({t: read_extract(spark, raw_dir, DEFAULT_MANIFEST[t]) for t in TABLES}, TableStore.fresh(spark, "rejected"))


def changed_payment_totals_of(orders: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Orders whose paid total was once reported otherwise: payments used to be
    joined to the order's rows and reviews before they were added up, and so
    counted once for each combination."""
    today = int_payments_reviews(orders, payments, reviews).select("order_id", "customer_id", "total_paid")
    listed = orders.groupBy("order_id", "customer_id").agg(F.count("*").alias("order_rows"))
    reviewed = reviews.groupBy("order_id").agg(F.count("*").alias("review_rows"))
    rows = today.join(listed, ["order_id", "customer_id"]).join(reviewed, "order_id", "left").na.fill(0, ["review_rows"])
    times = F.col("order_rows") * F.greatest("review_rows", F.lit(1))
    old = (F.col("total_paid").cast("decimal(20,2)") * times.cast("decimal(18,0)")).cast(SUM_MONEY)
    return rows.withColumn("old_total_paid", old).filter("total_paid <> old_total_paid").select("order_id", "customer_id", "total_paid", "old_total_paid", "order_rows", "review_rows")


def changed_payment_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = Layers(spark, raw_dir).table
    return changed_payment_totals_of(t("stg_orders"), t("stg_order_payments"), t("stg_order_reviews"))
