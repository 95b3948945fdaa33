"""Jobs over the raw extracts: profiling, quality checks, and the single
cleaning steps applied to the extract each one is meant for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators import cleaning
from ordertide.operators.keys import dedupe_by_key
from ordertide.operators.quality import (
    duplicate_rows,
    duplicate_summary,
    inventory,
    key_check,
    null_profile,
    table_profile,
)
from ordertide.schemas import RAW_TABLES, STAGING_SCHEMAS
from ordertide.sources.extracts import list_extracts, read_extract


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def dataset_inventory(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows, columns and column names of every raw extract in the folder."""
    return inventory(spark, {t: read_extract(spark, raw_dir, t) for t in list_extracts(spark, raw_dir)})


def order_items_key_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Null and duplicate (order id, item number) keys of the raw items."""
    return key_check(read_extract(spark, raw_dir, "raw_order_items"), ["order_id", "order_item_id"], "raw_order_items")


def table_null_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows, columns and NULL cells of each raw extract."""
    return _union([table_profile(read_extract(spark, raw_dir, t), t) for t in RAW_TABLES])


def column_null_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """NULL count and share of every raw column that has NULLs."""
    return _union([null_profile(read_extract(spark, raw_dir, t), t) for t in RAW_TABLES])


def duplicate_review_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw review rows whose review id is shared by another row."""
    return duplicate_rows(read_extract(spark, raw_dir, "raw_order_reviews"), ["review_id"])


def customer_duplicate_probe(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw customer rows, distinct ids, and rows with a repeated id."""
    return duplicate_summary(read_extract(spark, raw_dir, "raw_customers"), "customer_id")


def drop_empty_item_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cleaning.drop_empty_rows(read_extract(spark, raw_dir, "raw_order_items"))


def drop_duplicate_geolocation_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cleaning.drop_duplicate_rows(read_extract(spark, raw_dir, "raw_geolocation"))


def normalize_item_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cleaning.normalize_keys(read_extract(spark, raw_dir, "raw_order_items"))


def empty_to_null_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cleaning.empty_to_null(read_extract(spark, raw_dir, "raw_orders"))


def coerce_order_timestamps(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cleaning.coerce_timestamps(read_extract(spark, raw_dir, "raw_orders"))


def coerce_payment_numerics(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cleaning.coerce_numerics(read_extract(spark, raw_dir, "raw_order_payments"))


def trim_truncate_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cleaning.trim_truncate_strings(read_extract(spark, raw_dir, "raw_order_reviews"))


def first_item_per_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The first raw item row (in extract order) of each (normalized order
    id, item number) key, values as stored."""
    raw = read_extract(spark, raw_dir, "raw_order_items", position=True)
    return dedupe_by_key(raw, ["order_id", "order_item_id"], normalize=True).drop(cleaning.POSITION)


def clean_incremental_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The incremental loader's cleanup of the raw reviews."""
    return cleaning.clean_incremental(read_extract(spark, raw_dir, "raw_order_reviews"), STAGING_SCHEMAS["stg_order_reviews"])

