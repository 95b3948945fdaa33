"""Declared schemas of the marketplace entities.

Raw extracts arrive as text for dates and money, exactly as a CSV export
delivers them; the staging layer holds the same columns with their
declared types.  Declared types always win over the column-name rules in
:mod:`ordertide.operators.cleaning`, and columns that are not declared
pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Entity name -> staging table name -> raw extract name.
ENTITIES = (
    "orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "customers",
    "products",
    "sellers",
    "geolocation",
)


def staging_name(entity: str) -> str:
    return f"stg_{entity}"


def raw_name(entity: str) -> str:
    return f"raw_{entity}"


STAGING_TABLES = tuple(staging_name(e) for e in ENTITIES)
RAW_TABLES = tuple(raw_name(e) for e in ENTITIES)

# Staging table -> raw extract it is cleaned from.
DEFAULT_MANIFEST = {staging_name(e): raw_name(e) for e in ENTITIES}

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()
STR = T.StringType()
LONG = T.LongType()
DOUBLE = T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STAGING_SCHEMAS: dict[str, T.StructType] = {
    "stg_orders": _struct(
        ("order_id", STR),
        ("customer_id", STR),
        ("order_status", STR),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "stg_order_items": _struct(
        ("order_id", STR),
        ("order_item_id", LONG),
        ("product_id", STR),
        ("seller_id", STR),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "stg_order_payments": _struct(
        ("order_id", STR),
        ("payment_sequential", LONG),
        ("payment_type", STR),
        ("payment_installments", LONG),
        ("payment_value", MONEY),
    ),
    "stg_order_reviews": _struct(
        ("review_id", STR),
        ("order_id", STR),
        ("review_score", LONG),
        ("review_comment_title", STR),
        ("review_comment_message", STR),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ),
    "stg_customers": _struct(
        ("customer_id", STR),
        ("customer_unique_id", STR),
        ("customer_zip_code_prefix", LONG),
        ("customer_city", STR),
        ("customer_state", STR),
    ),
    "stg_products": _struct(
        ("product_id", STR),
        ("product_category_name", STR),
        ("product_name_length", LONG),
        ("product_description_length", LONG),
        ("product_photos_qty", LONG),
        ("product_weight_g", LONG),
        ("product_length_cm", LONG),
        ("product_height_cm", LONG),
        ("product_width_cm", LONG),
    ),
    "stg_sellers": _struct(
        ("seller_id", STR),
        ("seller_zip_code_prefix", LONG),
        ("seller_city", STR),
        ("seller_state", STR),
    ),
    "stg_geolocation": _struct(
        ("geolocation_zip_code_prefix", LONG),
        ("geolocation_lat", DOUBLE),
        ("geolocation_lng", DOUBLE),
        ("geolocation_city", STR),
        ("geolocation_state", STR),
    ),
}


def raw_schema(staging: str) -> T.StructType:
    """The schema of a raw extract: timestamps and money are text."""
    fields = []
    for f in STAGING_SCHEMAS[staging].fields:
        t = STR if isinstance(f.dataType, (T.TimestampNTZType, T.DecimalType)) else f.dataType
        fields.append(T.StructField(f.name, t, True))
    return T.StructType(fields)


RAW_SCHEMAS = {raw_name(e): raw_schema(staging_name(e)) for e in ENTITIES}

# Keys that cleaning trims and upper-cases wherever they occur.
DEFAULT_KEYS = ("customer_id", "order_id", "product_id", "seller_id")

# Tables stored in buckets by the column that most joins over them use.
BUCKETED = {
    "stg_customers": "customer_id",
    "stg_orders": "order_id",
    "stg_order_items": "order_id",
    "stg_order_payments": "order_id",
    "stg_order_reviews": "order_id",
    "int_orders_enriched": "order_id",
    "int_order_items_enriched": "order_id",
    "int_payments_reviews": "order_id",
    "int_customers_geo": "customer_id",
    "fact_order_items": "order_id",
    "mart_orders": "order_id",
    "mart_customer": "customer_id",
    "mart_delivery_reviews": "order_id",
    "mart_payments": "order_id",
}

# Column each raw extract is quality-checked on.
QUALITY_KEYS = {
    "raw_orders": ("order_id",),
    "raw_order_items": ("order_id",),
    "raw_order_payments": ("order_id",),
    "raw_order_reviews": ("review_id",),
    "raw_customers": ("customer_id",),
    "raw_products": ("product_id",),
    "raw_sellers": ("seller_id",),
    "raw_geolocation": ("geolocation_zip_code_prefix",),
}


def declared_types() -> dict[str, T.DataType]:
    """Column name -> declared type, over every staging schema."""
    out: dict[str, T.DataType] = {}
    for schema in STAGING_SCHEMAS.values():
        for f in schema.fields:
            out.setdefault(f.name, f.dataType)
    return out
