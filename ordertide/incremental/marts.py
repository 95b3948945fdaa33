"""Models kept up to date without a full rebuild.

A delivery touches some orders, products, sellers and customers.  Only their
rows are computed again, from the rows that belong to them, and take the place
of the stored ones: first in the models made from staged tables, then in those
made from these.  What a change touches follows the joins: a
payment touches its order, and with it the order's customer and the products
and sellers of its items.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.plans.concurrency import run_all
from ordertide.plans.models import MODEL_FUNCTIONS, MODEL_INPUTS, MODEL_PARTITIONING, build_model, product_months, ranked_products
from ordertide.schemas import BUCKETED, STAGING_TABLES
from ordertide.sources.store import Built, TableStore

#: Each model and the key of the rows that are redone together.
MODELS = {
    "int_customers_geo": "customer_id",
    "int_orders_enriched": "order_id",
    "int_order_items_enriched": "order_id",
    "int_payments_reviews": "order_id",
    "fact_order_items": "order_id",
    "mart_orders": "order_id",
    "mart_customer": "customer_id",
    "mart_delivery_reviews": "order_id",
    "mart_payments": "order_id",
    "mart_product": "product_id",
    "mart_seller": "seller_id",
}

#: Doubles are means, which may differ a little with the order of their sum.
TOLERANCE = 0.00002

CHANGES = "table_name string, rows_before bigint, rows_removed bigint, rows_added bigint, rows_after bigint"


def touched(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Distinct values of ``key`` whose rows differ, or occur another number of
    times.  Each side is summed up per key first, so tables in buckets by
    ``key`` are not shuffled."""
    row = F.xxhash64(*before.columns)
    halves = F.struct(F.sum(F.shiftright(row, 32)), F.sum(row.bitwiseAND(F.lit(0xFFFFFFFF))))
    old, new = (df.groupBy(key).agg(halves.alias(side)) for df, side in ((before, "_old"), (after, "_new")))
    differs = ~F.col("_old").eqNullSafe(F.col("_new"))
    # Rows without a key don't meet in the join, but do so in the second grouping.
    return old.join(new, key, "full").filter(differs).groupBy(key).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new")).filter(differs).select(key)


def row_changes(before: DataFrame, after: DataFrame) -> tuple[int, int]:
    """How many rows of ``before`` have no equal in ``after``, and the reverse;
    each row pairs once, and doubles may differ by TOLERANCE."""
    doubles = [c for c, t in before.dtypes if t == "double"]
    others = [c for c in before.columns if c not in doubles]
    identity = [F.xxhash64(*others).alias("_a"), F.hash(*reversed(others)).alias("_b")]
    number = F.row_number().over(Window.partitionBy("_a", "_b").orderBy(*doubles or ["_a"])).alias("_i")
    rows = lambda df, side: df.select(*identity, *doubles).select("_a", "_b", number, F.struct(F.lit(True), *doubles).alias(side))
    pairs = rows(before, "_old").join(rows(after, "_new"), ["_a", "_b", "_i"], "full")
    near = lambda c: F.col("_old")[c].eqNullSafe(F.col("_new")[c]) | F.coalesce(F.abs(F.col("_old")[c] - F.col("_new")[c]) <= TOLERANCE, F.lit(False))
    same = reduce(lambda a, b: a & b, map(near, doubles), F.col("_old").isNotNull() & F.col("_new").isNotNull())
    gone, new = pairs.filter(~same).agg(F.count("_old"), F.count("_new")).first()
    return gone, new


class Touched(NamedTuple):
    """Distinct values of one key, stored in buckets, so that tables in buckets
    by it are split without a shuffle.  Null is a value like any other."""

    values: DataFrame
    count: int
    null: bool

    def rows(self, df: DataFrame) -> DataFrame:
        """The rows of ``df`` with one of the values."""
        (key,) = self.values.columns
        if not self.null:
            return df.join(self.values, key, "left_semi").select(*df.columns)
        marked = df.join(self.values.withColumn("_touched", F.lit(True)), key, "left")
        return marked.filter(F.col("_touched") | F.col(key).isNull()).select(*df.columns)

    def others(self, df: DataFrame) -> DataFrame:
        """The rows of ``df`` with none of the values."""
        (key,) = self.values.columns
        rest = df.join(self.values, key, "left_anti").select(*df.columns)
        return rest.filter(F.col(key).isNotNull()) if self.null else rest


def _touched_keys(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame], kept: Callable[..., Built], store: TableStore) -> dict[str, Touched]:
    """For each key of MODELS the values to redo; ``kept`` writes a table."""

    def keys(*parts: DataFrame) -> Touched:
        (key,) = parts[0].columns
        built = kept(reduce(DataFrame.union, parts).distinct(), "touched", key)
        values = store.read_built(built)
        return Touched(values, built.count, not values.filter(F.col(key).isNull()).isEmpty())

    def of(table: str, by: Touched, column: str) -> list[DataFrame]:
        return [by.rows(side[table]).select(column) for side in (old, new)] if by.count else []

    products, sellers, people = (
        keys(touched(old[t], new[t], k)) for t, k in (("stg_products", "product_id"), ("stg_sellers", "seller_id"), ("stg_customers", "customer_id"))
    )
    places = keys(touched(old["stg_geolocation"], new["stg_geolocation"], "geolocation_zip_code_prefix").toDF("customer_zip_code_prefix"))
    orders = keys(
        *(touched(old[t], new[t], "order_id") for t in ("stg_orders", "stg_order_items", "stg_order_payments", "stg_order_reviews")),
        *of("stg_order_items", products, "order_id"),
        *of("stg_order_items", sellers, "order_id"),
    )
    return {
        "order_id": orders,
        "product_id": keys(products.values, *of("stg_order_items", orders, "product_id")),
        "seller_id": keys(sellers.values, *of("stg_order_items", orders, "seller_id")),
        "customer_id": keys(people.values, *of("stg_orders", orders, "customer_id"), *of("stg_customers", places, "customer_id")),
    }


def update_models(store: TableStore, delivery: Mapping[str, DataFrame | Built]) -> DataFrame:
    """Bring the models in ``store`` from its staged tables to those in
    ``delivery`` (by name; tables not in it are unchanged), which then take
    their place.  Rows that were built in ``store`` already are not written
    again.  One row per model on the rows that went and came.

    A model without changes is not written.  The staged tables are replaced
    last, so an update that was interrupted can be run again, and one that was
    not finds nothing to do.
    """
    old = {t: store.read(t) for t in STAGING_TABLES}
    new = old | {t: store.read_built(rows) if isinstance(rows, Built) else rows for t, rows in delivery.items()}
    unshown: list[Built] = []

    def kept(df: DataFrame, name: str, key: str | None) -> Built:
        unshown.append(built := store.build(df.repartition(store.buckets, key) if key else df, name, bucket_by=key))
        return built

    keys = _touched_keys(old, new, kept, store)

    def inputs(name: str) -> list[DataFrame]:
        """What model ``name`` reads, without rows of other keys."""
        key = MODELS[name]
        tables = {t: new[t] if t in new else store.read(t) for t in MODEL_INPUTS[name]}
        tables = {t: keys[key].rows(df) if key in df.columns else df for t, df in tables.items()}
        if name == "mart_customer":
            theirs = tables["int_orders_enriched"].select("order_id")
            tables["int_order_items_enriched"] = tables["int_order_items_enriched"].join(theirs, "order_id", "left_semi")
        return list(tables.values())

    def update(name: str) -> tuple:
        stored, by = store.read(name), keys[MODELS[name]]
        before = stored.count()
        if not by.count:
            return name, before, 0, 0, before
        partitioning, bucket = MODEL_PARTITIONING.get(name), BUCKETED.get(name)
        if name == "mart_product":
            months = product_months(*inputs(name))
            # A rank depends on all rows, so all are ranked again, and compared.
            built = store.build(ranked_products(by.others(stored.select(*months.columns)).unionByName(months)), name, partitioning)
            gone, came = row_changes(stored, store.read_built(built))
        else:
            fresh = store.read_built(kept(MODEL_FUNCTIONS[name](*inputs(name)), "redone", bucket))
            gone, came = row_changes(by.rows(stored), fresh)
            built = store.build(by.others(stored).unionByName(fresh), name, partitioning, bucket) if gone or came else None
        if gone or came:
            store.publish(built, name)
        elif built:
            unshown.append(built)
        return name, before, gone, came, before - gone + came

    report: dict[str, tuple] = {}
    from_staged = [m for m in MODELS if set(MODEL_INPUTS[m]) <= set(STAGING_TABLES)]
    for level in (from_staged, [m for m in MODELS if m not in from_staged]):
        for name, outcome in run_all({name: (lambda name=name: update(name)) for name in level}).items():
            if isinstance(outcome, BaseException):
                raise outcome
            report[name] = outcome
    for table, rows in delivery.items():
        store.publish(rows if isinstance(rows, Built) else build_model(store, rows, table), table)
    store.discard(*unshown)
    return store.spark.createDataFrame([report[name] for name in MODELS], CHANGES)
