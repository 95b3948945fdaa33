"""Erasing persons from the staged tables and everything made from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.text import normalize_key
from ordertide.incremental.marts import MODELS, update_models
from ordertide.plans.models import build_model
from ordertide.sources.store import TableStore

#: Staged tables with rows of persons, and the column that ties a row to them.
PERSONAL = {
    "stg_customers": "customer_id",
    "stg_orders": "order_id",
    "stg_order_items": "order_id",
    "stg_order_payments": "order_id",
    "stg_order_reviews": "order_id",
}


def erase_persons(store: TableStore, persons: DataFrame) -> DataFrame:
    """Erase ``persons`` (one column of person ids, compared trimmed and
    upper-cased) from ``store``: their customer rows, every row with one of
    their customer ids or orders, and what the models made of these.  One row
    per table with its rows before and after.

    Erasing the same persons again changes nothing.  Versions of the tables that
    ``store`` wrote itself go at once; for older ones see :meth:`TableStore.earlier`.
    """
    names = [*PERSONAL, *MODELS]
    before = {n: store.count(n) for n in names}
    person = normalize_key(F.col("customer_unique_id"))
    wanted = persons.select(normalize_key(F.col(persons.columns[0])).alias("_person")).dropna().distinct()
    customers, orders = store.read("stg_customers"), store.read("stg_orders")
    theirs = customers.join(wanted, person == F.col("_person"), "left_semi").select("customer_id").dropna().distinct()
    ids = {"customer_id": store.build(theirs, "erased")}
    gone = store.read_built(ids["customer_id"])
    ids["order_id"] = store.build(orders.join(gone, "customer_id", "left_semi").select("order_id").dropna().distinct(), "erased")
    left = {}
    for table, key in PERSONAL.items():
        rows = store.read(table)
        left[table] = rows.join(store.read_built(ids[key]), key, "left_anti").select(*rows.columns)
    # Rows without the id that ties them to a person may still name them.
    for table, key, named in (
        ("stg_customers", "customer_id", lambda rows: rows.join(wanted, person == F.col("_person"), "left_anti")),
        ("stg_orders", "order_id", lambda rows: rows.join(gone, "customer_id", "left_anti")),
    ):
        rows, without = left[table], F.col(key).isNull()
        left[table] = rows.filter(~without).unionByName(named(rows.filter(without)).repartition(store.buckets, key))
    update_models(store, {table: build_model(store, rows, table) for table, rows in left.items()})
    store.discard(*ids.values())
    for table in names:
        store.forget_earlier(table)
    return store.spark.createDataFrame([(n, before[n], store.count(n)) for n in names], "table_name string, rows_before bigint, rows_after bigint")
