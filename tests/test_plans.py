"""Plan shape: no Python UDFs, no cartesian products, no single-task
window over a whole table, and filters reaching the scan."""

from __future__ import annotations

import pytest

from ordertide.plans.layers import Layers

MODELS = [
    "int_customers_geo",
    "int_orders_enriched",
    "int_order_items_enriched",
    "int_payments_reviews",
    "fact_order_items",
    "mart_orders",
    "mart_customer",
    "mart_delivery_reviews",
    "mart_payments",
    "mart_seller",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MODELS)
def test_model_plans_stay_in_the_jvm(spark, sf001, name):
    text = plan_text(Layers(spark, sf001).table(name))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "SinglePartition" not in text


def test_scans_read_only_needed_columns(spark, sf001):
    from ordertide.plans.models import int_order_items_enriched, int_orders_enriched, mart_seller
    from ordertide.sources.store import TableStore

    layers = Layers(spark, sf001)
    store = TableStore.fresh(spark, "test-pruning")
    for name in ("stg_order_items", "stg_products", "stg_sellers", "stg_orders"):
        store.replace(layers.table(name), name)
    ie = int_order_items_enriched(store.read("stg_order_items"), store.read("stg_products"), store.read("stg_sellers"))
    text = plan_text(mart_seller(ie, int_orders_enriched(store.read("stg_orders"))))
    assert "ReadSchema: struct<product_id:string>" in text
    assert "product_description_length" not in text and "order_approved_at" not in text


def test_first_row_per_key_combines_before_the_shuffle(spark):
    from ordertide.operators.keys import dedupe_by_key

    # Made-up rows: one key holds a third of them.
    rows = [("hot" if i % 3 == 0 else f"k{i}", i, (0, i)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v int, _extract_pos struct<file:int,row:int>")
    out = dedupe_by_key(df, ["k"])
    text = plan_text(out)
    assert "partial_min_by" in text and "Window" not in text
    assert out.filter("k = 'hot'").first()["v"] == 0


def test_hot_keys_finds_a_key_holding_a_third_of_rows(spark):
    from ordertide.plans.approx import hot_keys

    rows = [("hot",) if i % 3 == 0 else (f"k{i % 997}",) for i in range(30000)] + [(None,)] * 600
    got = {r["k"]: r["approx_rows"] for r in hot_keys(spark.createDataFrame(rows, "k string"), "k").collect()}
    assert got == {"hot": 10000, None: 600}
