"""What an update of stored tables touches, and what it moves to find out."""

from __future__ import annotations

from ordertide.incremental import erasure
from ordertide.incremental.marts import MODELS, Touched, touched
from ordertide.schemas import BUCKETED
from ordertide.sources.store import TableStore


def in_buckets(store: TableStore, rows: list[tuple], name: str):
    df = store.spark.createDataFrame(rows, "k string, v int").repartition(store.buckets, "k")
    return store.read_built(store.build(df, name, bucket_by="k"))


def test_changed_keys_are_found_without_moving_the_tables(spark):
    store = TableStore.fresh(spark, "touched")
    before = in_buckets(store, [("same", 1), ("twice", 1), ("gone", 1), ("other", 1), (None, 1), (None, 2)], "before")
    same_null = in_buckets(store, [("same", 1), ("twice", 1), ("twice", 1), ("new", 1), ("other", 2), (None, 2), (None, 1)], "same_null")
    other_null = in_buckets(store, [("same", 1), ("twice", 1), ("gone", 1), ("other", 1), (None, 1)], "other_null")
    found = touched(before, same_null, "k")
    # Only the keys that differ are grouped again.
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(r.k for r in found.collect()) == ["gone", "new", "other", "twice"]
    assert [r.k for r in touched(before, other_null, "k").collect()] == [None]


def test_rows_are_split_by_touched_keys_and_null(spark):
    store = TableStore.fresh(spark, "split")
    rows = in_buckets(store, [("a", 1), ("a", 2), ("b", 3), (None, 4)], "rows")
    for keys, expected in ((["a"], [1, 2]), (["a", None], [1, 2, 4]), ([None], [4]), ([], [])):
        by = Touched(spark.createDataFrame([(k,) for k in keys], "k string"), len(keys), None in keys)
        assert sorted(r.v for r in by.rows(rows).collect()) == expected
        assert sorted(r.v for r in by.others(rows).collect()) == [v for v in (1, 2, 3, 4) if v not in expected]


def test_erasure_writes_what_is_left_once_and_as_it_was(spark, monkeypatch):
    store, written = TableStore.fresh(spark, "left"), {}
    staged = {
        "stg_customers": ("customer_unique_id string, customer_id string", [("p1 ", "c1"), ("P1", None), ("p2", "c2")]),
        "stg_orders": ("customer_id string, order_id string", [("c1", "o1"), ("c1", None), ("c2", None), ("c2", "o2")]),
        **{t: ("v int, order_id string", [(1, "o1"), (2, "o2"), (2, "o2"), (3, None)]) for t in ("stg_order_items", "stg_order_payments", "stg_order_reviews")},
    }
    for table, (schema, rows) in staged.items():
        store.replace(spark.createDataFrame(rows, schema), table, bucket_by=BUCKETED[table])
    for model in MODELS:
        store.replace(spark.range(1), model)
    monkeypatch.setattr(erasure, "update_models", lambda _, left: written.update({t: store.publish(rows, t) for t, rows in left.items()}))
    erasure.erase_persons(store, spark.createDataFrame([("p1",)], "p string"))
    left = {t: sorted(map(tuple, store.read(t).collect()), key=str) for t in written}
    assert left["stg_customers"] == [("p2", "c2")]
    assert left["stg_orders"] == [("c2", "o2"), ("c2", None)]
    assert all(left[t] == [(2, "o2"), (2, "o2"), (3, None)] for t in staged if t not in ("stg_customers", "stg_orders"))
