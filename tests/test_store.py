"""Replace and append on the table store."""

from __future__ import annotations

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from ordertide.plans.staging import store_staged
from ordertide.sources.store import MissingTable, TableStore


def test_replace_from_itself_and_append_by_name(spark):
    store = TableStore.fresh(spark, "test-store")
    assert store.replace(spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "n int, s string"), "t") == 3
    assert store.replace(store.read("t").distinct(), "t") == 2
    assert store.append(spark.createDataFrame([("c", 3)], "s string, n int"), "t") == 1
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(1, "a"), (2, "b"), (3, "c")]


def test_replace_changes_schema_and_keeps_history_readable(spark):
    store = TableStore.fresh(spark, "test-schema")
    store.replace(spark.createDataFrame([(1,)], "n int"), "t")
    store.replace(spark.createDataFrame([("x", 2.5)], "s string, d double"), "t")
    assert store.read("t").columns == ["s", "d"]


def test_failed_write_leaves_previous_content(spark):
    store = TableStore.fresh(spark, "test-fail")
    store.replace(spark.createDataFrame([(1,)], "n int"), "t")
    bad = spark.createDataFrame([("x",)], "s string").selectExpr("assert_true(s = 'y') AS s")
    try:
        store.replace(bad, "t")
    except Exception:
        pass
    assert [r["n"] for r in store.read("t").collect()] == [1]


def test_partitioned_tables_keep_columns_and_types(spark):
    store = TableStore.fresh(spark, "test-partitioned")
    df = spark.createDataFrame([("a", 2023, 1.5), ("b", None, 2.5), ("c", 2024, 3.5)], "s string, y bigint, v double")
    assert store.replace(df, "t", partition_by=["y"]) == 3
    assert store.append(spark.createDataFrame([(4.5, "d", 2023)], "v double, s string, y bigint"), "t") == 1
    got = store.read("t")
    assert got.dtypes == [("s", "string"), ("y", "bigint"), ("v", "double")]
    assert sorted(tuple(r) for r in got.collect()) == [("a", 2023, 1.5), ("b", None, 2.5), ("c", 2024, 3.5), ("d", 2023, 4.5)]
    plan = got.filter("y = 2024")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*y#", plan)


def test_appends_from_another_session_are_seen(spark):
    store = TableStore.fresh(spark, "test-sessions")
    store.replace(spark.createDataFrame([(1,)], "n int"), "t")
    assert store.read("t").count() == 1
    other = TableStore(spark.newSession(), store.database)
    for n in (2, 3):
        other.append(other.spark.createDataFrame([(n,)], "n int"), "t")
        assert store.count("t") == n


def test_only_own_versions_expire(spark):
    first = TableStore.fresh(spark, "test-expire")
    rows = lambda n: spark.createDataFrame([(n,)], "n int")
    first.replace(rows(0), "t")
    earlier = first.read("t")
    second = TableStore(spark, first.database)
    for n in range(1, 5):
        second.replace(rows(n), "t", keep=2)
    assert earlier.first().n == 0 and second.read("t").first().n == 4
    tables = [t.name for t in spark.catalog.listTables(first.database) if t.tableType == "MANAGED"]
    assert len(tables) == 3


def test_odd_column_names_and_missing_tables(spark):
    store = TableStore.fresh(spark, "test-names")
    store.replace(spark.createDataFrame([(1, "é")], "`a b` int, `c.d` string"), "t")
    assert [tuple(r) for r in store.read("t").collect()] == [(1, "é")]
    with pytest.raises(MissingTable):
        store.read("nothing")


def test_a_version_that_was_never_shown_expires_before_the_shown_one(spark):
    store = TableStore.fresh(spark, "test-unpublished")
    store.replace(spark.createDataFrame([(1,)], "n int"), "t")
    store.build(spark.createDataFrame([(2,)], "n int"), "t")
    assert len(store.earlier("t")) == 1
    store.forget_earlier("t")
    assert store.read("t").first().n == 1 and store.earlier("t") == []


def test_rows_of_one_order_meet_without_a_shuffle(spark):
    store = TableStore.fresh(spark, "buckets")
    keys = [" a1 ", " a1 ", "A1", None, None, "", "b2", "c3"]
    for name, column in (("stg_orders", "order_status"), ("stg_order_items", "product_id")):
        raw = spark.createDataFrame([(k, "X") for k in keys], f"order_id string, {column} string")
        assert store_staged(store, raw, name) == 6
        assert sorted(r.order_id or "" for r in store.read(name).collect()) == ["", "", "A1", "A1", "B2", "C3"]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = store.read("stg_orders").join(store.read("stg_order_items"), "order_id").groupBy("order_id").count()
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        assert {r.order_id: r["count"] for r in joined.collect()} == {"A1": 4, "B2": 1, "C3": 1}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    files = store.read("stg_orders").inputFiles()
    assert len(files) == len({f.rsplit("_", 1)[1] for f in files})  # one for each bucket


def test_tables_with_random_keys_are_stored_compactly(spark):
    store = TableStore.fresh(spark, "compact")
    store.replace(spark.range(20_000).select(F.md5(F.col("id").cast("string").cast("binary")).alias("key")).coalesce(1), "keys")
    (file,) = store.read("keys").inputFiles()
    assert Path(urlparse(file).path).stat().st_size < 20_000 * 24  # of 32 characters each
