"""Load state transitions on small hand-made extracts."""

from __future__ import annotations

import datetime as dt

import pytest

from ordertide.incremental.loads import clean_for_load, load_by_key, load_by_timestamp, load_full
from ordertide.incremental.state import LoadState, read_watermarks
from ordertide.operators.cleaning import POSITION
from ordertide.operators.keys import distinct_new_rows
from ordertide.sources.store import TableStore

JUN1, JUN2, JUN3 = dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 2), dt.datetime(2024, 6, 3)


def keyed(spark, rows):
    data = [(k, v, ("f", i)) for i, (k, v) in enumerate(rows)]
    return spark.createDataFrame(data, f"seller_id string, seller_city string, {POSITION} struct<file:string,row:int>")


@pytest.fixture()
def fresh(spark):
    store = TableStore.fresh(spark, "test-load")
    return store, LoadState(store)


def test_key_loads(spark, fresh):
    store, state = fresh
    r1 = load_by_key(keyed(spark, [("1", "a"), ("1", "b"), ("2", "c")]), "t", ["seller_id"], store, state, JUN1)
    assert (r1.rows, r1.load_type, r1.run_number) == (2, "full", 1)
    assert sorted(tuple(r) for r in store.read("t").collect()) == [("1", "a"), ("2", "c")]
    r2 = load_by_key(keyed(spark, [("2", "changed"), ("3", "d")]), "t", ["seller_id"], store, state, JUN2)
    assert (r2.rows, r2.load_type, r2.run_number) == (1, "incremental", 2)
    r3 = load_by_key(keyed(spark, [("2", "changed"), ("3", "d")]), "t", ["seller_id"], store, state, JUN3)
    assert (r3.rows, r3.load_type, r3.run_number) == (0, "no_change", 3)
    assert store.count("t") == 3


def dated(spark, days):
    rows = [(f"r{i}", d) for i, d in enumerate(days)]
    return spark.createDataFrame(rows, "review_id string, review_creation_date timestamp_ntz")


def test_timestamp_loads(spark, fresh):
    store, state = fresh
    jan5, jan1, feb1 = dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    r1 = load_by_timestamp(dated(spark, [jan5, None]), "t", "review_creation_date", store, state, JUN1)
    assert (r1.rows, r1.load_type, r1.max_event_at) == (2, "full", jan5)
    second = spark.createDataFrame(
        [("r0", jan5), ("r1", None), ("r2", jan1), ("r3", feb1)], "review_id string, review_creation_date timestamp_ntz"
    )
    r2 = load_by_timestamp(second, "t", "review_creation_date", store, state, JUN2)
    assert (r2.rows, r2.load_type, r2.skipped, r2.max_event_at) == (1, "incremental", 1, feb1)
    assert store.count("t") == 3


def test_future_dated_row_is_stored_once(spark, fresh):
    store, state = fresh
    future = dt.datetime(2030, 1, 1)
    r1 = load_by_timestamp(dated(spark, [future]), "t", "review_creation_date", store, state, JUN1)
    assert r1.max_event_at == JUN1
    r2 = load_by_timestamp(dated(spark, [future]), "t", "review_creation_date", store, state, JUN2)
    assert (r2.rows, r2.load_type) == (0, "no_change")
    assert store.count("t") == 1


def test_full_loads_keep_counting_runs(spark, fresh):
    store, state = fresh
    df = spark.createDataFrame([("o1",), ("o1",)], "order_id string")
    assert load_full(df, "t", store, state, JUN1).run_number == 1
    assert load_full(df, "t", store, state, JUN2).run_number == 2
    assert store.count("t") == 2
    marks = {r["table_name"]: r["run_number"] for r in read_watermarks(spark, state.history(), ["t", "u"]).collect()}
    assert marks == {"t": 2, "u": 0}


class Stop(RuntimeError):
    pass


class StopBeforeState(LoadState):
    def record(self, *args, **kwargs):
        raise Stop()


def test_restart_between_data_and_state_appends_nothing_twice(spark, fresh):
    store, state = fresh
    load_by_key(keyed(spark, [("1", "a")]), "k", ["seller_id"], store, state, JUN1)
    load_by_timestamp(dated(spark, [dt.datetime(2024, 1, 5)]), "ts", "review_creation_date", store, state, JUN1)
    stopping = StopBeforeState(store, state.table)
    with pytest.raises(Stop):
        load_by_key(keyed(spark, [("1", "a"), ("2", "b")]), "k", ["seller_id"], store, stopping, JUN2)
    later = dated(spark, [dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 1)])
    with pytest.raises(Stop):
        load_by_timestamp(later, "ts", "review_creation_date", store, stopping, JUN2)
    again_k = load_by_key(keyed(spark, [("1", "a"), ("2", "b")]), "k", ["seller_id"], store, state, JUN3)
    again_t = load_by_timestamp(later, "ts", "review_creation_date", store, state, JUN3)
    assert (again_k.rows, again_k.run_number, again_t.rows, again_t.run_number) == (0, 2, 0, 2)
    assert (store.count("k"), store.count("ts")) == (2, 2)


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_loads_shuffle_rows_once(spark, fresh):
    store, state = fresh
    raw = keyed(spark, [("1", "a"), ("1", "a"), (" 1", "b"), (None, "c"), (None, "d")])
    clean = clean_for_load(raw, "stg_sellers")
    assert shuffles(clean) == 0
    assert load_by_key(clean, "t", ["seller_id"], store, state, JUN1).rows == 2
    assert sorted(r.seller_city for r in store.read("t").collect()) == ["a", "c"]
    schema = "a string, b double"
    new = distinct_new_rows(spark.createDataFrame([("x", 1.0), ("x", 1.0), (None, None), ("y", None), ("y", None)], schema), spark.createDataFrame([(None, None), ("x", 2.0)], schema))
    assert shuffles(new) == 1
    assert sorted(map(tuple, new.collect())) == [("x", 1.0), ("y", None)]
