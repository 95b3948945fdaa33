"""CSV extracts: quoted fields, missing-value tokens, declared types, and
staging from CSV giving the same tables as staging from Parquet."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from compare import rows_of
from ordertide.plans.staging import staged_from_raw
from ordertide.sources.extracts import count_malformed, read_csv_extract, read_extract, write_csv_extract
from ordertide.sources.store import TableStore


def test_malformed_rows_are_counted(spark):
    store = TableStore.fresh(spark, "test-csv")
    path = f"{store.root}/x.csv"
    os.makedirs(store.root.replace("file:", ""), exist_ok=True)
    # Made-up extract: a good row, a surplus field, a short row, a quoted
    # line break with a doubled quote, and a missing-value token.
    with open(path.replace("file:", ""), "w") as f:
        f.write('a,b,n\n"x","y",1\n"x","y",2,extra\n"x","y"\n"multi\nline","q""uote",3\nNA,"",4\n')
    schema = T.StructType([T.StructField(c, t) for c, t in (("a", T.StringType()), ("b", T.StringType()), ("n", T.LongType()))])
    rows = read_csv_extract(spark, path, schema)
    got = sorted((tuple(r) for r in rows.collect() if r["n"] in (1, 3, 4)), key=lambda r: r[2])
    assert got == [("x", "y", 1), ("multi\nline", 'q"uote', 3), (None, None, 4)]
    assert count_malformed(spark, path, schema) == 2


def test_types_come_from_the_declared_schema(spark, tmp_path):
    """Digits only must not turn keys into numbers, nor change how money is read."""
    # Made-up extracts: every value is numeric, then one price is not.
    head = "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value,Note\n"
    staged = []
    for n, other in enumerate(("2.50", "2;50")):
        folder = tmp_path / str(n)
        folder.mkdir()
        (folder / "raw_order_items.csv").write_text(f"{head}0001,1,00123,00456,2022-01-01 00:00:00,1e2,{other},007\n0002,1,00124,00456,2022-01-01 00:00:00,{other},1,008\n")
        raw = read_extract(spark, str(folder), "raw_order_items")
        assert raw.schema["seller_id"].dataType == T.StringType() and {r.Note for r in raw.collect()} == {"007", "008"}
        staged.append({r.order_id: r for r in staged_from_raw(spark, str(folder), "stg_order_items").collect()})
    assert staged[0]["0001"].seller_id == "00456" and staged[0]["0001"].product_id == "00123"
    assert staged[0]["0001"].price == staged[1]["0001"].price


def test_staging_from_csv_equals_staging_from_parquet(spark, sf001):
    store = TableStore.fresh(spark, "test-csv-staging")
    for raw in ("raw_order_items", "raw_products"):
        write_csv_extract(read_extract(spark, sf001, raw), f"{store.root}/{raw}.csv")
    for name in ("stg_order_items", "stg_products"):
        assert rows_of(staged_from_raw(spark, store.root, name)) == rows_of(staged_from_raw(spark, sf001, name))
