"""Failure paths of the staging load and the model refresh."""

from __future__ import annotations

import os
from ordertide.plans.staging import load_staging
from ordertide.sources.store import TableStore


def test_corrupt_and_missing_extracts_do_not_stop_the_rest(spark, sf001, tmp_path):
    raw = tmp_path / "raw"
    raw.mkdir()
    for name in ("raw_orders", "raw_sellers"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), raw / f"{name}.parquet")
    # A made-up corrupt extract: not Parquet at all.
    (raw / "raw_products.parquet").write_bytes(b"not parquet")
    manifest = {"stg_orders": "raw_orders", "stg_sellers": "raw_sellers", "stg_products": "raw_products",
                "stg_customers": "raw_customers"}
    store = TableStore.fresh(spark, "test-staging-failures")
    status = {r["table_name"]: r for r in load_staging(spark, str(raw), store, manifest).collect()}
    assert status["stg_orders"]["status"] == "loaded" and status["stg_sellers"]["status"] == "loaded"
    assert status["stg_products"]["status"] == "failed" and status["stg_products"]["clean_rows"] is None
    assert status["stg_customers"]["status"] == "missing" and status["stg_customers"]["raw_rows"] is None


def test_raw_counts_survive_a_failed_cleanup(spark, tmp_path, monkeypatch):
    from ordertide.plans import staging

    spark.range(3).write.parquet(f"{tmp_path}/raw_orders.parquet")
    monkeypatch.setattr(staging, "stage", lambda raw, name: raw.select("no_such_column"))
    row = load_staging(spark, str(tmp_path), TableStore.fresh(spark, "test-bad-cleanup"), {"stg_orders": "raw_orders"}).first()
    assert (row["status"], row["raw_rows"], row["raw_columns"], row["clean_rows"]) == ("failed", 3, 1, None)
    assert "no_such_column" in row["error"]
