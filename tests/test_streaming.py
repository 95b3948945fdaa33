"""A stream restarted from its checkpoint gives each row once."""

from __future__ import annotations

import datetime as dt

from ordertide.schemas import RAW_SCHEMAS
from ordertide.sources.store import TableStore
from ordertide.streaming import ingest


def reviews(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["raw_order_reviews"])


def test_review_stream_restarts_without_repeats(spark):
    store = TableStore.fresh(spark, "test-stream")
    landing, ckpt = f"{store.root}/landing", f"{store.root}/ckpt"
    # Made-up reviews: a repeat inside the first file, one across files, a
    # late undated row, and a key that differs only in padding.
    first = [
        ("r1", "o1", 5, None, "ok", "2023-01-01 00:00:00", "2023-01-02 00:00:00"),
        ("r1", "o1", 5, None, "ok", "2023-01-01 00:00:00", "2023-01-02 00:00:00"),
        ("r2", " o2", 4, None, None, "2023-01-03", None),
    ]
    second = [
        ("r1", "o1", 5, None, "ok", "2023-01-01 00:00:00", "2023-01-02 00:00:00"),
        ("r3", "o3", 1, "  ", None, None, "2023-01-05 00:00:00"),
        ("r2", "O2", 4, None, None, "2023-01-03", None),
    ]
    for i, rows in enumerate([first, second]):
        reviews(spark, rows).coalesce(1).write.parquet(f"{landing}/chunk-{i:05d}")
        stream = ingest.read_landing(spark, landing, RAW_SCHEMAS["raw_order_reviews"], files_per_batch=1)
        q = ingest.ingest_reviews(stream, store, "reviews", ckpt)
        q.awaitTermination()
    got = sorted((r["review_id"], r["order_id"], r["review_comment_title"]) for r in store.read("reviews").collect())
    assert got == [("r1", "O1", None), ("r2", "O2", None), ("r3", "O3", "")]
