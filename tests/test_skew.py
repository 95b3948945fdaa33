"""A seller holding a third of all items is split across tasks by the
sort-merge join, instead of landing in one task."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ordertide.plans.models import int_order_items_enriched
from ordertide.schemas import STAGING_SCHEMAS

SMALL_SKEW = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_seller_join_is_split(spark):
    saved = {k: spark.conf.get(k, None) for k in SMALL_SKEW}
    for k, v in SMALL_SKEW.items():
        spark.conf.set(k, v)
    try:
        t = dt.datetime(2023, 1, 1)
        # Made-up items: seller S0 holds a third of them.
        items = spark.createDataFrame(
            [
                (f"O{i}", 1, f"P{i % 50}", "S0" if i % 3 == 0 else f"S{i % 97 + 1}", t, Decimal("1.00"), Decimal("0.50"))
                for i in range(30000)
            ],
            STAGING_SCHEMAS["stg_order_items"],
        ).repartition(8)
        products = spark.createDataFrame(
            [(f"P{i}", "cat", 1, 1, 1, 100, 1, 1, 1) for i in range(50)], STAGING_SCHEMAS["stg_products"]
        )
        sellers = spark.createDataFrame(
            [(f"S{i}", i, "city", "SP") for i in range(98)], STAGING_SCHEMAS["stg_sellers"]
        )
        out = int_order_items_enriched(items, products, sellers)
        rows = out.collect()
        assert len(rows) == 30000
        assert sum(1 for r in rows if r["seller_id"] == "S0" and r["seller_city"] == "city") == 10000
        final = out._jdf.queryExecution().executedPlan().toString()
        assert "isFinalPlan=true" in final
        assert "SortMergeJoin" in final and "skew=true" in final
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
