"""Keeping every version of a table's rows over full deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.sources.store import TableStore


def load_history(delivery: DataFrame, table: str, key: str, store: TableStore, number: int) -> None:
    """Bring the history in ``table`` up to date with a full ``delivery``, which
    has one row for each non-NULL ``key``.

    A version has ``valid_from`` and ``valid_to``, the numbers of the deliveries
    that brought it and that changed it or no longer held it; the latter is NULL
    while it is current.  NULLs compare as equal.  Loading the same delivery
    again changes nothing.
    """
    columns = delivery.columns
    brought = delivery.withColumns({"valid_from": F.lit(number).cast("bigint"), "valid_to": F.lit(None).cast("bigint")})
    if not store.exists(table):
        store.replace(brought, table)
        return
    history = store.read(table)
    now = delivery.select(F.col(key).alias("_key"), F.struct(*columns).alias("_now"))
    same = F.struct(*columns).eqNullSafe(F.col("_now"))
    current = F.col("valid_to").isNull()
    kept = history.join(now, current & (F.col(key) == F.col("_key")), "left")
    kept = kept.withColumn("valid_to", F.when(current & ~same, F.lit(number)).otherwise(F.col("valid_to")).cast("bigint")).select(*history.columns)
    before = history.filter(current).select(F.col(key).alias("_key"), F.struct(*columns).alias("_now"))
    added = brought.join(before, (F.col(key) == F.col("_key")) & same, "left_anti")
    store.replace(kept.unionByName(added), table)
