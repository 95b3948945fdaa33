"""Ranks over a whole table without moving it into one task.

``rank() OVER (ORDER BY v DESC)`` with no partition sends every row to a
single task.  Here the rank of a value is 1 + the number of rows with a
strictly larger value, computed in four distributed steps:

0. write the rows to the checkpoint folder, since they are read twice;
1. count rows per distinct value (map-side partial aggregation, so a value
   held by a third of all rows is one row after the first stage);
2. range-partition the distinct values and write them to the checkpoint
   folder, so the ranges stay fixed while they are used twice;
3. collect one total per range (as many rows as partitions) and turn them
   into offsets;
4. rank inside each range with a running sum, add the range's offset, and
   join the ranks back onto the rows by value.

NULL values rank last, all sharing 1 + the number of non-NULL rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_rank(
    df: DataFrame,
    value: str,
    name: str,
    descending: bool = True,
    partitions: int | None = None,
    materialized: bool = False,
) -> DataFrame:
    """``df`` with a BIGINT column ``name``: 1 + the number of rows whose
    ``value`` is strictly larger (smaller when ``descending`` is False).
    Pass ``materialized=True`` when ``df`` is already a checkpoint or a
    stored table, so it is not written again."""
    spark = df.sparkSession
    order = F.col(value).desc() if descending else F.col(value).asc()
    # The rows are read twice (to count values and to take their ranks), so
    # they are written once to the checkpoint folder instead of being
    # recomputed from their sources.
    if not materialized:
        df = df.checkpoint(eager=True)
    counts = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    # Without an explicit count, adaptive execution may merge adjacent
    # ranges; merged ranges stay in order, so the offsets below still hold.
    by_range = counts.repartitionByRange(partitions, order) if partitions else counts.repartitionByRange(order)
    ranged = (
        by_range
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = {r["_range"]: int(r["_t"]) for r in ranged.groupBy("_range").agg(F.sum("_rows").alias("_t")).collect()}
    offsets, running = [], 0
    for part in sorted(totals):
        offsets.append((part, running))
        running += totals[part]
    non_null = running
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_range int, _offset bigint")
    within = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        ranged.join(F.broadcast(offset_df), "_range")
        .withColumn(
            name,
            (F.lit(1) + F.col("_offset") + F.coalesce(F.sum("_rows").over(within), F.lit(0))).cast("bigint"),
        )
        .select(value, name)
    )
    return df.join(ranks, on=value, how="left").withColumn(
        name,
        F.when(F.col(value).isNull(), F.lit(non_null + 1).cast("bigint")).otherwise(F.col(name)),
    )


def rank_within(df: DataFrame, keys: list[str], value: str, name: str, descending: bool = True) -> DataFrame:
    """1 + the number of rows of the same ``keys`` with a strictly larger
    ``value``.  Meant for pre-aggregated rows whose groups are bounded
    (such as the categories of one month)."""
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    return df.withColumn(name, F.rank().over(Window.partitionBy(*keys).orderBy(order)).cast("bigint"))


def median_within(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``key`` and the exact median of its non-NULL, non-NaN ``value``s (the
    mean of the two middle ones for an even number).  Rows are ranked by key
    and value over the whole table, so no key has to fit into one task."""
    pairs = df.filter(F.col(value).isNotNull() & ~F.isnan(value)).select(F.struct(F.col(key).alias("k"), F.col(value).cast("double").alias("v")).alias("_at"))
    ranked = global_rank(pairs, "_at", "_rank", descending=False).groupBy("_at", "_rank").agg(F.count("*").alias("_n")).checkpoint(eager=True)
    ranked = ranked.select(F.col("_at.k").alias(key), F.col("_at.v").alias("_v"), "_rank", "_n")
    spans = ranked.groupBy(key).agg(F.min("_rank").alias("_first"), F.sum("_n").alias("_rows"))
    upto = lambda rank: F.max(F.when(F.col("_rank") <= rank, F.col("_v")))
    low, high = (F.col("_first") + F.floor((F.col("_rows") - odd) / 2) for odd in (1, 0))
    return ranked.join(spans, key).groupBy(key).agg(((upto(low) + upto(high)) / 2).alias(name))
