"""The row before each row in time, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.sources.store import session_work_root


def with_previous(df: DataFrame, group: str, at: str, value: str) -> DataFrame:
    """``df`` plus ``previous_at`` and ``previous_value``: the latest earlier
    ``at`` in the same ``group`` and the ``value`` there, NULL for the first.

    ``df`` has one row per ``group`` and ``at``.  Rows are sorted into ranges,
    each range looks back within itself, and its first row of a group takes the
    last of that group from the ranges before.  So a group that holds a third
    of all rows is spread over many tasks.
    """
    session_work_root(df.sparkSession)
    ranged = df.repartitionByRange(group, at).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    row = F.struct(at, value)
    within = Window.partitionBy("_range", group).orderBy(at)
    # One row for each range and group: as many per group as it has ranges.
    last = ranged.groupBy("_range", group).agg(F.max(row).alias("_last"))
    carried = last.withColumn("_carried", F.lag("_last").over(Window.partitionBy(group).orderBy("_range"))).drop("_last")
    looked = ranged.withColumn("_before", F.lag(row).over(within)).join(
        carried.withColumnsRenamed({group: "_group", "_range": "_in"}), (F.col("_range") == F.col("_in")) & F.col(group).eqNullSafe(F.col("_group")), "left"
    )
    before = F.coalesce("_before", "_carried")
    return looked.select(*df.columns, before[at].alias("previous_at"), before[value].alias("previous_value"))
