"""Relational database tables through Spark's JDBC source and sink.

Writes go in batches (5,000 rows per round trip by default) from every
task in parallel; reads can be split on a numeric column so that several
tasks read ranges of the table at once.  The driver class must be on the
cluster's classpath.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

DEFAULT_BATCH_SIZE = 5_000


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "overwrite",
    batch_size: int = DEFAULT_BATCH_SIZE,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Write ``df`` to ``table``.  ``overwrite`` drops and recreates the
    table with ``df``'s schema; ``append`` inserts into it."""
    writer = (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", int(batch_size))
        .mode(mode)
    )
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read ``table``; with a partition column and bounds, in
    ``num_partitions`` parallel range reads."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 1)
        )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
