"""Recommended session settings for running the pipeline on a cluster.

The library never changes a running session's settings; these are the
ones its plans are designed around, for callers building a session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    # Re-plan at stage boundaries: coalesce small shuffle partitions, turn
    # sort-merge joins into broadcasts when a side turns out small, and
    # split skewed join partitions (one seller holds a tenth of all items).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Aim shuffle partitions and file splits at a size that fits an
    # executor's share of memory without spilling; adaptive execution merges
    # partitions below the advisory size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    # Timestamps are stored without a zone; keep rendering stable anyway.
    "spark.sql.session.timeZone": "UTC",
    # Streaming deduplication state can hold every distinct key; keep it on
    # local disk rather than in executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(shuffle_bytes: int, cores: int, target: int = TARGET_PARTITION_BYTES) -> int:
    """Initial shuffle partitions for the largest shuffle of a run: enough
    for ``target``-sized partitions, at least two waves of ``cores`` tasks.
    Adaptive execution merges the ones that turn out small."""
    return max(2 * cores, -(-shuffle_bytes // target))


def builder(
    app_name: str = "ordertide",
    checkpoint_dir: str | None = None,
    shuffle_partitions: int | None = None,
) -> SparkSession.Builder:
    """A session builder with the recommended settings.  ``checkpoint_dir``
    must be a folder every executor can reach (HDFS, object storage);
    ``shuffle_partitions`` can come from :func:`shuffle_partitions_for`."""
    b = SparkSession.builder.appName(app_name)
    for k, v in RECOMMENDED.items():
        b = b.config(k, v)
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b
