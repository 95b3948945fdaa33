"""Structured Streaming ingestion of extracts that arrive as files.

Extracts land as Parquet files in a folder, in arrival order (file paths
sort in that order).  Each query checkpoints its progress, so a restart
resumes where it stopped:

* reviews: per-row cleanup, then a stateful ``dropDuplicates`` over all
  columns into a file sink -- exactly once, late and undated rows kept;
* items: per micro-batch, the first row of each key by extract position,
  anti-joined against the target's keys (narrowed to the batch's keys
  first) before it is appended, so a replayed batch appends nothing twice;
* seller-month sales: the cleaned item stream joined to the staged orders'
  purchase months, with running totals rewritten to a table each batch;
* order status counts: ``dropDuplicates`` on (status, order) feeding a
  running count.

Without an event-time watermark the deduplication state holds every
distinct key; on a cluster, use the RocksDB state store provider so it
lives on local disk rather than the executor heap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordertide.functions.business import item_total
from ordertide.operators import cleaning
from ordertide.operators.keys import dedupe_by_key, distinct_new_rows, join_null_safe, new_rows
from ordertide.schemas import STAGING_SCHEMAS
from ordertide.sources.extracts import with_position
from ordertide.sources.store import TableStore


#: Running totals are rewritten for each batch; readers have so many batches' time.
KEPT_TOTALS = 5


def read_landing(
    spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None, position: bool = True
) -> DataFrame:
    """A stream of the Parquet files landing under ``folder`` (nested
    folders included), each row tagged with its position when asked."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.parquet(folder)
    return with_position(df) if position else df


def clean_rows_incremental(df: DataFrame, schema: T.StructType | None, max_len: int = 255) -> DataFrame:
    """The incremental loader's cleanup without its duplicate removal:
    only per-row steps, so it runs unchanged on a stream."""
    return (
        df.transform(cleaning.standardize_columns)
        .transform(cleaning.drop_empty_rows)
        .transform(cleaning.empty_to_null)
        .transform(cleaning.normalize_keys)
        .transform(cleaning.coerce_timestamps)
        .transform(cleaning.coerce_numerics)
        .transform(lambda d: cleaning.trim_truncate_strings(d, max_len))
        .transform(lambda d: cleaning.conform(d, schema))
    )


def clean_rows_staging(df: DataFrame, schema: T.StructType | None) -> DataFrame:
    """The staging cleanup without its duplicate removal (per-row steps)."""
    return (
        df.transform(cleaning.standardize_columns)
        .transform(cleaning.drop_empty_rows)
        .transform(cleaning.normalize_keys)
        .transform(cleaning.empty_to_null)
        .transform(cleaning.coerce_timestamps)
        .transform(cleaning.coerce_numerics)
        .transform(lambda d: cleaning.conform(d, schema))
    )


def start(writer, trigger_once: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if trigger_once else writer).start()


def ingest_reviews(
    stream: DataFrame, store: TableStore, table: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Append each distinct cleaned review row once to ``table``.  The first
    batch after a restart may have been written before, so its rows are
    compared with the stored ones; later batches can't repeat."""
    schema = STAGING_SCHEMAS["stg_order_reviews"]
    rows = clean_rows_incremental(stream.drop(cleaning.POSITION), schema).dropDuplicates()
    started = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if not started and store.exists(table):
            batch = distinct_new_rows(batch, store.read(table))
        store.append(batch, table)
        started.append(batch_id)

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).outputMode("append")
    return start(writer, trigger_once)


def ingest_first_per_key(
    stream: DataFrame,
    store: TableStore,
    table: str,
    keys: Sequence[str],
    checkpoint: str,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Append to ``table`` the first row (in extract position) of every key
    not yet stored.  Cleaning is the incremental loader's."""
    schema = STAGING_SCHEMAS.get(table)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        clean = cleaning.clean_incremental(batch, schema)
        # Read twice: for its keys and for its rows.
        batch_rows = first = dedupe_by_key(clean, keys).drop(cleaning.POSITION).persist()
        if store.exists(table):
            # Only stored keys that occur in this batch can match.  The batch
            # is the small side, so this semi join can be a broadcast and the
            # target's keys are filtered where they are read, not shuffled.
            batch_keys = first.select(*keys).dropDuplicates()
            stored = join_null_safe(store.read(table, list(keys)), batch_keys, keys, "left_semi")
            first = new_rows(first, stored, keys, normalize=False)
        try:
            store.append(first, table)
        finally:
            batch_rows.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return start(writer, trigger_once)


def order_months(orders: DataFrame) -> DataFrame:
    """Month of each order id's earliest non-NULL purchase time."""
    return (
        orders.groupBy("order_id")
        .agg(F.min("order_purchase_timestamp").alias("_first"))
        .filter(F.col("_first").isNotNull())
        .select("order_id", F.date_format("_first", "yyyy-MM").alias("order_month"))
    )


def seller_month_gmv(
    item_stream: DataFrame,
    staged_orders: DataFrame,
    store: TableStore,
    table: str,
    checkpoint: str,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Running item count and sales value per seller and purchase month.
    Exact raw repeats are dropped (stateful), items join the static order
    months (written once beside ``table``, not derived again for each batch),
    and the running totals replace ``table`` after each batch."""
    schema = STAGING_SCHEMAS["stg_order_items"]
    raw = item_stream.drop(cleaning.POSITION).dropDuplicates()
    items = clean_rows_staging(raw, schema)
    store.replace(order_months(staged_orders), f"{table}_order_months")
    totals = (
        items.join(store.read(f"{table}_order_months"), "order_id", "inner")
        .groupBy("seller_id", "order_month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("items"),
            F.sum(item_total(F.col("price"), F.col("freight_value"))).cast("decimal(38,2)").alias("gmv"),
        )
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store.replace(batch, table, keep=KEPT_TOTALS)

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    return start(writer, trigger_once)


def order_status_counts(
    order_stream: DataFrame, store: TableStore, table: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Running count of distinct order ids per status."""
    schema = STAGING_SCHEMAS["stg_orders"]
    orders = clean_rows_staging(order_stream.drop(cleaning.POSITION), schema)
    counts = (
        orders.select("order_status", "order_id")
        .dropDuplicates(["order_status", "order_id"])
        .groupBy("order_status")
        .agg(F.count("order_id").cast("bigint").alias("orders"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store.replace(batch, table, keep=KEPT_TOTALS)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    return start(writer, trigger_once)
