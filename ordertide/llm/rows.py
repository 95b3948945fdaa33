"""Helpers shared by the text operators: row identity and intermediate tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.sources.store import session_work_root

#: Names of the two columns that identify a row; see :func:`keyed`.
KEY = ["__row_a", "__row_b"]

#: Bits of a bitmap of hashes, as a power of two: 2 MB.  Many millions of hashes
#: fill it; more rows then pass it and reach the join behind it, with equal results.
BITMAP_POWER = 24

#: Bytes of text that one step of a vectorized pass works on.
STEP_BYTES = 4 << 20


def importable(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver did, as
    they need to where it isn't installed (one machine, or a shared folder)."""
    environment = spark.sparkContext.environment
    paths = [str(Path(__file__).parents[2]), *environment.get("PYTHONPATH", "").split(os.pathsep)]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    importable(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)


def row_key(id_column: str, text_column: str) -> list[Column]:
    """96 bits of hash over id and text.  Ids may repeat or be null, so the id
    alone does not name a row; rows equal in both get equal results anyway."""
    i, t = F.col(id_column), F.col(text_column)
    return [F.xxhash64(i, t).alias(KEY[0]), F.hash(t, i).alias(KEY[1])]


def keyed(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    return df.select("*", *row_key(id_column, text_column))


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read
    back: computed once, and a lost executor costs no recomputation."""
    spark = df.sparkSession
    path = f"{session_work_root(spark)}/llm-{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, column: str = "text", step: int = STEP_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.BinaryArray]]:
    """Parts of ``batch`` with at most about ``step`` bytes of text each (a
    longer text is a part of its own), and their texts; null counts as empty."""
    texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)), b"")
    ends = pc.cumulative_sum(pc.cast(pc.binary_length(texts), pa.int64())).to_numpy(zero_copy_only=False)
    at = 0
    while at < batch.num_rows:
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(ends.searchsorted(done + step, "right")))
        yield batch.slice(at, to - at), texts.slice(at, to - at)
        at = to


def bitmap(df: DataFrame, bit: str) -> Broadcast:
    """A bitmap of fixed size for all executors, set where column ``bit`` (from
    0 to 2 ** BITMAP_POWER - 1) has a value; see :func:`bits_of`."""
    # One row for each 64 bits, so the driver gets 2 ** (BITMAP_POWER - 6) rows at most.
    parts = df.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(`{bit}` % 64 as int))")).alias("bits"))
    out = np.zeros(1 << (BITMAP_POWER - 6), np.int64)
    for row in parts.collect():
        out[row["at"]] = row["bits"]
    return df.sparkSession.sparkContext.broadcast(out.view(np.uint8))


def bits_of(shared: Broadcast) -> np.ndarray:
    return np.unpackbits(shared.value, bitorder="little").view(bool)
