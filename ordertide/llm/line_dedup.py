"""Removing lines that many documents share.

Line hashes are kept in runs: sorted tables of (line, documents, first
document) on levels.  Each new batch of documents is merge-joined with the
runs, lines already known to be frequent are left out of it, and the rest
becomes a new run.  When a level holds ``fan_out`` runs they are merged into
one of the next level, so a line is rewritten a logarithmic number of times
and a lookup reads few runs.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.rows import KEY, keyed, slices, written


def line_key(line: bytes) -> bytes:
    """What makes lines equal: blanks around them and the case of A-Z don't."""
    return line.strip().lower()


def _hash(line: bytes) -> int:
    return xxhash.xxh3_64_intdigest(line) - 2**63


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's distinct line hashes; blank lines have none."""
    for batch in batches:
        for part, texts in slices(batch):
            lines = [sorted({_hash(k) for x in t.split(b"\n") if (k := line_key(x))}) for t in texts.to_pylist()]
            yield pa.record_batch([*(part.column(c) for c in (*KEY, "id")), pa.array(lines, pa.list_(pa.int64()))], [*KEY, "id", "lines"])


class LineRuns:
    """Counts of documents by line over all batches so far."""

    def __init__(self, spark: SparkSession, limit: int, fan_out: int = 3):
        self.spark, self.limit, self.fan_out = spark, limit, fan_out
        self.levels: dict[int, list[DataFrame]] = defaultdict(list)

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        rows = functools.reduce(DataFrame.union, runs)
        return rows.groupBy("line").agg(F.sum("n").alias("n"), F.min("first").alias("first"))

    def _add_run(self, run: DataFrame, level: int) -> None:
        self.levels[level].append(written(run.sortWithinPartitions("line"), f"lines-{level}"))
        if len(self.levels[level]) >= self.fan_out:
            self._add_run(self._merged(self.levels.pop(level)), level + 1)

    def frequent(self) -> DataFrame:
        """Lines (``line``, ``first``) of at least ``limit`` documents."""
        runs = [r for level in self.levels.values() for r in level]
        if not runs:
            return self.spark.createDataFrame([], "line bigint, first bigint")
        return self._merged(runs).filter(F.col("n") >= self.limit).select("line", "first")

    def add(self, lines: DataFrame) -> None:
        """Add a batch: a row of ``line`` and document ``id`` for each distinct
        line of each document, later than the batches before."""
        batch = lines.groupBy("line").agg(F.count("*").alias("n"), F.min("id").alias("first"))
        if self.levels:
            batch = batch.join(self.frequent().hint("merge"), "line", "left_anti")
        self._add_run(batch, 0)


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their dropped lines; a null or empty text is one line."""
    for batch in batches:
        for part, texts in slices(batch):
            kept, totals, dropped = [], [], []
            for t, drop in zip(texts.to_pylist(), part.column("__drop").to_pylist(), strict=True):
                lines = t.split(b"\n")
                out = set(drop or ())
                rest = [x for x in lines if not (k := line_key(x)) or _hash(k) not in out] if out else lines
                kept.append(b"\n".join(rest))
                totals.append(len(lines))
                dropped.append(len(lines) - len(rest))
            columns = {n: part.column(n) for n in part.schema.names if n not in ("__drop", "text")}
            columns |= {"text": pa.array(kept, pa.binary()), "__n_lines": pa.array(totals, pa.int64()), "__n_dropped": pa.array(dropped, pa.int64())}
            yield pa.record_batch(list(columns.values()), list(columns))


def drop_shared_lines(docs: DataFrame, limit: int = 10, keep_first: bool = False, batches: int = 4, id_column: str = "doc_id") -> DataFrame:
    """``docs`` (with ``text``) without the lines that at least ``limit`` rows
    share, plus ``__n_lines`` and ``__n_dropped``; with ``keep_first`` one row
    with the smallest id keeps them (with a null id if all are null).  Blank
    lines stay.  A text that was null comes back empty.  Repeated rows count as
    separate documents.
    """
    spark = docs.sparkSession
    rows = keyed(docs, id_column)
    if keep_first:
        # Rows equal in id and text have one key, but only one of them may keep a line.
        rows = written(docs.withColumns({KEY[0]: F.monotonically_increasing_id(), KEY[1]: F.lit(0)}), "numbered")
    source = rows.select(*KEY, F.col(id_column).cast("bigint").alias("id"), F.col("text").cast("binary").alias("text"))
    hashed = written(source.mapInArrow(_hashes, f"{KEY[0]} bigint, {KEY[1]} int, id bigint, lines array<bigint>"), "line-hashes")
    row, place = F.col("id"), F.pmod(F.col(KEY[0]), F.lit(batches))
    if keep_first:
        # Batches are ranges of the id, null last, so a line's first row is in its first batch.
        row = F.struct(F.col("id").isNull().alias("no_id"), "id", KEY[0])
        ends = hashed.approxQuantile("id", [b / batches for b in range(1, batches)], 0.01)
        place = F.coalesce(sum(((F.col("id") > end).cast("int") for end in ends), F.lit(0)), F.lit(batches - 1))
    runs = LineRuns(spark, limit)
    for b in range(batches):
        runs.add(hashed.filter(place == b).select(row.alias("id"), F.explode("lines").alias("line")))
    # Written first, so that the join can split a line of very many documents.
    frequent = written(runs.frequent(), "frequent-lines")
    found = hashed.select(*KEY, "id", F.explode("lines").alias("line")).join(frequent, "line")
    if keep_first:
        found = found.filter(F.col(KEY[0]) != F.col("first")[KEY[0]])
    drops = found.groupBy(*KEY).agg(F.collect_set("line").alias("__drop"))
    joined = rows.withColumn("text", F.col("text").cast("binary")).join(drops, KEY, "left").drop(*KEY)
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema if f.name not in ("__drop", "text"))
    out = joined.mapInArrow(_shortened, f"{types}, text binary, __n_lines bigint, __n_dropped bigint")
    return out.withColumn("text", F.col("text").cast("string")).select(*docs.columns, "__n_lines", "__n_dropped")
