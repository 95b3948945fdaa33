"""Finding benchmark passages in training documents by winnowing.

Every window of ten words is known by the smallest of its six five-word
hashes.  Equal windows have equal minima, so looking these up among those of
the benchmark misses no shared span of ten words or more.  The benchmark's
minima travel as a bitmap of fixed size; what it lets through is compared by
the hash of the whole window in a join, and overlapping windows then add up to
the full shared span.  Documents' fingerprints never leave their task unless
the bitmap has them.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.rows import BITMAP_POWER, KEY, bitmap, bits_of, keyed, slices, written
from ordertide.llm.words import ALPHANUMERIC, hash_grams, hash_grams_at, hash_words

SPAN, GRAM = 10, 5


def _minima(hashes: np.ndarray) -> np.ndarray:
    """For each SPAN words the smallest hash of GRAM words in them."""
    out = hash_grams(hashes, GRAM)
    width, wanted = 1, SPAN - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        out = np.minimum(out[:-step], out[step:])
        width += step
    return out


def _bits(fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints >> np.uint64(64 - BITMAP_POWER)).astype(np.int64)


def _windows(hashes: np.ndarray, bounds: np.ndarray, length: int, known: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """(text, start, fingerprint, hash) of the windows of ``length`` words
    inside one text; with ``known``, those whose fingerprint it has."""
    if len(hashes) < length:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    prints = _minima(hashes) if length == SPAN else hash_grams(hashes, length)
    starts = np.arange(len(prints)) if known is None else np.flatnonzero(known[_bits(prints)])
    text = np.searchsorted(bounds, starts, "right") - 1
    inside = starts + length <= bounds[text + 1]
    starts, text = starts[inside], text[inside]
    return text, starts - bounds[text], prints[starts], hash_grams_at(hashes, starts, length)


def _benchmark_windows(least: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All windows of each item; an item shorter than a window is one itself
    if it has at least ``least`` words."""
    for batch in batches:
        for part, texts in slices(batch):
            hashes, bounds = hash_words(texts, ALPHANUMERIC)
            sizes = np.diff(bounds)
            for length in {SPAN, *sizes[(sizes >= least) & (sizes < SPAN)].tolist()}:
                text, _, prints, whole = _windows(hashes, bounds, length)
                own = np.ones(len(text), bool) if length == SPAN else sizes[text] == length
                items = part.column("item").take(pa.array(text[own]))
                yield pa.record_batch([items, pa.array(np.full(own.sum(), length, np.int32)), pa.array(_bits(prints[own])), pa.array(whole[own].view(np.int64))], ["item", "length", "bit", "hash"])


def _candidates(known: Broadcast, lengths: list[int], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's number of words, and its windows that may be the benchmark's."""
    has = bits_of(known)
    for batch in batches:
        for part, texts in slices(batch):
            hashes, bounds = hash_words(texts, ALPHANUMERIC)
            found = [(*_windows(hashes, bounds, n, has), n) for n in lengths]
            text = np.concatenate([f[0] for f in found])
            order = np.argsort(text, kind="stable")
            spans = pa.StructArray.from_arrays(
                [
                    pa.array(np.concatenate([f[1] for f in found])[order].astype(np.int32)),
                    pa.array(np.concatenate([np.full(len(f[0]), f[4], np.int32) for f in found])[order]),
                    pa.array(np.concatenate([f[3] for f in found])[order].view(np.int64)),
                ],
                ["start", "length", "hash"],
            )
            at = np.searchsorted(text[order], np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.record_batch([*(part.column(k) for k in (*KEY, "id")), pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(at), spans)], [*KEY, "id", "n_words", "spans"])


def find_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", item_column: str = "item_id", least: int = 1) -> DataFrame:
    """For each row of ``docs`` (``text``) its id and key columns, ``n_words``,
    ``n_hit`` (words inside a window of a benchmark item) and ``items``, the
    sorted ids of those items as strings.

    Words are runs of letters and digits, A-Z in either case.  Null and empty
    texts have no words, and items without words match nothing.  Items shorter
    than a window match as a whole, if they have ``least`` words or more.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    windows = written(items.mapInArrow(functools.partial(_benchmark_windows, least), "item string, length int, bit bigint, hash bigint"), "benchmark")
    known = bitmap(windows, "bit")
    lengths = [r["length"] for r in windows.select("length").distinct().collect()]
    source = keyed(docs, id_column).select(*KEY, F.col(id_column).alias("id"), F.col("text").cast("binary").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    spans = "array<struct<start:int,length:int,hash:bigint>>"
    found = written(source.mapInArrow(functools.partial(_candidates, known, lengths or [SPAN]), f"{KEY[0]} bigint, {KEY[1]} int, id {kind}, n_words bigint, spans {spans}"), "passages")
    by_window = windows.groupBy("length", "hash").agg(F.collect_set("item").alias("items"))
    hits = found.select(*KEY, F.inline("spans")).join(by_window, ["length", "hash"]).groupBy(*KEY).agg(F.collect_set(F.struct("start", "length")).alias("hits"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    words = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1))))
    hits = hits.select(*KEY, F.size(words).cast("bigint").alias("n_hit"), "items")
    return found.select(*KEY, F.col("id").alias(id_column), "n_words").join(hits, KEY, "left").fillna(0, ["n_hit"]).withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
