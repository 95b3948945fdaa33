"""Packing documents into training sequences, similar ones side by side.

A document's words are hashed and projected to a few dimensions; its position
on a Hilbert curve through that space sorts all documents, so that neighbours
on the curve are alike.  The curve is divided into ranges with equal amounts of
text, and each is then cut into sequences as one stream: documents go on in the
next sequence, and only a range's last sequence has padding.
"""

from __future__ import annotations

import functools
import json
import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.rows import slices
from ordertide.llm.words import ALPHANUMERIC, hash_words

DIMENSIONS, BITS = 4, 8
#: Cells of the curve whose text is added up, as a power of two.
CELLS_POWER = 16
#: Bytes of text in a range, unless that takes more than MOST_RANGES.
RANGE_BYTES, MOST_RANGES = 16 << 20, 20_000
LENGTH = 1024
END_OF_DOCUMENT = 0
#: How the tokenizer's text is divided before its merges apply.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def projected(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each text's place in [0, 2 ** BITS) by dimension: the mean of a random
    sign of each of its words, spread so that texts use the whole range."""
    out = np.empty((len(bounds) - 1, DIMENSIONS), np.int64)
    n = np.maximum(np.diff(bounds), 1)
    for d in range(DIMENSIONS):
        ones = np.concatenate([[0], np.cumsum((hashes >> np.uint64(7 * d)) & np.uint64(1), dtype=np.int64)])
        mean = 2 * (ones[bounds[1:]] - ones[bounds[:-1]]) / n - 1
        out[:, d] = (np.tanh(3 * mean) + 1) / 2 * (2**BITS - 1)
    return out


def hilbert(points: np.ndarray) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``points`` (integers in
    [0, 2 ** BITS)): undo the curve's turns from the coarsest bit on, then
    interleave the bits and take the Gray code back."""
    x = points.T.copy()
    for bit in range(BITS - 1, 0, -1):
        low = (1 << bit) - 1
        for d in range(DIMENSIONS):
            turned = (x[d] >> bit) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[d] ^= swap
    code = np.zeros(x.shape[1], np.int64)
    for bit in range(BITS - 1, -1, -1):
        for d in range(DIMENSIONS):
            code = code << 1 | (x[d] >> bit) & 1
    shift = 1
    while shift < BITS * DIMENSIONS:
        code ^= code >> shift
        shift *= 2
    return code


def _cell(curve: np.ndarray) -> np.ndarray:
    return curve >> (BITS * DIMENSIONS - CELLS_POWER)


def _weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes of text in each cell; every text counts for a few more."""
    total = np.zeros(1 << CELLS_POWER)
    for batch in batches:
        for _, texts in slices(batch):
            cells = _cell(hilbert(projected(*hash_words(texts, ALPHANUMERIC))))
            total += np.bincount(cells, pc.binary_length(texts).to_numpy(zero_copy_only=False) + 16.0, len(total))
    some = np.flatnonzero(total)
    yield pa.record_batch([pa.array(some), pa.array(total[some].astype(np.int64))], ["cell", "bytes"])


def _placed(ends: Broadcast, ranges: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's position and range.  A cell on a border, or larger than a
    range, deals its texts to its ranges by their hash ``tie``."""
    for batch in batches:
        for part, texts in slices(batch):
            curve = hilbert(projected(*hash_words(texts, ALPHANUMERIC)))
            low, high = ends.value[_cell(curve)], ends.value[_cell(curve) + 1]
            share = (part.column("tie").to_numpy().view(np.uint64) >> np.uint64(11)) / 2.0**53
            at = np.minimum((low + share * (high - low)) * ranges, ranges - 1).astype(np.int32)
            yield pa.record_batch([part.column("id"), pa.array(curve), part.column("tie"), pa.array(at), texts], ["id", "curve", "tie", "range", "text"])


class Encoder:
    """Token ids of whole texts as little-endian 32-bit numbers, with the
    vocabulary of a byte-level BPE ``tokenizer.json``.

    A blank after a non-blank always begins a new token, so the parts between
    such blanks are encoded once and remembered.  Where a text names an added
    token, such as the end of a text, it has that token's id.
    """

    REMEMBERED = 400_000

    def __init__(self, vocabulary: str):
        tokens = json.loads(vocabulary)
        self.added = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in tokens["added_tokens"]}
        self.names = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        special = {t["id"] for t in tokens["added_tokens"]}
        # Byte-level vocabularies write printable bytes as they are and the others, in order, from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in set(printable)]
        bytes_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(bytes_of[c] for c in token): i for token, i in tokens["model"]["vocab"].items() if i not in special}
        self.bpe = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.bpe.encode_ordinary(text), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if self.names and any(name in text for name in self.added):
            return b"".join(self.added.get(part) or self._encode(part) for part in self.names.split(text) if part)
        return self._encode(text)

    def _encode(self, text: str) -> bytes:
        if re.search(r"\s ", text):
            first, *parts = re.split(r"(?<=\S) ", text)
        else:
            first, *parts = text.split(" ")
        known = self.known
        if len(known) > self.REMEMBERED:
            known.clear()
        for p in set(parts).difference(known):
            known[p] = self._ids(" " + p)
        return self._ids(first) + b"".join(map(known.__getitem__, parts))


@functools.cache
def _encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


PIECES = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


def _packed(vocabulary, length: int, with_ids: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(vocabulary.value)
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    sequence, offset = TaskContext.get().partitionId() << 33, 0
    for batch in batches:
        for part, texts in slices(batch):
            owner, pieces, ids = [], [], []
            for row, text in enumerate(texts.to_pylist()):
                tokens = encoder.encode(text.decode()) + end
                total = len(tokens) // 4
                start = 0
                while start < total:
                    n = min(length - offset, total - start)
                    piece = tokens[4 * start : 4 * (start + n)]
                    owner.append(row)
                    pieces.append((start, n, zlib.crc32(piece), total, sequence, offset))
                    if with_ids:
                        ids.append(np.frombuffer(piece, "<u4").astype(np.int32))
                    start, offset = start + n, offset + n
                    if offset == length:
                        sequence, offset = sequence + 1, 0
            columns = [part.column("id").take(pa.array(owner, pa.int64())), *(pa.array(c, pa.int64()) for c in np.array(pieces, np.int64).reshape(-1, 6).T)]
            names = ["id", *(c.split()[0] for c in PIECES.split(", "))]
            if with_ids:
                columns, names = [*columns, pa.array(ids, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.record_batch(columns, names)


def pack(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", length: int = LENGTH, with_ids: bool = False) -> DataFrame:
    """The pieces into which ``docs`` (``text``) are cut, each with its place
    in a sequence of ``length`` tokens, and with its token ids if asked for.

    ``tokenizer`` is the path of a byte-level BPE ``tokenizer.json`` that the
    driver can read.  Each document ends with one token 0; null and empty
    texts consist of that alone.  Ties on the curve are ordered by id and text.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())
    source = docs.select(F.col(id_column).alias("id"), F.col("text").cast("binary").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    weights = np.zeros(1 << CELLS_POWER)
    for row in source.select("text").mapInArrow(_weighed, "cell bigint, bytes bigint").groupBy("cell").agg(F.sum("bytes").alias("bytes")).collect():
        weights[row["cell"]] = row["bytes"]
    total = weights.sum()
    ranges = max(min(math.ceil(total / RANGE_BYTES), MOST_RANGES), min(int(total) >> 20, spark.sparkContext.defaultParallelism), 1)
    ends = spark.sparkContext.broadcast(np.concatenate([[0.0], np.cumsum(weights)]) / max(total, 1.0))
    placed = source.withColumn("tie", F.xxhash64("id", "text")).mapInArrow(functools.partial(_placed, ends, ranges), f"id {kind}, curve bigint, tie bigint, range int, text binary")
    sorted_ = placed.repartitionById(ranges, "range").sortWithinPartitions("curve", "id", "tie").select("id", "text")
    out = sorted_.mapInArrow(functools.partial(_packed, vocabulary, length, with_ids), f"id {kind}, {PIECES}" + ", ids array<int>" * with_ids)
    return out.withColumnRenamed("id", id_column)
