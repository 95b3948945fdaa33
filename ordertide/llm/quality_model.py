"""A classifier of document quality, learned from labelled documents.

Random indexing gives words their vectors: each word has a fixed random vector
of signs, and what it means is the sum of those of its neighbours, over all
places in the corpus.  A document's features are the mean vector of its words
and the mean product of the vectors of neighbours, which shows repetition.  A
small network with one hidden layer judges them, and a temperature fitted to
labels that it did not see turns its output into probabilities.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.rows import slices
from ordertide.llm.words import WORDS_AND_MARKS, hash_words

#: Length of word vectors.
DIMENSIONS = 32
#: Words share this many vectors by their hash, as a power of two; common words rule theirs.
VECTORS_POWER = 14
#: Neighbours on either side of a word.
REACH = 2
#: Labelled documents that the network is fitted to, at most; see :func:`train`.
TRAINING_ROWS = 20_000
HIDDEN = 24


def _vector_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - VECTORS_POWER)).astype(np.int64)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each dimension the sums over this partition's words."""
    sums = np.zeros((DIMENSIONS, 1 << VECTORS_POWER), np.int64)
    for batch in batches:
        for _, texts in slices(batch):
            hashes, bounds = hash_words(texts, WORDS_AND_MARKS)
            owner = _vector_of(hashes)
            # Gaps keep the words of different texts from being neighbours.
            place = REACH * (1 + np.repeat(np.arange(len(texts)), np.diff(bounds))) + np.arange(len(hashes))
            signs = np.zeros(len(hashes) + REACH * (len(texts) + 2), np.int8)
            for d in range(DIMENSIONS):
                signs[place] = ((hashes >> np.uint64(d)) & np.uint64(1)).astype(np.int8) * 2 - 1
                near = sum(signs[place + step] for step in range(-REACH, REACH + 1) if step)
                sums[d] += np.bincount(owner, near, 1 << VECTORS_POWER).astype(np.int64)
    yield pa.record_batch([pa.array(range(DIMENSIONS)), pa.array([row.tobytes() for row in sums], pa.binary())], ["dimension", "sums"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for d, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
            total[d] = total.get(d, 0) + np.frombuffer(sums.as_buffer(), np.int64)
    yield pa.record_batch([pa.array(list(total), pa.int64()), pa.array([v.tobytes() for v in total.values()], pa.binary())], ["dimension", "sums"])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A column of length 1 for each of the shared vectors, from all of ``docs``
    (``text``).  The driver gets one row for each dimension."""
    schema = "dimension bigint, sums binary"
    parts = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(_neighbours, schema)
    vectors = np.zeros((DIMENSIONS, 1 << VECTORS_POWER), np.float32)
    for row in parts.repartition("dimension").mapInArrow(_added, schema).collect():
        vectors[row["dimension"]] = np.frombuffer(row["sums"], np.int64)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=0), 1e-9)


def pooled(texts: pa.BinaryArray, vectors: np.ndarray) -> np.ndarray:
    """Features of each text; all zero for one without words."""
    hashes, bounds = hash_words(texts, WORDS_AND_MARKS)
    out = np.zeros((len(texts), 2 * DIMENSIONS), np.float32)
    lengths = np.diff(bounds)
    some = np.flatnonzero(lengths)
    if len(some):
        starts, owner = bounds[some], _vector_of(hashes)
        for d in range(DIMENSIONS):
            values = vectors[d][owner].astype(np.float64)
            out[some, d] = np.add.reduceat(values, starts) / lengths[some]
            values[:-1] *= values[1:]
            values[bounds[some + 1] - 1] = 0
            out[some, DIMENSIONS + d] = np.add.reduceat(values, starts) / lengths[some]
    return out


class Network(NamedTuple):
    """Two layers on features that are first brought to one scale."""

    mean: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        hidden = np.tanh((x - self.mean) / self.scale @ self.inner + self.inner_bias)
        return hidden @ self.outer + self.outer_bias[0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def _fitted(x: np.ndarray, y: np.ndarray, passes: int = 40, batch: int = 128, rate: float = 3e-3, decay: float = 1e-4) -> Network:
    """Gradient descent with moments (Adam) on the log loss."""
    random = np.random.default_rng(1)
    net = Network(x.mean(0), x.std(0) + 1e-3, random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array([np.log((y.sum() + 1) / (len(y) - y.sum() + 1))]))
    weights = list(net[2:6])
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    z = (x - net.mean) / net.scale
    step = 0
    for _ in range(passes):
        order = random.permutation(len(y))
        for at in range(0, len(y), batch):
            rows, step = order[at : at + batch], step + 1
            hidden = np.tanh(z[rows] @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3][0], -30, 30))) - y[rows]) / len(rows)
            back = error[:, None] * weights[2] * (1 - hidden**2)
            slopes = [z[rows].T @ back + decay * weights[0], back.sum(0), hidden.T @ error + decay * weights[2], error.sum(keepdims=True)]
            for w, m, v, g in zip(weights, first, second, slopes):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Network(net.mean, net.scale, *weights)


def fit(x: np.ndarray, y: np.ndarray) -> Network:
    """A network for labels ``y`` (0 or 1); every fifth row only sets the
    temperature, the one with the least log loss on them."""
    aside = np.arange(len(y)) % 5 == 4
    if not len(y):
        x, y, aside = np.zeros((2, x.shape[1])), np.array([0, 1]), np.zeros(2, bool)
    net = _fitted(x[~aside], y[~aside])
    if not aside.any():
        return net
    tried = [net._replace(temperature=t) for t in 2.0 ** np.arange(-2, 4.1, 0.25)]
    loss = lambda n: -np.log(np.where(y[aside] == 1, n.probability(x[aside]), 1 - n.probability(x[aside])) + 1e-9).mean()
    return min(tried, key=loss)


def _features(vectors: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in slices(batch):
            yield pa.record_batch([part.column("label"), pa.array([row.tobytes() for row in pooled(texts, vectors.value)], pa.binary())], ["label", "features"])


def _scores(vectors: Broadcast, network: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in slices(batch):
            yield pa.record_batch([part.column("id"), pa.array(network.value.probability(pooled(texts, vectors.value)))], ["id", "score"])


class QualityModel(NamedTuple):
    vectors: Broadcast
    network: Broadcast

    def score(self, docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
        """Each row's id and ``score``, the probability of label 1."""
        rows = docs.select(F.col(id_column).alias("id"), F.col("text").cast("binary").alias("text"))
        kind = rows.schema["id"].dataType.simpleString()
        return rows.mapInArrow(functools.partial(_scores, self.vectors, self.network), f"id {kind}, score double").withColumnRenamed("id", id_column)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", id_column: str = "doc_id", rows: int = TRAINING_ROWS) -> QualityModel:
    """A model of ``label`` (0 or 1) in ``labels``, for documents like ``docs``.

    Word vectors come from all documents.  The network learns from at most
    ``rows`` labelled ones, picked by a hash of their id, whose features (256
    bytes each) go to the driver.  Null labels and ids are ignored, null texts
    are empty, and repeated rows count each time.  Without labels every score is
    near one half, and with one kind of label near that label.
    """
    spark = docs.sparkSession
    vectors = spark.sparkContext.broadcast(word_vectors(docs))
    known = labels.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label")).na.drop()
    known = known.orderBy(F.xxhash64("id"), "id", "label").limit(rows)
    marked = docs.select(F.col(id_column).alias("id"), F.col("text").cast("binary").alias("text")).join(F.broadcast(known), "id")
    found = marked.select("label", "text").mapInArrow(functools.partial(_features, vectors), "label int, features binary").collect()
    # In an order of their own, so that the result does not depend on the partitions.
    found = sorted((r["features"], r["label"]) for r in found)
    found = [found[i] for i in np.random.default_rng(0).permutation(len(found))]
    x = np.frombuffer(b"".join(bytes(f) for f, _ in found), np.float32).reshape(-1, 2 * DIMENSIONS)
    return QualityModel(vectors, spark.sparkContext.broadcast(fit(x.astype(np.float64), np.array([y for _, y in found], np.int64))))
