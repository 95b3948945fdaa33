"""Scoring texts by masked pseudo-likelihood.

A small network predicts each word from the two words on either side of it;
the logarithms of these probabilities, added up, score a text.  The network
tells the frequent words apart, thousands in a large corpus, and has shared
classes for the others; a word's share of its class comes from counts of all
words of the corpus, so every word has a probability of its own.  Each task trains the network on
every word of its part of the corpus, masked in its turn, all from the same start,
and Spark averages the results.

Tasks have the counts of common words at hand.  Rarer ones, which are most of
a large corpus's vocabulary but few of its words, are joined.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.rows import KEY, keyed, slices, written
from ordertide.llm.words import ALPHANUMERIC, hash_words

#: The least number of words with a class of their own, and of classes that the others share.
FREQUENT, SHARED = 96, 32
#: Places of the words that a word is predicted from, relative to it.
CONTEXT = (-2, -1, 1, 2)
HIDDEN = 16
STEP = 8192
#: Keeps steps finite where there was no gradient yet.
DAMPING = 1e-6
#: Weights that are averaged as one row.
PART = 256
#: A word is common if one in so many is it, so there are no more than this.
COMMON = 1 << 16


class Network(NamedTuple):
    """Classes are predicted in two steps, first a group of consecutive classes
    and then one of the group, so a word costs about the root of their number."""

    inputs: np.ndarray
    bias: np.ndarray
    groups: np.ndarray
    group_prior: np.ndarray
    outputs: np.ndarray
    prior: np.ndarray

    @classmethod
    def initial(cls, counts: np.ndarray) -> Network:
        """Predicts each class by its count in the corpus, whatever the context."""
        rng = np.random.default_rng(11)
        seen = np.maximum(counts, 0.5)
        in_group = np.add.reduceat(seen, np.arange(0, len(seen), _width(len(seen))))
        # The last input class is the border of a text.
        inputs = rng.normal(0, 0.3, (len(CONTEXT), len(seen) + 1, HIDDEN))
        parts = (inputs, np.zeros(HIDDEN), np.zeros((len(in_group), HIDDEN)), np.log(in_group / seen.sum()), np.zeros((len(seen), HIDDEN)), np.log(seen / seen.sum()))
        return cls(*(x.astype(np.float32) for x in parts))

    def like(self, flat: np.ndarray) -> Network:
        ends = np.cumsum([x.size for x in self])
        return Network(*(x.astype(np.float32).reshape(y.shape) for x, y in zip(np.split(flat, ends[:-1]), self, strict=True)))

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in self])

    def hidden(self, context: np.ndarray) -> np.ndarray:
        return np.tanh(sum(self.inputs[p, context[:, p]] for p in range(len(CONTEXT))) + self.bias)

    def by_group(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[slice, slice]]]:
        """An order of ``classes`` by group, the groups in that order, and for
        each group its places there and its classes."""
        width = _width(len(self.prior))
        groups = (classes // width).astype(np.int16 if len(self.group_prior) < 1 << 15 else np.int64)
        order = np.argsort(groups, kind="stable")
        groups = groups[order]
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]
        return order, groups, [(slice(a, b), slice(g * width, (g + 1) * width)) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b > a for g in [int(groups[a])]]

    def logs(self, line: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log-probabilities of the classes at places ``at`` of ``line``."""
        order, groups, spans = self.by_group(line[at])
        at = at[order]
        hidden, classes = self.hidden(line[at[:, None] + np.array(CONTEXT)]), line[at]
        found = _chosen(self.groups @ hidden.T + self.group_prior[:, None], groups)
        for rows, own in spans:
            found[rows] += _chosen(self.outputs[own] @ hidden[rows].T + self.prior[own, None], classes[rows] - own.start)
        out = np.empty_like(found)
        out[order] = found
        return out


def _width(classes: int) -> int:
    """Classes in a group."""
    return 2 * math.isqrt(classes) + 1


def _chosen(scores: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Log-probability of row ``at`` in each column."""
    scores -= scores.max(axis=0)
    own = scores[at, np.arange(len(at))]
    return own - np.log(np.exp(scores, out=scores).sum(axis=0))


def _errors(scores: np.ndarray, at: np.ndarray, total: int) -> np.ndarray:
    """Gradient by ``scores`` of the mean loss over ``total`` columns."""
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0) * np.float32(total)
    scores[at, np.arange(len(at))] -= np.float32(1 / total)
    return scores


def _tokens(texts: pa.BinaryArray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes of all words with two borders around each text, the places of
    the words among them, and where each text's words begin."""
    return _placed(*hash_words(texts, ALPHANUMERIC), frequent)


def _placed(hashes: np.ndarray, bounds: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    at = np.searchsorted(frequent, hashes)
    known = frequent[np.minimum(at, len(frequent) - 1)] == hashes if len(frequent) else np.zeros(len(hashes), bool)
    classes = np.where(known, at, len(frequent) + (hashes >> np.uint64(59)).astype(np.int64) % SHARED)
    places = np.arange(len(hashes)) + 2 * np.repeat(np.arange(1, len(bounds)), np.diff(bounds))
    line = np.full(len(hashes) + 2 * len(bounds), len(frequent) + SHARED, np.int32)
    line[places] = classes
    return line, places, bounds


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in slices(batch):
            words, counts = np.unique(hash_words(texts, ALPHANUMERIC).hashes.view(np.int64), return_counts=True)
            yield pa.record_batch([pa.array(words), pa.array(counts)], ["word", "n"])


class Vocabulary(NamedTuple):
    #: Sorted hashes of the words with a class of their own.
    frequent: np.ndarray
    #: Sorted hashes of the common words, and the logarithm of each one's share of its class.
    common: np.ndarray
    shares: np.ndarray
    #: Words of the corpus in each class.
    counts: np.ndarray


def vocabulary_size(words: int) -> int:
    """Words with a class of their own in a corpus of so many: 4,600 of 100
    million, 10,000 of a billion."""
    return max(FREQUENT, round(10 * words ** (1 / 3)))


def count_words(texts: DataFrame, common: int = COMMON) -> tuple[Vocabulary, DataFrame]:
    """The vocabulary of ``texts``, and ``word`` and ``share`` (as above) of
    all words that are in no class of their own."""
    counts = written(texts.mapInArrow(_counted, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "words")
    n_words = counts.agg(F.sum("n")).first()[0] or 0
    top = counts.orderBy(F.desc("n"), "word").limit(vocabulary_size(n_words)).collect()
    frequent = {r["word"]: r["n"] for r in top}
    others = counts.filter((F.col("n") < top[-1]["n"]) | ((F.col("n") == top[-1]["n"]) & (F.col("word") > top[-1]["word"]))) if top else counts
    others = others.withColumn("class", F.shiftrightunsigned("word", 59))
    totals = others.groupBy("class").agg(F.sum("n").alias("total"))
    # One row for each of the SHARED classes.
    shares = others.join(F.broadcast(totals), "class").select("word", "n", F.log(F.col("n") / F.col("total")).alias("share"))
    near = {r["word"]: r["share"] for r in shares.filter(F.col("n") >= n_words / common).collect()} | dict.fromkeys(frequent, 0.0)
    words = np.array(list(near), np.int64).view(np.uint64)
    order = np.argsort(words)
    own = np.array(list(frequent), np.int64).view(np.uint64)
    by_hash = np.argsort(own)
    shared = {r["class"]: r["total"] for r in totals.collect()}
    sizes = np.concatenate([np.array(list(frequent.values()), np.float64)[by_hash], [shared.get(c, 0) for c in range(SHARED)]])
    return Vocabulary(own[by_hash], words[order], np.array(list(near.values()), np.float64)[order], sizes), shares.drop("n")


def train(network: Network, line: np.ndarray, places: np.ndarray, memory: list[np.ndarray], rate: float = 0.1) -> None:
    """One pass over the words at ``places`` of ``line``, in place; each
    weight's steps shrink with the gradients it has had (``memory``)."""
    # A small corpus takes as many steps as a larger one, with fewer words in each.
    step = min(STEP, max(256, len(places) // 64))
    for i in range(0, len(places), step):
        at = places[i : i + step]
        order, groups, spans = network.by_group(line[at])
        at = at[order]
        context, classes = line[at[:, None] + np.array(CONTEXT)], line[at]
        hidden = network.hidden(context)
        error = _errors(network.groups @ hidden.T + network.group_prior[:, None], groups, len(at))
        back = error.T @ network.groups
        outputs, prior = np.zeros_like(network.outputs), np.zeros_like(network.prior)
        for rows, own in spans:
            wrong = _errors(network.outputs[own] @ hidden[rows].T + network.prior[own, None], classes[rows] - own.start, len(at))
            back[rows] += wrong.T @ network.outputs[own]
            outputs[own], prior[own] = wrong @ hidden[rows], wrong.sum(axis=1)
        back *= 1 - hidden**2
        for weights, past, gradient in zip(network[1:], memory[1:], (back.sum(axis=0), error @ hidden, error.sum(axis=1), outputs, prior), strict=True):
            past += gradient**2
            weights -= rate * gradient / (np.sqrt(past) + DAMPING)
        for p in range(len(CONTEXT)):
            # Only classes that occur in these contexts have a gradient.
            order = np.argsort(context[:, p])
            shown = context[order, p]
            first = np.flatnonzero(np.concatenate([[True], shown[1:] != shown[:-1]]))
            gradient, shown = np.add.reduceat(back[order], first), shown[first]
            memory[0][p, shown] += gradient**2
            network.inputs[p, shown] -= rate * gradient / (np.sqrt(memory[0][p, shown]) + DAMPING)


def _trained(vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    network, rng, seen = Network.initial(vocabulary.counts), np.random.default_rng(5), 0
    memory = [np.zeros_like(x) for x in network]
    for batch in batches:
        for _, texts in slices(batch):
            line, places, _ = _tokens(texts, vocabulary.frequent)
            train(network, line, rng.permutation(places), memory)
            seen += len(places)
    if seen:
        flat = network.flat()
        parts = [flat[i : i + PART] for i in range(0, len(flat), PART)]
        yield pa.record_batch([pa.array(range(len(parts)), pa.int64()), pa.array(parts, pa.list_(pa.float32())), pa.array([seen] * len(parts), pa.int64())], ["at", "weights", "n"])


def _averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    seen: dict[int, int] = {}
    for batch in batches:
        for at, weights, n in zip(batch.column("at").to_pylist(), batch.column("weights"), batch.column("n").to_pylist(), strict=True):
            sums[at] = sums.get(at, 0) + weights.values.to_numpy().astype(np.float64) * n
            seen[at] = seen.get(at, 0) + n
    yield pa.record_batch([pa.array(list(sums), pa.int64()), pa.array([(sums[at] / seen[at]).astype("<f4").tobytes() for at in sums], pa.binary())], ["at", "weights"])


def fit(texts: DataFrame, vocabulary: Vocabulary) -> Network:
    """The network for ``texts`` (a binary column ``text``)."""
    parts = texts.mapInArrow(functools.partial(_trained, vocabulary), "at bigint, weights array<float>, n bigint")
    mean = {r["at"]: r["weights"] for r in parts.repartition("at").mapInArrow(_averaged, "at bigint, weights binary").collect()}
    start = Network.initial(vocabulary.counts)
    return start.like(np.frombuffer(b"".join(mean[at] for at in sorted(mean)), "<f4")) if mean else start


def text_scores(texts: pa.BinaryArray, vocabulary: Vocabulary, network: Network) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Number of words and summed log-probability of each text, and its words
    whose share of their class is still to be added."""
    hashes, bounds = hash_words(texts, ALPHANUMERIC)
    line, places, _ = _placed(hashes, bounds, vocabulary.frequent)
    logs = np.empty(len(places))
    for i in range(0, len(places), STEP):
        at = places[i : i + STEP]
        logs[i : i + STEP] = network.logs(line, at)
    at = np.minimum(np.searchsorted(vocabulary.common, hashes), max(len(vocabulary.common) - 1, 0))
    known = vocabulary.common[at] == hashes if len(vocabulary.common) else np.zeros(len(hashes), bool)
    logs[known] += vocabulary.shares[at[known]]
    rare = np.flatnonzero(~known)
    total = np.concatenate([[0.0], np.cumsum(logs)])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, bounds).astype(np.int32)), pa.array(hashes[rare].view(np.int64)))
    return np.diff(bounds), total[bounds[1:]] - total[bounds[:-1]], lists


def _scored(vocabulary: Vocabulary, network: Network, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in slices(batch):
            words, logs, rare = text_scores(texts, vocabulary, network)
            columns = [*(part.column(c) for c in (*KEY, "id")), pa.array(words, pa.int64()), pa.array(logs), rare]
            yield pa.record_batch(columns, [*KEY, "id", "n_words", "logs", "rare"])


def score(docs: DataFrame, id_column: str = "doc_id", common: int = COMMON) -> DataFrame:
    """Ids of ``docs`` (``text``) with ``n_words``, ``log_likelihood`` and its
    mean by word, ``mean_log_likelihood``: the nearer to 0, the more a text
    reads like the corpus.  Null and empty texts have 0 words, a sum of 0 and
    no mean.  ``common`` decides which counts are joined, not the result."""
    source = keyed(docs, id_column).select(*KEY, F.col(id_column).alias("id"), F.col("text").cast("binary").alias("text"))
    vocabulary, shares = count_words(source.select("text"), common)
    network = fit(source.select("text"), vocabulary)
    kind = source.schema["id"].dataType.simpleString()
    scored = written(source.mapInArrow(functools.partial(_scored, vocabulary, network), f"{KEY[0]} bigint, {KEY[1]} int, id {kind}, n_words bigint, logs double, rare array<bigint>"), "scores")
    # Rows equal in id and text share their key, and the mean over all of them is that of each.
    rare = scored.select(*KEY, F.explode("rare").alias("word")).join(shares, "word").groupBy(*KEY).agg(F.avg("share").alias("share"))
    likelihood = F.col("logs") + F.when(F.size("rare") > 0, F.size("rare") * F.col("share")).otherwise(0.0)
    out = scored.join(rare, KEY, "left").select(F.col("id").alias(id_column), "n_words", likelihood.alias("log_likelihood"))
    return out.withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
