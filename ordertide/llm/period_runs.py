"""Passages of a text that repeat the same words over and over.

A run is a longest stretch of words in which words ``period`` apart are equal.
The suffixes of the words are sorted, so that those with a common beginning
form an interval, and each interval is split where its common beginning ends.
If a suffix of the smaller part has its neighbour, as many words on or back as
that beginning is long, in the other part, the two are the halves of a square
that no further word continues.  Moving the square back as far as the words
allow gives the run.  Everything is arrays over many texts at once: ranks in
place of a tree.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.rows import slices
from ordertide.llm.words import CASED_BLANK_SEPARATED, hash_grams, hash_words, mix

#: Suffixes checked at a time.
STEP = 1 << 22


class Suffixes(NamedTuple):
    """``order`` holds the sorted suffixes, and ``ranks[k]`` each position's
    rank by its first 2 ** k words; equal beginnings have equal ranks, and the
    last ranks differ from one another."""

    order: np.ndarray
    ranks: list[np.ndarray]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of words for which the texts from ``a`` and ``b`` on agree."""
        total = np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 2, -1, -1):
            total += (self.ranks[k][a + total] == self.ranks[k][b + total]).astype(np.int64) << k
        return total

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The same for the words before ``a`` and ``b``, where a < b."""
        total = np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 2, -1, -1):
            back = a - total - (1 << k)
            same = (back >= 0) & (self.ranks[k][np.maximum(back, 0)] == self.ranks[k][b - total - (1 << k)])
            total += same.astype(np.int64) << k
        return total


def sorted_suffixes(words: np.ndarray) -> Suffixes:
    """Sort by the first word, then by twice as many words each time; only
    suffixes that still tie are looked at again.  Each text in ``words`` must
    end with a word that occurs nowhere else."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    slots, keys, ranks = np.arange(n), words[order], []
    rank = np.empty(n, np.int32)
    while True:
        first = np.ones(len(slots) + 1, bool)
        first[1:-1] = keys[1:] != keys[:-1]
        rank = rank.copy()
        rank[order[slots]] = np.maximum.accumulate(np.where(first[:-1], slots, 0))
        ranks.append(rank)
        slots = slots[~(first[:-1] & first[1:])]
        if not len(slots):
            return Suffixes(order, ranks)
        tied = order[slots]
        keys = rank[tied].astype(np.int64) * n + rank[tied + (1 << len(ranks) - 1)]
        by = np.argsort(keys, kind="stable")
        order[slots], keys = tied[by], keys[by]


def _parts(depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each border between sorted suffixes the first border of the part
    before it and the last of the part after it: as far as borders are no less
    deep, and deeper, than itself."""
    left, right, pending = [0] * len(depths), [len(depths) - 1] * len(depths), []
    values = depths.tolist()
    for k, depth in enumerate(values):
        while pending and values[pending[-1]] >= depth:
            right[pending.pop()] = k
        left[k] = pending[-1] + 1 if pending else 0
        pending.append(k)
    return np.array(left, np.int64), np.array(right, np.int64)


def _squares(suffixes: Suffixes, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length, from ``least`` words, of each square that the
    next word does not continue."""
    order, place = suffixes.order, suffixes.ranks[-1]
    depths = np.zeros(len(order), np.int64)
    near = np.flatnonzero(np.diff(suffixes.ranks[min(least.bit_length() - 1, len(suffixes.ranks) - 1)][order]) == 0)
    depths[near] = suffixes.common(order[near], order[near + 1])
    deep = depths >= least
    # The border after a row of deep ones ends their intervals.
    borders = np.flatnonzero(deep | np.concatenate([[False], deep[:-1]]))
    depths = np.where(deep, depths, 0)[borders]
    left, right = _parts(depths)
    inner = np.flatnonzero(depths)
    depths, middle, low, high = depths[inner], borders[inner], borders[left[inner]], borders[right[inner]]
    before = middle - low < high - middle
    start, size = np.where(before, low, middle + 1), np.where(before, middle - low + 1, high - middle)
    low, high = np.where(before, middle + 1, low), np.where(before, high, middle)
    ends, at, found = np.cumsum(size), 0, []
    while at < len(size):
        done = ends[at] - size[at]
        to = max(at + 1, int(np.searchsorted(ends, done + STEP, "right")))
        owner = np.repeat(np.arange(at, to), size[at:to])
        suffix = order[start[owner] + np.arange(len(owner)) - (ends[owner] - size[owner] - done)]
        depth, low_of, high_of = depths[owner], low[owner], high[owner]
        for begin, other in ((suffix, suffix + depth), (suffix - depth, suffix - depth)):
            other = place[np.maximum(other, 0)]
            hit = (begin >= 0) & (other >= low_of) & (other <= high_of)
            found.append((begin[hit], depth[hit]))
        at = to
    return tuple(np.concatenate(c) if c else np.empty(0, np.int64) for c in ([f[i] for f in found] for i in (0, 1)))


def runs_of(words: np.ndarray, least_words: int, least_repeats: int) -> np.ndarray:
    """Start, length and period of each run in ``words``, in order; see
    :func:`sorted_suffixes` for the words and :func:`find_runs` for the limits.

    A run of ``least_words`` holds a square whose halves have at least
    ``shortest`` words, if only as a multiple of its period; this spares the
    many short repeats of any text.
    """
    shortest = least_words // 4 + 1
    suffixes = sorted_suffixes(words)
    begin, period = _squares(suffixes, shortest)
    end = begin + 2 * period
    begin = begin - suffixes.common_before(begin, begin + period)
    by = np.lexsort((period, end, begin))
    begin, end, period = begin[by], end[by], period[by]
    first = np.ones(len(by), bool)
    first[1:] = (np.diff(begin) != 0) | (np.diff(end) != 0)
    begin, end, period = begin[first], end[first], period[first]
    for q in range(shortest - 1, 0, -1):
        multiple = np.flatnonzero((period % q == 0) & (end - begin > q))
        whole = suffixes.common(begin[multiple], begin[multiple] + q) >= (end - begin)[multiple] - q
        period[multiple[whole]] = q
    runs = np.stack([begin, end - begin, period], 1)
    return runs[runs[:, 1] >= np.maximum(least_words, least_repeats * period)]


def _with_repeats(hashes: np.ndarray, bounds: np.ndarray, k: int) -> np.ndarray:
    """Texts in which some ``k`` consecutive words occur twice."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    grams = hash_grams(hashes, k)
    whole = text[: len(grams)] == text[k - 1 :][: len(grams)]
    text, grams = text[: len(grams)][whole], grams[whole]
    by = np.argsort(grams ^ mix(text.astype(np.uint64)))
    same = (grams[by[1:]] == grams[by[:-1]]) & (text[by[1:]] == text[by[:-1]])
    return np.unique(text[by[1:]][same])


def _runs_by_text(hashes: np.ndarray, bounds: np.ndarray, least_words: int, least_repeats: int) -> dict[int, np.ndarray]:
    texts = _with_repeats(hashes, bounds, least_words // 4 + 1)
    if not len(texts):
        return {}
    # Words of different texts differ, and a word of its own ends each text.
    parts = [mix(np.append(hashes[bounds[t] : bounds[t + 1]], np.uint64(i)) + mix(np.array([t], np.uint64))) for i, t in enumerate(texts.tolist())]
    starts = np.cumsum([0, *map(len, parts)])
    runs = runs_of(np.concatenate(parts), least_words, least_repeats)
    owner = np.searchsorted(starts, runs[:, 0], "right") - 1
    runs[:, 0] -= starts[owner]
    borders = np.searchsorted(owner, np.arange(len(texts) + 1))
    return {t: runs[a:b] for t, a, b in zip(texts.tolist(), borders, borders[1:]) if a < b}


def _collapsed(text: bytes, runs: np.ndarray | None) -> bytes:
    words = text.split()
    if runs is not None:
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words)


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _found(least_words: int, least_repeats: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    none = np.empty((0, 3), np.int64)
    for batch in batches:
        for part, texts in slices(batch):
            hashes, bounds = hash_words(texts, CASED_BLANK_SEPARATED)
            runs = _runs_by_text(hashes, bounds, least_words, least_repeats)
            collapsed = [_collapsed(text, runs.get(i)) for i, text in enumerate(texts.to_pylist())]
            each = [runs.get(i, none) for i in range(len(texts))]
            flat = np.concatenate(each)
            lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, each)], dtype=np.int32), pa.StructArray.from_arrays([pa.array(c) for c in flat.T], fields=list(_RUN)))
            yield pa.record_batch([part.column("id"), pa.array(np.diff(bounds)), lists, pa.array(collapsed, pa.binary())], ["id", "n_words", "runs", "text"])


def find_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = 24, least_repeats: int = 3) -> DataFrame:
    """For each row its id, ``n_words``, its ``runs`` (start, length and period
    in words, by start and period) and ``text`` with each run cut to its first
    period and one blank between words.

    Words are separated by blanks, and case matters.  Runs have at least
    ``least_words`` words and ``least_repeats`` (two or more) periods, and the
    smallest period counts.  Null and empty texts have no words and give an
    empty text; repeated rows give repeated results, and an empty table none.
    A text is worked on whole by one task, in a few dozen bytes a word, or, if
    it repeats long passages, a few more for each doubling of their length.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text binary"
    found = source.mapInArrow(functools.partial(_found, least_words, least_repeats), schema)
    return found.select(F.col("id").alias(id_column), "n_words", "runs", F.col("text").cast("string").alias("text"))
