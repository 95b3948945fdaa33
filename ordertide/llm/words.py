"""Hashes of all words of a batch of texts, computed with numpy over the
batch's bytes instead of word by word."""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_U = np.uint64
_SEEDS = np.random.default_rng(20240229).integers(1, 2**63, 320, dtype=np.int64).astype(_U) * _U(2) + _U(1)
_BASE = _U(0x9E3779B97F4A7C15 & ~7 | 5)
_INVERSE = _U(pow(int(_BASE), -1, 2**64))


class Alphabet(NamedTuple):
    """How bytes form words: a word is a run of bytes of one kind (0 for
    separators), and bytes with equal codes count as equal."""

    kinds: np.ndarray
    codes: np.ndarray


def _alphabet(separators: bytes, marks: bytes = b"", fold: bool = True) -> Alphabet:
    """Bytes in ``marks`` form words of their own; ``fold`` lower-cases A-Z."""
    kinds = np.ones(256, np.uint8)
    kinds[list(marks)] = 2
    kinds[list(separators)] = 0
    every = bytes(range(256))
    return Alphabet(kinds, np.frombuffer(every.lower() if fold else every, np.uint8))


_BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"
_NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
#: Runs of anything but blanks.
BLANK_SEPARATED = _alphabet(_BLANKS)
CASED_BLANK_SEPARATED = _alphabet(_BLANKS, fold=False)
#: Runs of letters, digits and non-ASCII characters.
ALPHANUMERIC = _alphabet(_NOT_ALPHANUMERIC)
#: The same, and runs of the other printable characters too; case matters.
WORDS_AND_MARKS = _alphabet(_BLANKS, marks=_NOT_ALPHANUMERIC, fold=False)

#: Bytes hashed at a time, so that a very long text needs no more memory.
PIECE = 1 << 22


@functools.cache
def _powers(base: int) -> np.ndarray:
    return np.concatenate([[_U(1)], np.full(PIECE, base, _U)]).cumprod(dtype=_U)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(31))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class Words(NamedTuple):
    hashes: np.ndarray
    #: Word ``bounds[i]`` is the first of text i; one more entry than texts.
    bounds: np.ndarray


def hash_words(texts: pa.BinaryArray, alphabet: Alphabet) -> Words:
    """64-bit hashes of the words of ``texts`` (no nulls), in order."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    size = int(ends[-1] - ends[0])
    if not size:
        return Words(np.empty(0, _U), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    kinds = alphabet.kinds[data]
    first = kinds != 0
    inside = first.copy()
    first[1:] &= kinds[1:] != kinds[:-1]
    begins = ends[:-1][ends[:-1] < size]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    sums = np.zeros(len(starts), _U)
    values = _SEEDS[alphabet.codes]
    up, down = _powers(_BASE), _powers(_INVERSE)
    # Each word's sum of values times powers of their place in it.
    for at in range(0, size, PIECE):
        piece = data[at : at + PIECE]
        terms = values[piece] * up[: len(piece)] * inside[at : at + PIECE]
        here = slice(*np.searchsorted(starts, [at, at + PIECE]))
        within = starts[here] - at
        if here.start and (rest := within[0] if len(within) else len(piece)):
            # The piece begins with the end of a word.
            shift = pow(int(_BASE), int(at - starts[here.start - 1]), 2**64)
            sums[here.start - 1 : here.start] += terms[:rest].sum(keepdims=True) * np.array([shift], _U)
        if len(within):
            sums[here] = np.add.reduceat(terms, within) * down[within]
    return Words(mix(sums), np.searchsorted(starts, ends))


def hash_grams(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of each ``k`` consecutive words, across text borders too; entry i
    belongs to the words from i on."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.empty(0, _U)
    total = hashes[:n] * _SEEDS[256]
    for j in range(1, k):
        total += hashes[j : j + n] * _SEEDS[256 + j]
    return mix(total)


def hash_grams_at(hashes: np.ndarray, starts: np.ndarray, k: int) -> np.ndarray:
    """As :func:`hash_grams`, only for the ``k`` words from each of ``starts``."""
    total = np.zeros(len(starts), _U)
    for j in range(k):
        total += hashes[starts + j] * _SEEDS[256 + j]
    return mix(total)
