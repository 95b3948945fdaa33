"""Finding secrets in texts: known forms, and values that are hard to guess.

Three plain patterns find assignments, access keys and long hexadecimal runs.
Values in a credential context (``password = ...``) are then priced by the
guesses an attacker needs: the cheapest way to build the value from common
words, dates, repeats, keyboard walks and single characters, found by dynamic
programming.  Only costly values are reported, so ``password = changeme`` is
told from a generated one.  Words are those of the texts themselves, ranked by
how many documents have them, and a list of words liked in passwords.  A corpus
has many words and few such values, so the parts of the values are looked up
among the words with a join.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.rows import KEY, keyed, slices, written

KINDS = ("assign", "access", "hex", "guess")
VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN = re.compile(r"(?:password|passwd|secret|token|api_?key)" + VALUE, re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Other names under which credentials are stored; their values are priced.
CONTEXT = re.compile(r"(?:pwd|passphrase|passcode|credentials?|private_?key|access_?key|auth|bearer)" + VALUE, re.A | re.I)
ASSIGN_HINTS = (b"passw", b"secret", b"token", b"api")
CONTEXT_HINTS = (b"pwd", b"passphrase", b"passcode", b"credential", b"_key", b"ekey", b"skey", b"auth", b"bearer")

#: Common parts of passwords, the most common first.
WORDS = (
    "password love admin welcome monkey dragon master login princess sunshine shadow football baseball secret user test "
    "hello summer winter spring autumn freedom whatever trust charlie jordan michael thomas daniel andrew robert jessica "
    "ashley nicole jennifer hunter killer soccer hockey tiger cookie flower orange banana purple yellow silver golden "
    "angel computer internet server database system manager default change changeme root guest demo example sample "
    "token value string none null true false your here my the me you key pass letmein god lucky magic star"
).split()
KEYBOARD = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_RANK = {w: math.log10(i + 2) for i, w in enumerate(WORDS)}
#: Letters of a word, at least and at most.
SHORTEST, LONGEST = 3, 32
_TOKEN = re.compile(rb"[0-9a-z_\x80-\xff]{3,}")
_LEET = str.maketrans("013457@$", "oieastas")
_NEXT = {(a, b) for row in KEYBOARD for a, b in [*zip(row, row[1:], strict=False), *zip(row[1:], row, strict=False)]}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
#: A further part costs this much, for an attacker doesn't know how many there are.
PART = 0.5


def _run(value: str, start: int, follows) -> int:
    end = start + 1
    while end < len(value) and follows(value[end - 1], value[end]):
        end += 1
    return end


def guess_cost(value: str, words: dict[str, float] = _RANK) -> float:
    """Decimal logarithm of the guesses that ``value`` withstands.

    The cheapest segmentation into words (also capitalized or with digits for
    letters), dates, repeats, keyboard walks and single characters.  ``words`` has
    the logarithm of each word's rank.  Time is
    in proportion to the length, for each kind of part has a bounded length or
    is taken as far as it goes.
    """
    low = value.lower()
    plain = low.translate(_LEET)
    alphabet = sum(n for n, has in ((10, r"\d"), (26, r"[a-z]"), (26, r"[A-Z]"), (33, r"[^0-9A-Za-z]")) if re.search(has, value))
    single = math.log10(max(alphabet, 10))
    best = [0.0] + [math.inf] * len(value)
    alike_until = walk_until = 0
    for i in range(len(value)):
        parts = [(i + 1, single)]
        for end in range(i + 2, min(i + LONGEST, len(value)) + 1):
            if (cost := words.get(low[i:end])) is not None or (cost := words.get(plain[i:end], math.inf) + 0.5) < math.inf:
                parts.append((end, cost + PART + 0.3 * (value[i:end] != low[i:end])))
        if m := _DATE.match(value, i):
            parts.append((m.end(), PART + (2.1 if m.end() - i == 4 else 4.6)))
        if i >= alike_until and (alike_until := _run(value, i, lambda a, b: a == b)) - i > 2:
            parts.append((alike_until, PART + single + math.log10(alike_until - i)))
        if i >= walk_until and (walk_until := _run(low, i, lambda a, b: (a, b) in _NEXT)) - i > 2:
            parts.append((walk_until, PART + 1.7 + math.log10(walk_until - i)))
        for end, cost in parts:
            best[end] = min(best[end], best[i] + cost)
    return best[-1]


def spans_of(text: str, low: bytes) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """(start, kind, end) of the plain patterns, and the spans of values to be
    priced; positions are code points."""
    found, priced = [], []
    if any(h in low for h in ASSIGN_HINTS):
        for m in ASSIGN.finditer(text):
            if m.end(1) - m.start(1) >= 6:
                found.append((m.start(), 0, m.end()))
                priced.append(m.span(1))
    if b"akia" in low:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if any(h in low for h in CONTEXT_HINTS):
        priced += [m.span(1) for m in CONTEXT.finditer(text)]
    return found, sorted({(a, b) for a, b in priced if b - a >= 6})


_IS_HEX = np.zeros(256, bool)
_IS_HEX[list(b"0123456789abcdef")] = True


def _with_hex(texts: pa.BinaryArray) -> np.ndarray:
    """Which of ``texts`` may hold a run of 24 hexadecimal digits."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if ends[0] == ends[-1]:
        return np.zeros(len(texts), bool)
    data = _IS_HEX[np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]]
    breaks = np.concatenate([[-1], np.flatnonzero(~data), [len(data)]])
    runs = breaks[:-1][np.diff(breaks) > 24] + 1
    out = np.zeros(len(texts), bool)
    # A run may go on from one text into the next.
    for a, b in zip(runs, breaks[1:][np.diff(breaks) > 24], strict=True):
        out[np.searchsorted(ends - ends[0], a, "right") - 1 : np.searchsorted(ends - ends[0], b, "left")] = True
    return out


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Plain words and how many texts have them.  Values of credentials don't
    count, so a secret that was copied often is no word."""
    for batch in batches:
        for _, texts in slices(batch):
            counts: Counter[bytes] = Counter()
            for raw in texts.to_pylist():
                low = raw.lower()
                for pattern, hints in ((ASSIGN, ASSIGN_HINTS), (CONTEXT, CONTEXT_HINTS)):
                    if any(h in low for h in hints):
                        low = pattern.sub(" ", low.decode()).encode()
                counts.update(set(_TOKEN.findall(low)))
            words = [w for w in counts if len(w) <= LONGEST and w.isalpha()]
            yield pa.record_batch([pa.array([w.decode() for w in words], pa.string()), pa.array([counts[w] for w in words], pa.int64())], ["word", "n"])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each value with the parts of it that might be words."""
    for batch in batches:
        for value in batch.column("value").to_pylist():
            low = value.lower()
            parts = {t[i:j] for t in {low, low.translate(_LEET)} for i in range(len(t)) for j in range(i + SHORTEST, min(i + LONGEST, len(t)) + 1)}
            parts = [x for x in parts if x.isalpha()]
            yield pa.record_batch([pa.array([value] * len(parts), pa.string()), pa.array(parts, pa.string())], ["value", "word"])


def _hard(limit: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Values that withstand ``10 ** limit`` guesses, given their words' ranks."""
    for batch in batches:
        hard = []
        for value, words in zip(batch.column("value").to_pylist(), batch.column("words").to_pylist(), strict=True):
            ranks = {w["word"]: math.log10(w["rank"] + 1) for w in words or ()}
            hard.append(guess_cost(value, _RANK | {w: min(cost, _RANK.get(w, cost)) for w, cost in ranks.items()}) >= limit)
        yield batch.select(["value"]).filter(pa.array(hard, pa.bool_()))


def hard_values(values: DataFrame, texts: DataFrame, limit: float) -> DataFrame:
    """The rows of ``values`` (distinct, column ``value``) that are hard to guess
    for one who knows all words of ``texts`` (a binary column ``text``)."""
    counts = written(texts.mapInArrow(_counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "plain-words")
    held = written(values.mapInArrow(_parts, "value string, word string").join(counts, "word"), "value-words")
    # One row for each number of documents that some word has, so few that one task ranks them.
    ranks = counts.groupBy("n").agg(F.count("*").alias("words"))
    ranks = ranks.select("n", (F.sum("words").over(Window.orderBy(F.desc("n"))) - F.col("words") + 1).alias("rank"))
    words = held.join(ranks, "n").groupBy("value").agg(F.collect_list(F.struct("word", "rank")).alias("words"))
    return values.join(words, "value", "left").mapInArrow(functools.partial(_hard, limit), "value string")


_SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
_VALUE = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in slices(batch):
            spans, values = [], []
            for raw, maybe_hex in zip(texts, _with_hex(texts), strict=True):
                raw = raw.as_py()
                low = raw.lower()
                found, priced, text = [], [], ""
                if maybe_hex or b"akia" in low or any(h in low for h in ASSIGN_HINTS + CONTEXT_HINTS):
                    text = raw.decode()
                    found, priced = spans_of(text, low)
                spans.append([{"start": a, "kind": k, "end": b} for a, k, b in found])
                values.append([{"start": a, "end": b, "value": text[a:b]} for a, b in priced])
            columns = [*(part.column(c) for c in (*KEY, "id")), pa.array(spans, pa.list_(_SPAN)), pa.array(values, pa.list_(_VALUE))]
            yield pa.record_batch(columns, [*KEY, "id", "spans", "values"])


def find_secrets(docs: DataFrame, id_column: str = "doc_id", limit: float = 10.0) -> DataFrame:
    """Ids of ``docs`` (``text``) with ``secrets``: an array of start, kind and
    end (exclusive), by start and then kind as in KINDS.  Values that withstand
    ``10 ** limit`` guesses have kind ``guess``.  Null and empty texts have none,
    repeated rows have the same, and an empty table gives no rows.
    """
    source = keyed(docs, id_column).select(*KEY, F.col(id_column).alias("id"), F.col("text").cast("binary").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    schema = f"{KEY[0]} bigint, {KEY[1]} int, id {kind}, spans array<struct<start:bigint,kind:int,end:bigint>>, values array<struct<start:bigint,end:bigint,value:string>>"
    found = written(source.mapInArrow(_scan, schema), "secrets")
    values = found.filter(F.size("values") > 0).select(*KEY, F.explode("values").alias("v")).select(*KEY, "v.*")
    hard = written(hard_values(values.select("value").distinct(), source.select("text"), limit), "hard-values")
    guess = F.struct("start", F.lit(KINDS.index("guess")).alias("kind"), "end")
    # Rows equal in id and text share their key and their spans.
    guesses = values.join(hard, "value").groupBy(*KEY).agg(F.collect_set(guess).alias("guesses"))
    every = F.array_sort(F.concat("spans", F.coalesce("guesses", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>"))))
    names = F.array(*map(F.lit, KINDS))
    secrets = F.transform(every, lambda s: F.struct(s["start"].alias("start"), F.get(names, s["kind"]).alias("kind"), s["end"].alias("end")))
    return found.join(guesses, KEY, "left").select(F.col("id").alias(id_column), secrets.alias("secrets"))
