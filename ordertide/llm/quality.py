"""Document quality rules with verdicts on whole hosts.

Each document is measured on its own.  Rule failures are then added up by
host, each host's failure rate is shrunk towards the corpus with a beta prior
fitted to all hosts, and the host's verdict goes back to its documents: on a
bad host one suspicious measure is enough for rejection, elsewhere two are
needed.  Everything is built-in DataFrame functions, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm.rows import written

BLANKS = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once and not for each use."""
    return F.transform(F.array(value), body)[0]


def _covered(hashes: Column) -> Column:
    """Words covered by windows whose hash occurs more than once."""

    def placed(h: Column) -> Column:
        return F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.cast("long").alias("at"))))

    def repeated(s: Column) -> Column:
        twice = lambda x, j: (F.get(s, j + 1)["hash"] == x["hash"]) | (F.get(s, j - 1)["hash"] == x["hash"])
        return F.sort_array(F.transform(F.filter(s, lambda x, j: F.coalesce(twice(x, j), F.lit(False))), lambda x: x["at"]))

    def length(p: Column) -> Column:
        steps = F.transform(p, lambda x, j: F.least(F.lit(WINDOW).cast("long"), F.coalesce(F.get(p, j + 1) - x, F.lit(WINDOW).cast("long"))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

    return _let(placed(hashes), lambda s: _let(repeated(s), length))


def _repeat_words(words: Column) -> Column:
    windows = F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - WINDOW, F.lit(0))), lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(WINDOW)]))
    found = _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(_covered(h)))
    return F.when(F.size(words) < WINDOW, F.lit(0).cast("long")).otherwise(found)


def _without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def measures(text: Column) -> Column:
    """Struct of long measures of a text; a null text counts as empty.

    n_words: runs of anything but blanks; word_chars: their code points;
    n_symbols: markup-like characters; n_lines: lines with a word;
    n_dup_lines: those equal to an earlier line; n_repeat_words: words within
    five-word windows that the text holds more than once.
    """

    def of_text(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n", -1), lambda x: x.rlike(r"[^ \t-\r]"))
        return _let(
            F.array_remove(F.split(t, BLANKS, -1), ""),
            lambda w: _let(
                lines,
                lambda x: F.struct(
                    F.size(w).cast("long").alias("n_words"),
                    F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
                    (F.octet_length(t) - F.octet_length(_without(t, SYMBOLS))).cast("long").alias("n_symbols"),
                    F.size(x).cast("long").alias("n_lines"),
                    (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                    _repeat_words(w).alias("n_repeat_words"),
                ),
            ),
        )

    return _let(F.coalesce(text, F.lit("")), of_text)


def base_failed(m: Column) -> Column:
    """Too short, or mostly repeated passages."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def suspicions(m: Column) -> Column:
    """How many of three measures look like noise rather than prose: many
    symbols, many repeated lines, words too short or long on average."""
    signs = [
        100 * m["n_symbols"] > 10 * m["word_chars"],
        10 * m["n_dup_lines"] > 3 * m["n_lines"],
        (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"]),
    ]
    return sum((s.cast("int") for s in signs[1:]), signs[0].cast("int"))


def bad_hosts(measured: DataFrame, limit: float = 0.5) -> DataFrame:
    """Hosts whose shrunken failure rate is over ``limit``, as ``__bad_host``
    (null is a host like others), from rows of ``__host`` and ``__quality``.

    The beta prior has the mean and spread of all hosts' rates, so a host with
    few documents stays near the corpus and a large one keeps its own rate.
    """
    q = F.col("__quality")
    failed = base_failed(q) | (suspicions(q) > 0)
    hosts = written(measured.groupBy("__host").agg(F.count("*").alias("n"), F.sum(failed.cast("long")).alias("bad")), "hosts")
    rates = hosts.agg(F.avg(F.col("bad") / F.col("n")).alias("m"), F.var_pop(F.col("bad") / F.col("n")).alias("v")).first()
    mean = min(max(rates["m"] or 0.0, 1e-3), 1 - 1e-3)
    weight = min(max(mean * (1 - mean) / max(rates["v"] or 0.0, 1e-6) - 1, 2.0), 1000.0)
    return hosts.filter((F.col("bad") + mean * weight) / (F.col("n") + weight) > limit).select(F.col("__host").alias("__bad_host"), F.lit(True).alias("__bad"))


def judged(measured: DataFrame, bad: DataFrame) -> DataFrame:
    """``measured`` plus ``__kept``: false if the base rules fail, or with two
    suspicious measures, of which a host in ``bad`` counts for one."""
    q = F.col("__quality")
    doubts = suspicions(q) + F.coalesce(F.col("__bad"), F.lit(False)).cast("int")
    joined = measured.join(bad, F.col("__host").eqNullSafe(F.col("__bad_host")), "left")
    return joined.withColumn("__kept", ~base_failed(q) & ((doubts < 2) | (suspicions(q) == 0))).drop("__bad", "__bad_host")


def measured(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """``docs`` with ``__host`` and ``__quality``, the input of the above."""
    return docs.withColumns({"__host": F.col(host), "__quality": measures(F.col(text))})


def keep_good(docs: DataFrame, host: str = "source", text: str = "text", limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns as they were.  Null
    and very short texts are rejected; an empty table stays empty.  The rows
    are written with their measures, which take longer than to read them again."""
    found = written(measured(docs, host, text), "measured")
    return judged(found, bad_hosts(found, limit)).filter("__kept").select(*docs.columns)


def report(docs: DataFrame, id_column: str = "doc_id", host: str = "source", text: str = "text", limit: float = 0.5) -> DataFrame:
    """One row per document: its id, measures, ``base_failed`` and ``kept``."""
    found = written(measured(docs.select(id_column, host, text), host, text).select(id_column, "__host", "__quality"), "quality")
    return judged(found, bad_hosts(found, limit)).select(id_column, "__quality.*", base_failed(F.col("__quality")).alias("base_failed"), F.col("__kept").alias("kept"))
