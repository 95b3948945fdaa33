"""Repeated passages, the trie of conversations and learned quality, against
plain versions of themselves or labels held out."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from ordertide.llm import period_runs, quality_model


def plain_runs(words: list[str], least_words: int, least_repeats: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i - start >= period:
                found.setdefault((start, i + period), period)
            i += 1
    return sorted((s, e - s, p) for (s, e), p in found.items() if e - s >= max(least_words, least_repeats * p))


def looping_texts() -> list[str]:
    pick = random.Random(3)
    texts = []
    for _ in range(150):
        words = [str(pick.randrange(pick.choice([1, 2, 3, 40]))) for _ in range(pick.randrange(90))]
        for _ in range(pick.randrange(3)):
            words += words[-pick.randrange(1, 15) :] * pick.randrange(2, 6)
        texts.append("  ".join(words))
    return texts


def test_runs_match_a_comparison_of_all_periods(spark, docs, texts, no_docs):
    made = looping_texts()
    rows = spark.createDataFrame(list(enumerate(made)), "doc_id int, text string")
    for limits in ((24, 3), (6, 2)):
        expected = {i: plain_runs(t.split(), *limits) for i, t in enumerate(made)}
        got = {r.doc_id: [tuple(x) for x in r.runs] for r in period_runs.find_runs(rows, least_words=limits[0], least_repeats=limits[1]).collect()}
        assert got == expected and any(expected.values())
    got = Counter((r.doc_id, r.n_words, r.text, len(r.runs)) for r in period_runs.find_runs(docs).collect())
    assert got == Counter((i, len((t or "").split()), " ".join((t or "").split()), 0) for i, t in texts)
    assert period_runs.find_runs(no_docs).count() == 0


def test_a_run_is_cut_to_its_first_period(spark):
    rows = [(1, "so A b c " + "A b c\n" * 9 + "a b"), (None, "x " * 24), (3, "x " * 23), (4, "X x " * 12 + "é\0 é")]
    got = {r.doc_id: r for r in period_runs.find_runs(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert (got[1].text, [tuple(r) for r in got[1].runs]) == ("so A b c a b", [(1, 30, 3)])
    assert got[None].text == "x" and got[3].text == " ".join("x" * 23)
    assert (got[4].text, got[4].n_words) == ("X x é\0 é", 26)


def test_a_long_run(spark):
    row = period_runs.find_runs(spark.createDataFrame([(1, "one two three " * 100_000)], "doc_id int, text string")).first()
    assert ([tuple(r) for r in row.runs], row.text) == ([(0, 300_000, 3)], "one two three")


# Chat turns made up for this test.
TURNS = "conv_id bigint, turn bigint, role string, text string, n string, a string"


def plain_trie(rows, ids):
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(turns[c])) for c in {*turns, *ids} if c is not None}
    members, children = defaultdict(list), defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, nodes = {}, {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path]) + ((len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0)
        parent = min(members[path[:-1]]) if path else None
        nodes[min(members[path]), len(path)] = (parent, len(members[path]), len(children[path]), leaves[path], saved[path])
    return nodes, {(min(members[p]), len(p), c) for c, p in paths.items()}


def test_learned_quality_on_labels_held_out(spark, docs, no_docs):
    pick = random.Random(7)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu", "re") for b in ("n", "s", "ra", "to", "vel", "q")]
    prose = lambda: " ".join(pick.choice(words) for _ in range(pick.randrange(5, 60)))
    junk = [lambda: prose().replace(" ", "%% "), lambda: " | ".join(prose().split()), lambda: f"{pick.choice(words)} " * pick.randrange(10, 40)]
    rows = [(i, i % 3 != 0, prose() if i % 3 else junk[i // 3 % 3]()) for i in range(900)]
    table = spark.createDataFrame([(i, int(good), t) for i, good, t in rows], "doc_id int, quality int, text string")
    model = quality_model.train(table.drop("quality"), table.filter("doc_id % 5 > 0").drop("text").union(spark.createDataFrame([(None, 1), (5, None)], "doc_id int, quality int")))
    scores = {r.doc_id: r.score for r in model.score(table).collect()}
    held = [(good, scores[i]) for i, good, _ in rows if i % 5 == 0]
    assert sum((s >= 0.5) == good for good, s in held) > 0.95 * len(held)
    odd = model.score(docs).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert model.score(no_docs).count() == 0
    unlabelled = quality_model.train(docs, table.select("doc_id", "quality").limit(0))
    assert all(0.2 < r.score < 0.8 for r in unlabelled.score(docs).collect())
