"""Shards of equal row counts by a consistent-hash ring with bounded loads.

The ring is a circle of cells.  Each shard owns many points (virtual nodes) on
it; a row hashes to a cell and goes to the first point clockwise whose shard
has room.  Capacities add up to the number of rows, so every shard ends up
full and counts differ by one at most, while a row leaves its own arc only
where that is needed.  Spark counts rows by cell and places them; only those
counts, one number per cell whatever the input, are planned on the driver.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.rows import written

CELLS = 4096
POINTS_PER_SHARD = 64


def ring(shards: int, cells: int = CELLS, points: int = POINTS_PER_SHARD) -> list[tuple[int, int]]:
    """(cell, shard) of all virtual nodes, clockwise.  A shard's points depend
    on its number alone, so one more shard leaves the others where they are."""
    place = lambda s, p: int.from_bytes(hashlib.sha256(f"{s}/{p}".encode()).digest()[:8], "big")
    return [(at * cells >> 64, s) for at, s in sorted((place(s, p), s) for s in range(shards) for p in range(points))]


def plan(counts: dict[int, int], shards: int, cells: int = CELLS, points: int = POINTS_PER_SHARD) -> dict[int, list[tuple[int, int, int, int]]]:
    """For each cell its ranges (from, to, shard, slot of the first): which of
    the cell's rows, counted from 0, go where."""
    nodes = ring(shards, cells, points)
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    ranges: dict[int, list[tuple[int, int, int, int]]] = {c: [] for c in counts}
    first, at = {}, 0
    for c in sorted(counts):
        while at < len(nodes) and nodes[at][0] < c:
            at += 1
        first[c] = at % len(nodes)
    waiting = [(c, 0, n, first[c]) for c, n in sorted(counts.items()) if n]
    while waiting:
        over = []
        for c, low, high, node in waiting:
            s = nodes[node][1]
            if take := min(room[s] - used[s], high - low):
                ranges[c].append((low, low + take, s, used[s]))
                used[s] += take
            if low + take < high:
                over.append((c, low + take, high, (node + 1) % len(nodes)))
        open_ = {s for s in range(shards) if used[s] < room[s]}
        waiting = []
        for c, low, high, node in over:
            while nodes[node][1] not in open_:
                node = (node + 1) % len(nodes)
            waiting.append((c, low, high, node))
    return ranges


def sharded(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``rows`` plus ``shard`` (from 0) and ``slot``, a gapless number from 0 in
    the shard.

    Rows hash by all their columns, so a ``key`` that very many rows share is
    spread over the ring like any others.  The same rows always get the same
    places; rows equal in all columns share a cell and swap places at most.  ``rows`` should be narrow:
    they are written once and dealt by cell.
    """
    others = [c for c in rows.columns if c != key]
    h = F.xxhash64(key, *others)
    at = written(rows.withColumns({"__hash": h, "__cell": F.shiftrightunsigned(h, 32) * F.lit(CELLS) / F.lit(2**32)}).withColumn("__cell", F.floor("__cell").cast("int")), "ring")
    counts = {r["__cell"]: r["count"] for r in at.groupBy("__cell").count().collect()}
    table = json.dumps([{"c": c, "r": [dict(zip("abst", x, strict=True)) for x in ranges]} for c, ranges in plan(counts, shards).items()])
    places = rows.sparkSession.range(1).select(F.inline(F.from_json(F.lit(table), "array<struct<c:int,r:array<struct<a:bigint,b:bigint,s:int,t:bigint>>>>"))).toDF("__cell", "__ranges")
    order = ["__hash", key, *others]
    ranked = at.selectExpr("*", f"row_number() OVER (PARTITION BY __cell ORDER BY {', '.join(f'`{c}`' for c in order)}) - 1 AS __rank")
    own = F.filter("__ranges", lambda x: (x["a"] <= F.col("__rank")) & (F.col("__rank") < x["b"]))[0]
    # One row per cell: the table has a fixed size.
    return ranked.join(F.broadcast(places), "__cell").withColumn("__own", own).select(*rows.columns, F.col("__own.s").alias("shard"), (F.col("__own.t") + F.col("__rank") - F.col("__own.a")).alias("slot"))
