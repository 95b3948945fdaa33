"""Compare a Spark result with a DuckDB query over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb


def duck(raw_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(raw_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(raw_dir, f)}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(df, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in df.collect())


def duck_rows(con, sql: str, places: int = 6) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(v, places) for v in r) for r in cur.fetchall())


def _pair_close(missing: Counter, extra: Counter, tol: float) -> tuple[Counter, Counter]:
    """Drop pairs of rows that agree except for floats within ``tol``
    (rounding can land on either side of a boundary)."""
    def key(row):
        return tuple(v for v in row if not isinstance(v, float))

    pool: dict[tuple, list] = {}
    for row, n in extra.items():
        pool.setdefault(key(row), []).extend([row] * n)
    left = Counter()
    for row, n in missing.items():
        for _ in range(n):
            cands = pool.get(key(row), [])
            hit = next(
                (
                    c
                    for c in cands
                    if all(
                        (abs(a - b) <= tol * max(1.0, abs(a))) if isinstance(a, float) and isinstance(b, float) else a == b
                        for a, b in zip(row, c)
                    )
                ),
                None,
            )
            if hit is None:
                left[row] += 1
            else:
                cands.remove(hit)
    rest = Counter(r for rows in pool.values() for r in rows)
    return left, rest


def assert_same(df, con, sql: str, places: int = 6) -> None:
    cols, expected = duck_rows(con, sql, places)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df, places)
    missing = expected - got
    extra = got - expected
    missing, extra = _pair_close(missing, extra, 10.0 ** (1 - places))
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
