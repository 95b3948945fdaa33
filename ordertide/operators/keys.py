"""Key-based row selection: first row per key, and rows with unseen keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.text import normalize_key
from ordertide.operators.cleaning import POSITION


def _key_exprs(df: DataFrame, keys: Sequence[str], normalize: bool) -> list[Column]:
    types = dict(df.dtypes)
    out = []
    for k in keys:
        c = F.col(k)
        if normalize and types.get(k) == "string":
            c = normalize_key(c)
        out.append(c)
    return out


def dedupe_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str | Column | None = POSITION,
    normalize: bool = False,
) -> DataFrame:
    """Keep one row per key (NULL equals NULL): the row with the smallest
    ``order_by`` -- by default its place in the extract.  Without an order,
    the smallest row by value is kept, so the result is deterministic.

    Implemented as an aggregation with ``min_by``, which is combined on the
    map side, so a key shared by millions of rows never lands whole in one
    task.  With ``normalize``, text keys compare stripped and upper-cased;
    the surviving row keeps its stored values."""
    if isinstance(order_by, str) and order_by not in df.columns:
        order_by = None
    key_cols = [c.alias(f"_key{i}") for i, c in enumerate(_key_exprs(df, keys, normalize))]
    packed = F.struct(*[F.col(c) for c in df.columns])
    if order_by is None:
        first = F.min(packed)
    else:
        order = F.col(order_by) if isinstance(order_by, str) else order_by
        first = F.min_by(packed, order)
    return df.groupBy(*key_cols).agg(first.alias("_first")).select("_first.*")


def new_rows(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    normalize: bool = True,
) -> DataFrame:
    """Incoming rows whose key matches no existing row.  Keys compare
    null-safely, and text keys stripped and upper-cased when ``normalize``.
    Existing keys stay distributed: this is a left anti join, planned as a
    hash or sort-merge join, never a set collected to the driver."""
    ex_keys = [c.alias(f"_ex{i}") for i, c in enumerate(_key_exprs(existing, keys, normalize))]
    right = existing.select(*ex_keys)
    inc = _key_exprs(incoming, keys, normalize)
    cond = reduce(lambda a, b: a & b, [c.eqNullSafe(F.col(f"_ex{i}")) for i, c in enumerate(inc)])
    return incoming.join(right, cond, "left_anti")


def distinct_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Distinct incoming rows equal to no existing row, all columns compared
    null-safely."""
    cols = [c for c in incoming.columns if c != POSITION]
    # Grouped together, both sides are shuffled once, and only their distinct rows.
    rows = incoming.withColumn("_seen", F.lit(False)).unionByName(existing.select(*cols, F.lit(True).alias("_seen")), allowMissingColumns=True)
    first = [F.min(POSITION).alias(POSITION)] if POSITION in incoming.columns else []
    return rows.groupBy(*cols).agg(F.bool_or("_seen").alias("_seen"), *first).filter(~F.col("_seen")).drop("_seen")


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping one copy of
    each key column.  Safe when ``right`` is derived from ``left``."""
    renamed = right.select(
        *[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns]
    )
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])
