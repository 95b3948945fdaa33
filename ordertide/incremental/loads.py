"""Full, by-key and by-timestamp loads of staging tables.

Every load writes its data first and its state row second.  Both
incremental strategies compare incoming rows with what the target already
holds (an anti join), so rerunning a load that stopped between the two
writes appends nothing twice.  Row counts come from the write itself
(``Observation``), never from re-evaluating a plan whose answer the write
has just changed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ordertide.functions.parse import timestamp_literal
from ordertide.incremental.state import FULL, INCREMENTAL, NO_CHANGE, LoadState
from ordertide.operators.cleaning import POSITION, clean_incremental
from ordertide.operators.keys import dedupe_by_key, distinct_new_rows, new_rows
from ordertide.plans.concurrency import DEFAULT_WORKERS, run_all
from ordertide.schemas import STAGING_SCHEMAS
from ordertide.sources.store import TableStore


@dataclass(frozen=True)
class Strategy:
    """How a table is loaded: ``full``, ``key`` (with ``columns`` as the
    key) or ``timestamp`` (with ``columns[0]`` as the event time)."""

    kind: str
    columns: tuple[str, ...] = ()


FULL_LOAD = Strategy("full")

# Load strategy of each staging table.
DEFAULT_STRATEGIES: dict[str, Strategy] = {
    "stg_orders": FULL_LOAD,
    "stg_customers": FULL_LOAD,
    "stg_geolocation": FULL_LOAD,
    "stg_products": FULL_LOAD,
    "stg_order_items": Strategy("key", ("order_id", "order_item_id")),
    "stg_order_payments": Strategy("key", ("order_id", "payment_sequential")),
    "stg_order_reviews": Strategy("timestamp", ("review_creation_date",)),
    "stg_sellers": Strategy("key", ("seller_id",)),
}


@dataclass(frozen=True)
class LoadResult:
    table_name: str
    rows: int
    load_type: str
    run_number: int
    loaded_at: dt.datetime
    max_event_at: dt.datetime | None = None
    skipped: int = 0


def clean_for_load(raw: DataFrame, table: str, strategy: Strategy | None = None) -> DataFrame:
    """The incremental loader's cleanup with the table's declared types, for a
    load by ``strategy`` (the table's own by default).  A load by key keeps the
    first row of each key, which leaves no repeats, so none are removed before."""
    strategy = strategy or DEFAULT_STRATEGIES.get(table, FULL_LOAD)
    if strategy.kind == "key":
        return clean_incremental(raw, STAGING_SCHEMAS.get(table), unrepeated=lambda df: df)
    return clean_incremental(raw, STAGING_SCHEMAS.get(table))


def _data(df: DataFrame) -> DataFrame:
    return df.drop(POSITION) if POSITION in df.columns else df


def _first_run(store: TableStore, state: LoadState, table: str) -> tuple[bool, int]:
    mark = state.watermark(table)
    return (not mark.loaded) or (not store.exists(table)), mark.run_number


def load_full(clean: DataFrame, table: str, store: TableStore, state: LoadState, now: dt.datetime) -> LoadResult:
    """Replace the table with every cleaned row and record a 'full' load.
    Run numbers keep increasing across full loads."""
    run = state.watermark(table).run_number + 1
    rows = store.replace(_data(clean), table)
    state.record(table, rows, FULL, run, now)
    return LoadResult(table, rows, FULL, run, now)


def load_by_key(
    clean: DataFrame,
    table: str,
    keys: Sequence[str],
    store: TableStore,
    state: LoadState,
    now: dt.datetime,
) -> LoadResult:
    """Insert-only load by key.  Each key keeps its first row in extract
    order; the first run (no state or no target) replaces the table, later
    runs append only rows whose key the target lacks (NULL equals NULL).
    Changed rows for known keys are ignored.  A failing read of the target
    raises instead of appending everything again."""
    first, prev_run = _first_run(store, state, table)
    if first:
        rows = store.replace(_data(dedupe_by_key(clean, keys)), table)
        load_type = FULL
    else:
        # Most rows are known, so they go before the first of each key is found.
        unseen = new_rows(clean, store.read(table, list(keys)), keys, normalize=False)
        rows = store.append(_data(dedupe_by_key(unseen, keys)), table)
        load_type = INCREMENTAL if rows else NO_CHANGE
    state.record(table, rows, load_type, prev_run + 1, now)
    return LoadResult(table, rows, load_type, prev_run + 1, now)


def load_by_timestamp(
    clean: DataFrame,
    table: str,
    ts_col: str,
    store: TableStore,
    state: LoadState,
    now: dt.datetime,
) -> LoadResult:
    """Event-time load.  The first run replaces the table and stores the
    latest event time loaded (capped at ``now``, so a future-dated row
    cannot stall loading).  Later runs append, once each, the distinct rows
    at or after that time that the target does not already hold; rows that
    are undated or older and not stored are counted as skipped."""
    mark = state.watermark(table)
    first = (not mark.loaded) or (not store.exists(table))
    ts = F.col(ts_col)
    obs = Observation()
    if first:
        data = _data(clean).observe(obs, F.max(ts).alias("max_event"))
        rows = store.replace(data, table)
        load_type, skipped = FULL, 0
        max_event = obs.get["max_event"]
    else:
        since = mark.max_event_at
        fresh = distinct_new_rows(_data(clean), store.read(table))
        in_window = ts.isNotNull() & (ts >= timestamp_literal(since)) if since is not None else F.lit(True)
        tagged = fresh.withColumn("_take", in_window).observe(
            obs,
            F.count_if(~F.col("_take")).alias("skipped"),
            F.max(F.when(F.col("_take"), ts)).alias("max_event"),
        )
        rows = store.append(tagged.filter(F.col("_take")).drop("_take"), table)
        load_type = INCREMENTAL if rows else NO_CHANGE
        skipped = int(obs.get["skipped"] or 0)
        newest = obs.get["max_event"]
        max_event = max([t for t in (since, newest) if t is not None], default=None)
    if max_event is not None and max_event > now:
        max_event = now
    state.record(table, rows, load_type, mark.run_number + 1, now, max_event)
    return LoadResult(table, rows, load_type, mark.run_number + 1, now, max_event, skipped)


def load_table(
    clean: DataFrame, table: str, strategy: Strategy, store: TableStore, state: LoadState, now: dt.datetime
) -> LoadResult:
    if strategy.kind == "full":
        return load_full(clean, table, store, state, now)
    if strategy.kind == "key":
        return load_by_key(clean, table, strategy.columns, store, state, now)
    if strategy.kind == "timestamp":
        return load_by_timestamp(clean, table, strategy.columns[0], store, state, now)
    raise ValueError(f"unknown load strategy {strategy.kind!r}")


def load_incremental(
    sources: Mapping[str, DataFrame],
    store: TableStore,
    state: LoadState,
    now: dt.datetime,
    strategies: Mapping[str, Strategy] = DEFAULT_STRATEGIES,
    workers: int = DEFAULT_WORKERS,
) -> list[LoadResult]:
    """Load every table of ``sources`` (staging name -> raw rows, with
    their extract position for key loads) by its strategy.  Tables load
    side by side, each writing its data before its state row; if any load
    fails, the first failure is raised once the others have finished."""
    tasks = {
        table: (lambda table=table, raw=raw: load_table(clean_for_load(raw, table, strategies[table]), table, strategies[table], store, state, now))
        for table, raw in sources.items()
    }
    outcome = run_all(tasks, workers)
    for table in sources:
        if isinstance(outcome[table], BaseException):
            raise outcome[table]
    return [outcome[table] for table in sources]
