"""The load-state table: one appended row per table and run.

Rows are never updated in place.  A table's current state is its row with
the largest run number, found with ``max_by`` in one aggregation, so the
history doubles as an audit log and a crash between writing data and
writing state leaves the previous state intact.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.functions.parse import timestamp_literal
from ordertide.sources.store import MissingTable, TableStore

STATE_TABLE = "pipeline_watermark"

# Load time and run number reported for a table that was never loaded.
NEVER_LOADED_AT = dt.datetime(2000, 1, 1)
NEVER_RUN = 0

FULL, INCREMENTAL, NO_CHANGE = "full", "incremental", "no_change"

STATE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("last_loaded_at", T.TimestampNTZType()),
        T.StructField("rows_last_loaded", T.LongType()),
        T.StructField("load_type", T.StringType()),
        T.StructField("run_number", T.LongType()),
        T.StructField("max_event_at", T.TimestampNTZType()),
    ]
)


@dataclass(frozen=True)
class Watermark:
    table_name: str
    last_loaded_at: dt.datetime
    run_number: int
    max_event_at: dt.datetime | None

    @property
    def loaded(self) -> bool:
        return self.run_number > NEVER_RUN


def current_state(history: DataFrame) -> DataFrame:
    """The latest row of every table: largest run number, then latest load
    time."""
    order = F.struct(F.col("run_number"), F.col("last_loaded_at"))
    latest = F.max_by(F.struct(*[c for c in history.columns if c != "table_name"]), order)
    return history.groupBy("table_name").agg(latest.alias("_s")).select("table_name", "_s.*")


def read_watermarks(spark: SparkSession, history: DataFrame | None, names: Sequence[str]) -> DataFrame:
    """Last load time and run number of each requested table, with
    2000-01-01 00:00 and 0 for tables never loaded.  Names match exactly."""
    wanted = spark.createDataFrame([(n,) for n in names], "table_name string")
    if history is None:
        history = spark.createDataFrame([], STATE_SCHEMA)
    cur = current_state(history).select("table_name", "last_loaded_at", "run_number")
    return wanted.join(cur, "table_name", "left").select(
        "table_name",
        F.coalesce(F.col("last_loaded_at"), timestamp_literal(NEVER_LOADED_AT)).alias("last_loaded_at"),
        F.coalesce(F.col("run_number"), F.lit(NEVER_RUN)).cast("bigint").alias("run_number"),
    )


class LoadState:
    """Append-only load state kept as a table of a :class:`TableStore`.

    The current row of every table (one row per table) is read once and
    then kept on the driver, updated by each :meth:`record`; this assumes
    one writer per state table, as the loads do."""

    def __init__(self, store: TableStore, table: str = STATE_TABLE) -> None:
        self.store = store
        self.table = table
        self._marks: dict[str, Watermark] | None = None
        self._lock = threading.Lock()

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def history(self) -> DataFrame | None:
        try:
            return self.store.read(self.table)
        except MissingTable:
            return None

    def current(self) -> DataFrame:
        h = self.history()
        return current_state(h if h is not None else self.spark.createDataFrame([], STATE_SCHEMA))

    def _load_marks(self) -> dict[str, Watermark]:
        with self._lock:
            return self._read_marks()

    def _read_marks(self) -> dict[str, Watermark]:
        if self._marks is None:
            h = self.history()
            rows = current_state(h).collect() if h is not None else []
            self._marks = {
                r["table_name"]: Watermark(r["table_name"], r["last_loaded_at"], int(r["run_number"]), r["max_event_at"])
                for r in rows
            }
        return self._marks

    def watermark(self, table_name: str) -> Watermark:
        """The table's current state, or the never-loaded defaults."""
        return self._load_marks().get(table_name, Watermark(table_name, NEVER_LOADED_AT, NEVER_RUN, None))

    def record(
        self,
        table_name: str,
        rows: int,
        load_type: str,
        run_number: int,
        loaded_at: dt.datetime,
        max_event_at: dt.datetime | None = None,
    ) -> None:
        """Insert the table's new state (an upsert: it supersedes the older
        rows by its larger run number)."""
        row = self.spark.createDataFrame(
            [(table_name, loaded_at, int(rows), load_type, int(run_number), max_event_at)], STATE_SCHEMA
        )
        marks = self._load_marks()
        self.store.append(row, self.table)
        marks[table_name] = Watermark(table_name, loaded_at, int(run_number), max_event_at)
