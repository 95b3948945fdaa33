"""Resolve any staging or model table from raw extracts.

:class:`Layers` hands out each table as a DataFrame, building it from the
tables it depends on.  Given a :class:`TableStore` with ``persist=True``,
every table is written once and read back, so later models read Parquet
instead of re-running the cleanup, and lineage stays short; otherwise the
whole chain is one lazy plan that Catalyst can prune end to end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.plans.models import MODEL_FUNCTIONS, MODEL_INPUTS, MODEL_PARTITIONING, build_model
from ordertide.plans.staging import staged_from_raw, store_staged
from ordertide.schemas import DEFAULT_MANIFEST, STAGING_TABLES
from ordertide.sources.extracts import read_extract
from ordertide.sources.store import TableStore


class Layers:
    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        store: TableStore | None = None,
        persist: bool = False,
    ) -> None:
        self.spark = spark
        self.raw_dir = raw_dir
        self.store = store
        self.persist = persist and store is not None
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name in self._tables:
            return self._tables[name]
        if self.store is not None and self.store.exists(name) and not self.persist:
            df = self.store.read(name)
        elif name in STAGING_TABLES and self.persist:
            store_staged(self.store, read_extract(self.spark, self.raw_dir, DEFAULT_MANIFEST[name]), name)
            df = self.store.read(name)
        elif name in STAGING_TABLES:
            df = staged_from_raw(self.spark, self.raw_dir, name)
        elif name in MODEL_FUNCTIONS:
            df = MODEL_FUNCTIONS[name](*[self.table(dep) for dep in MODEL_INPUTS[name]])
        else:
            raise KeyError(f"unknown table {name!r}")
        if self.persist and name in MODEL_FUNCTIONS:
            self.store.publish(build_model(self.store, df, name), name)
            df = self.store.read(name)
        self._tables[name] = df
        return df

    def use(self, name: str, df: DataFrame) -> None:
        """Serve ``df`` for ``name`` instead of building it."""
        self._tables[name] = df


def build_and_write(spark: SparkSession, raw_dir: str, name: str, label: str | None = None) -> DataFrame:
    """Build ``name`` from the raw extracts in one plan, write it to a fresh
    store under the session's work folder, and return it read back."""
    store = TableStore.fresh(spark, label or name)
    df = Layers(spark, raw_dir).table(name)
    store.replace(df, name, MODEL_PARTITIONING.get(name))
    return store.read(name)
