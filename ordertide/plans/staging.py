"""The staging layer: each raw extract cleaned into a typed table.

``stage(raw, name)`` is the cleanup as a lazy DataFrame; ``load_staging``
runs it for a whole manifest, writing each table and reporting its raw and
clean shapes.  A missing or failing extract is reported and the rest
continue.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ordertide.operators.cleaning import clean_staging, drop_duplicates_by_bucket
from ordertide.plans.concurrency import DEFAULT_WORKERS, run_all
from ordertide.schemas import BUCKETED, DEFAULT_MANIFEST, STAGING_SCHEMAS
from ordertide.sources.extracts import extract_exists, read_extract
from ordertide.sources.store import Built, TableStore

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("raw_rows", T.LongType()),
        T.StructField("raw_columns", T.LongType()),
        T.StructField("clean_rows", T.LongType()),
        T.StructField("clean_columns", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def stage(raw: DataFrame, name: str) -> DataFrame:
    """The staging cleanup of one raw extract, with its declared types."""
    return clean_staging(raw, STAGING_SCHEMAS.get(name))


def stage_with_repeats(raw: DataFrame, name: str) -> DataFrame:
    """:func:`stage` without its only shuffle, for uses where a repeated row
    changes nothing."""
    return clean_staging(raw, STAGING_SCHEMAS.get(name), unrepeated=lambda df: df)


def build_staged(store: TableStore, raw: DataFrame, name: str) -> Built:
    """Clean ``raw`` and write it for the staging table, which does not show it yet."""
    key = BUCKETED.get(name)
    if key not in (c.strip().lower() for c in raw.columns):
        return store.build(stage(raw, name), name)
    unrepeated = lambda df: drop_duplicates_by_bucket(df, key, store.buckets)
    return store.build(clean_staging(raw, STAGING_SCHEMAS.get(name), unrepeated), name, bucket_by=key)


def store_staged(store: TableStore, raw: DataFrame, name: str) -> int:
    """Clean ``raw`` and replace the staging table with it; returns its rows."""
    built = build_staged(store, raw, name)
    store.publish(built, name)
    return built.count


def staged_from_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    return stage(read_extract(spark, raw_dir, DEFAULT_MANIFEST[name]), name)


def _load_one(spark: SparkSession, raw_dir: str, store: TableStore, name: str, source: str) -> tuple:
    """The table's status row.  Raw rows are counted on their own, since a
    count taken within the load grows when lost tasks run again."""
    raw_rows = raw_cols = None
    try:
        raw = read_extract(spark, raw_dir, source)
        raw_rows, raw_cols = raw.count(), len(raw.columns)
        clean_rows = store_staged(store, raw, name)
        return (name, source, raw_rows, raw_cols, clean_rows, len(store.schema(name).fields), "loaded", None)
    except Exception as e:  # reported in the table's row; the other tables still load
        return (name, source, raw_rows, raw_cols, None, None, "failed", f"{type(e).__name__}: {e}")


def load_staging(
    spark: SparkSession,
    raw_dir: str,
    store: TableStore,
    manifest: Mapping[str, str] = DEFAULT_MANIFEST,
    workers: int = DEFAULT_WORKERS,
) -> DataFrame:
    """Clean and replace every staging table of ``manifest`` (staging name
    -> raw extract), several tables at a time.  One status row per entry:
    'loaded', 'missing' when the extract does not exist, 'failed' when
    reading, cleaning or writing it fails (with the ``error``, and the raw
    counts if it could be read); the other entries still run."""
    present = {n: s for n, s in manifest.items() if extract_exists(spark, raw_dir, s)}
    results = run_all(
        {n: (lambda n=n, s=s: _load_one(spark, raw_dir, store, n, s)) for n, s in present.items()}, workers
    )
    rows = []
    for name, source in manifest.items():
        if name not in present:
            rows.append((name, source, None, None, None, None, "missing", None))
        elif isinstance(results[name], BaseException):
            raise results[name]
        else:
            rows.append(results[name])
    return spark.createDataFrame(rows, STATUS_SCHEMA)
