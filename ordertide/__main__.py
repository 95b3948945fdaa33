"""Command line: run the pipeline's steps against a folder of extracts and
a database of Spark's catalog, which needs a metastore to outlive the step.

    python -m ordertide inventory RAW
    python -m ordertide quality RAW
    python -m ordertide stage RAW DATABASE
    python -m ordertide refresh DATABASE
    python -m ordertide load RAW DATABASE [--now 2024-06-01T00:00:00]
    python -m ordertide run RAW DATABASE

Each step prints its result table.  The exit status is 1 when a table
failed to load or build, or a check failed, so a scheduler can react.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession

from ordertide.incremental.loads import load_incremental
from ordertide.incremental.state import LoadState
from ordertide.operators.quality import quality_issues
from ordertide.plans import checks, refresh
from ordertide.plans.staging import load_staging
from ordertide.schemas import DEFAULT_MANIFEST
from ordertide.session import builder
from ordertide.sources.extracts import extract_exists, read_extract
from ordertide.sources.store import TableStore


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m ordertide", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="step", required=True)
    sub.add_parser("inventory", help="rows and columns of every raw extract").add_argument("raw")
    sub.add_parser("quality", help="quality report over the raw extracts").add_argument("raw")
    for name, text in (("stage", "clean every extract into staging"), ("run", "quality, staging and models")):
        s = sub.add_parser(name, help=text)
        s.add_argument("raw")
        s.add_argument("database")
    sub.add_parser("refresh", help="rebuild the models from staging").add_argument("database")
    load = sub.add_parser("load", help="incremental load of every staging table")
    load.add_argument("raw")
    load.add_argument("database")
    load.add_argument("--now", type=dt.datetime.fromisoformat, default=None)
    p.add_argument("--checkpoint-dir", default=None, help="folder shared by the cluster")
    return p


def _print(result: DataFrame) -> None:
    """All rows: results have one per table or issue."""
    result = result.persist()
    result.show(max(result.count(), 1), truncate=False)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    existing = SparkSession.getActiveSession()
    spark = existing or builder(checkpoint_dir=args.checkpoint_dir).enableHiveSupport().getOrCreate()
    failed = False
    if args.step == "inventory":
        _print(checks.dataset_inventory(spark, args.raw))
    elif args.step == "quality":
        report = refresh.raw_quality(spark, args.raw)
        _print(report)
        _print(quality_issues(report))
        failed = report.first()["report_status"] == "FAIL"
    elif args.step == "stage":
        status = load_staging(spark, args.raw, TableStore(spark, args.database))
        _print(status)
        failed = any(r["status"] != "loaded" for r in status.collect())
    elif args.step == "refresh":
        verdicts, result = refresh.refresh_marts_in(spark, TableStore(spark, args.database))
        _print(verdicts)
        failed = result.failed is not None
    elif args.step == "load":
        store = TableStore(spark, args.database)
        sources = {
            t: read_extract(spark, args.raw, src, position=True)
            for t, src in DEFAULT_MANIFEST.items()
            if extract_exists(spark, args.raw, src)
        }
        results = load_incremental(sources, store, LoadState(store), args.now or dt.datetime.now())
        for r in results:
            print(f"{r.table_name}: {r.load_type}, {r.rows} rows, run {r.run_number}, {r.skipped} skipped")
    elif args.step == "run":
        status = refresh.run_raw_to_marts(spark, args.raw, TableStore(spark, args.database))
        _print(status)
        failed = any(r["status"] != "written" for r in status.collect())
    if existing is None:
        spark.stop()
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
