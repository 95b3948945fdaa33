"""The command line runs a step and reports failure in its exit status."""

from __future__ import annotations

from ordertide.__main__ import main
from ordertide.sources.store import TableStore


def test_stage_and_refresh(spark, sf001, capsys):
    database = TableStore.fresh(spark, "test-cli").database
    assert main(["stage", sf001, database]) == 0
    assert main(["refresh", database]) == 0
    out = capsys.readouterr().out
    assert "stg_geolocation" in out and "mart_seller" in out


def test_missing_extracts_fail(spark, tmp_path, capsys):
    assert main(["stage", str(tmp_path), "test_no_extracts"]) == 1
    assert "missing" in capsys.readouterr().out
