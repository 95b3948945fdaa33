"""Quality checks on the key patterns of the manual checks."""

from __future__ import annotations

from ordertide.operators.quality import (
    duplicate_rows,
    duplicate_summary,
    key_check,
    null_profile,
    quality_issues,
    quality_report,
    table_profile,
)


def keys_df(spark):
    return spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")


def test_key_check_counts_null_and_surplus_keys(spark):
    r = key_check(keys_df(spark), ["k"], "t").first()
    assert (r["row_count"], r["null_keys"], r["duplicate_keys"], r["status"]) == (5, 2, 2, "FAIL")
    ok = key_check(spark.createDataFrame([("a",), ("a",)], "k string"), ["k"], "t").first()
    assert ok["status"] == "WARN"


def test_duplicate_probe_counts_every_member(spark):
    r = duplicate_summary(keys_df(spark), "k").first()
    assert (r["total_rows"], r["distinct_ids"], r["duplicated_rows"]) == (5, 2, 4)
    assert sorted((x["k"] or "-", x["key_rows"]) for x in duplicate_rows(keys_df(spark), ["k"]).collect()) == [
        ("-", 2),
        ("-", 2),
        ("a", 2),
        ("a", 2),
    ]


def test_profiles(spark):
    df = spark.createDataFrame([("a", None), ("", None), (None, 1)], "s string, n int")
    p = table_profile(df, "t").first()
    assert (p["row_count"], p["column_count"], p["null_cells"], str(p["null_cell_pct"])) == (3, 2, 3, "50.00")
    cols = {r["column_name"]: (r["null_count"], str(r["null_pct"])) for r in null_profile(df, "t").collect()}
    assert cols == {"s": (1, "33.3"), "n": (2, "66.7")}


def test_report_lists_missing_tables_and_key_problems(spark):
    tables = {"t": keys_df(spark), "gone": None}
    report = quality_report(spark, tables, {"t": ["k"], "gone": ["id"]})
    assert {r["report_status"] for r in report.collect()} == {"FAIL"}
    issues = sorted((r["table_name"], r["severity"], r["issue"]) for r in quality_issues(report).collect())
    assert issues == [
        ("gone", "FAIL", "table is missing"),
        ("t", "FAIL", "2 rows with a NULL k"),
        ("t", "WARN", "2 surplus rows with a repeated k"),
    ]
