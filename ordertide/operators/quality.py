"""Profiling and data-quality checks that return tables.

Every check is one aggregation per input: counts per key are combined on
the map side before the shuffle, so a key held by a third of all rows
costs no more than any other, and only one summary row per table reaches
the driver (when it is shown).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.functions.numeric import ratio_half_up

PASS, WARN, FAIL, ERROR = "PASS", "WARN", "FAIL", "ERROR"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct key (NULL is a value): its rows, and whether
    any key column is NULL."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).withColumn("_null", any_null)


def key_check(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Null keys (any makes the table FAIL) and surplus duplicate keys (rows
    minus distinct keys; any makes it WARN); otherwise PASS."""
    stats = _key_counts(df, keys).agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count(F.lit(1)).cast("bigint").alias("_distinct"),
    )
    return stats.select(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(keys)).alias("key_columns"),
        "row_count",
        "null_keys",
        (F.col("row_count") - F.col("_distinct")).alias("duplicate_keys"),
    ).withColumn("status", verdict(F.col("null_keys"), F.col("duplicate_keys")))


def verdict(null_keys: F.Column, duplicate_keys: F.Column) -> F.Column:
    return F.when(null_keys > 0, F.lit(FAIL)).when(duplicate_keys > 0, F.lit(WARN)).otherwise(F.lit(PASS))


def _null_counts(df: DataFrame) -> DataFrame:
    """One row: the row count and a NULL count per column."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("_rows"),
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in df.columns],
    )


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, columns, NULL cells, and NULL cells as a percentage of all
    cells (half-up, 2 places).  Empty text is not NULL."""
    n_cols = len(df.columns)
    counts = _null_counts(df)
    null_cells = reduce(lambda a, b: a + b, [F.col(c) for c in df.columns]) if n_cols else F.lit(0)
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.col("_rows").alias("row_count"),
        F.lit(n_cols).cast("bigint").alias("column_count"),
        null_cells.cast("bigint").alias("null_cells"),
    ).withColumn(
        "null_cell_pct",
        ratio_half_up(F.col("null_cells") * 100, F.col("row_count") * F.col("column_count"), 2).cast(
            T.DecimalType(5, 2)
        ),
    )


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """NULL count and percentage of rows (half-up, 1 place) for each column
    that has NULLs."""
    counts = _null_counts(df)
    long = counts.unpivot("_rows", df.columns, "column_name", "null_count")
    return long.filter(F.col("null_count") > 0).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        ratio_half_up(F.col("null_count") * 100, F.col("_rows"), 1).cast(T.DecimalType(4, 1)).alias("null_pct"),
    )


def duplicate_rows(df: DataFrame, keys: Sequence[str], count_name: str = "key_rows") -> DataFrame:
    """Every row whose key occurs on two or more rows (NULL is a value),
    with the number of rows sharing it.  The counts are joined back rather
    than computed in a window, so a hot key is split across tasks."""
    shared = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) > 1)
        .select(*[F.col(k).alias(f"_dup_{k}") for k in keys], F.col(count_name).cast("bigint"))
    )
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_dup_{k}")) for k in keys])
    return df.join(shared, cond, "inner").drop(*[f"_dup_{k}" for k in keys])


def duplicate_summary(df: DataFrame, key: str) -> DataFrame:
    """Total rows, distinct non-NULL keys, and rows whose key occurs more
    than once (every member counted; NULL keys count as one shared value)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(key).cast("bigint").alias("distinct_ids"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("duplicated_rows"),
    )


QUALITY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("key_column", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("column_count", T.LongType()),
        T.StructField("null_cells", T.LongType()),
        T.StructField("null_cell_pct", T.DecimalType(5, 2)),
        T.StructField("null_keys", T.LongType()),
        T.StructField("duplicate_keys", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def _table_quality(df: DataFrame, name: str, key: list[str]) -> DataFrame:
    """Shape, NULL cells, NULL keys and surplus duplicate keys of one table
    in a single grouped aggregation: per-key partial counts are combined on
    the map side, then summed."""
    cols = df.columns
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    per_key = df.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    )
    null_cells = reduce(lambda a, b: a + b, [F.col(f"_n{i}") for i in range(len(cols))])
    stats = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(null_cells), F.lit(0)).cast("bigint").alias("null_cells"),
        F.coalesce(F.sum(F.when(any_null, F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count(F.lit(1)).cast("bigint").alias("_distinct"),
    )
    return stats.select(
        F.lit(name).alias("table_name"),
        F.lit(",".join(key)).alias("key_column"),
        "row_count",
        F.lit(len(cols)).cast("bigint").alias("column_count"),
        "null_cells",
        ratio_half_up(F.col("null_cells") * 100, F.col("row_count") * len(cols), 2)
        .cast(T.DecimalType(5, 2))
        .alias("null_cell_pct"),
        "null_keys",
        (F.col("row_count") - F.col("_distinct")).alias("duplicate_keys"),
    ).withColumn("status", verdict(F.col("null_keys"), F.col("duplicate_keys")))


def quality_report(
    spark: SparkSession, tables: Mapping[str, DataFrame | None], keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """One row per table: shape, NULL cells, NULL and duplicate keys, and a
    verdict; a missing table (``None``) FAILs with NULL counts.
    ``report_status`` is the worst verdict over all rows."""
    frames = []
    for name, df in tables.items():
        key = list(keys[name])
        if df is None:
            frames.append(
                spark.createDataFrame([(name, ",".join(key), None, None, None, None, None, None, FAIL)], QUALITY_SCHEMA)
            )
            continue
        frames.append(_table_quality(df, name, key))
    # One summary row per table: small enough to settle the overall verdict
    # on the driver.
    rows = _union(frames).collect()
    statuses = {r["status"] for r in rows}
    overall = FAIL if FAIL in statuses else WARN if WARN in statuses else PASS
    schema = T.StructType(QUALITY_SCHEMA.fields + [T.StructField("report_status", T.StringType())])
    return spark.createDataFrame([tuple(r) + (overall,) for r in rows], schema)


def quality_issues(report: DataFrame) -> DataFrame:
    """One row per problem found by :func:`quality_report`: a missing table,
    NULL keys, or duplicate keys, with a readable description."""
    missing = report.filter(F.col("row_count").isNull()).select(
        "table_name", F.lit(FAIL).alias("severity"), F.lit("table is missing").alias("issue")
    )
    nulls = report.filter(F.col("null_keys") > 0).select(
        "table_name",
        F.lit(FAIL).alias("severity"),
        F.format_string("%d rows with a NULL %s", F.col("null_keys"), F.col("key_column")).alias("issue"),
    )
    dups = report.filter(F.col("duplicate_keys") > 0).select(
        "table_name",
        F.lit(WARN).alias("severity"),
        F.format_string("%d surplus rows with a repeated %s", F.col("duplicate_keys"), F.col("key_column")).alias(
            "issue"
        ),
    )
    return missing.unionByName(nulls).unionByName(dups)


def with_run_status(checks: DataFrame, failed: bool = False) -> DataFrame:
    """Add ``run_status``: FAIL if a model failed, else WARN if any table is
    not PASS, else PASS.  ``checks`` has one row per checked table."""
    rows = checks.collect()
    overall = FAIL if failed else WARN if any(r["status"] != PASS for r in rows) else PASS
    schema = T.StructType(checks.schema.fields + [T.StructField("run_status", T.StringType())])
    return checks.sparkSession.createDataFrame([tuple(r) + (overall,) for r in rows], schema)


COUNT_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("floor", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def row_count_check(spark: SparkSession, counts: Mapping[str, int | None], floors: Mapping[str, int]) -> DataFrame:
    """PASS when a table's rows reach its floor, WARN below, ERROR when the
    table could not be read (count ``None``).  One row per floor."""
    rows = []
    for name, floor in floors.items():
        n = counts.get(name)
        status = ERROR if n is None else (PASS if n >= floor else WARN)
        rows.append((name, n, int(floor), status))
    return spark.createDataFrame(rows, COUNT_CHECK_SCHEMA)


def inventory(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count, column count and comma-joined column names per table."""
    frames = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).cast("bigint").alias("column_count"),
            F.lit(",".join(df.columns)).alias("column_names"),
        )
        for name, df in tables.items()
    ]
    return _union(frames)
