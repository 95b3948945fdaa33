"""Readers for raw extracts.

Extracts are either Parquet files named ``<table>.parquet`` in a folder or
headered CSV files.  Both readers can attach :data:`POSITION`, the row's
place in its extract, for steps that must keep the first row of a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.operators.cleaning import POSITION
from ordertide.schemas import RAW_SCHEMAS

# Whole field values read as missing, as pandas' CSV reader does by default.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


FORMATS = ("parquet", "csv")


def extract_path(folder: str, table: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{table}.{fmt}"


def with_position(df: DataFrame) -> DataFrame:
    """Attach the row's place in its file as (file path, row index).  Must be
    applied directly to a file scan."""
    return df.withColumn(
        POSITION,
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")),
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def extract_format(spark: SparkSession, folder: str, table: str) -> str | None:
    """'parquet' or 'csv', whichever extract of ``table`` exists (Parquet
    first), or None."""
    for fmt in FORMATS:
        if _exists(spark, extract_path(folder, table, fmt)):
            return fmt
    return None


def read_extract(
    spark: SparkSession, folder: str, table: str, position: bool = False, multiline: bool = True
) -> DataFrame:
    """Read the extract ``table`` from ``folder``: ``<table>.parquet``, or
    else ``<table>.csv`` with the columns of its header and their declared
    types.  ``multiline=False`` lets Spark split a CSV file between tasks;
    fields must then hold no line breaks."""
    fmt = extract_format(spark, folder, table) or "parquet"
    if fmt == "csv":
        path = extract_path(folder, table, "csv")
        schema = declared_schema(_text_reader(spark, multiline).csv(path).columns, table)
        return read_csv_extract(spark, path, schema, multiline, position=position)
    df = spark.read.parquet(extract_path(folder, table))
    return with_position(df) if position else df


def extract_exists(spark: SparkSession, folder: str, table: str) -> bool:
    return extract_format(spark, folder, table) is not None


def list_extracts(spark: SparkSession, folder: str, prefix: str = "raw_") -> list[str]:
    """Names of the extracts (Parquet or CSV) in ``folder`` starting with
    ``prefix``."""
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(conf)
    names = set()
    for st in fs.listStatus(p):
        n = st.getPath().getName()
        for fmt in FORMATS:
            if n.startswith(prefix) and n.endswith(f".{fmt}"):
                names.add(n[: -len(fmt) - 1])
    return sorted(names)


def _null_tokens(df: DataFrame, tokens: tuple[str, ...]) -> DataFrame:
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name != POSITION]
    return df.withColumns({c: F.when(~F.col(c).isin(*tokens), F.col(c)) for c in cols}) if cols else df


CORRUPT = "_corrupt_record"


def _csv_rows(spark: SparkSession, path: str, schema: T.StructType, multiline: bool) -> DataFrame:
    """Every field of ``schema`` as text, and CORRUPT with the raw line where
    it does not have as many fields as the header."""
    names = [*(f.name for f in schema.fields), CORRUPT]
    text_schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    return _text_reader(spark, multiline).schema(text_schema).option("columnNameOfCorruptRecord", CORRUPT).csv(path)


def count_malformed(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = True) -> int:
    """Rows of a headered CSV with more or fewer fields than ``schema``.  This
    is a scan of its own: a count taken along the way of another job grows
    when lost tasks run again."""
    rows = _csv_rows(spark, path, schema, multiline)
    # All columns are read, since a line is only checked for those that are.
    return rows.select(CORRUPT, F.hash(*(f.name for f in schema.fields)).alias("_read")).agg(F.count_if(F.col(CORRUPT).isNotNull()), F.max("_read")).first()[0]


def read_csv_extract(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    multiline: bool = True,
    tokens: tuple[str, ...] = MISSING_TOKENS,
    position: bool = False,
) -> DataFrame:
    """Read a headered CSV with quoted fields, doubled quotes and line
    breaks inside quotes, into ``schema``.  Missing-value tokens become
    NULL; :func:`count_malformed` tells how many rows are malformed.

    A multi-line file cannot be split between tasks; callers reading large
    files without line breaks inside fields should pass ``multiline=False``.
    """
    raw = _csv_rows(spark, path, schema, multiline)
    if position:
        raw = with_position(raw)
    typed = _null_tokens(raw.drop(CORRUPT), tokens)
    return typed.select(
        *[
            (F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).try_cast(f.dataType)).alias(
                f.name
            )
            for f in schema.fields
        ],
        *([POSITION] if position else []),
    )


def _text_reader(spark: SparkSession, multiline: bool):
    return (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("quote", '"')
        .option("mode", "PERMISSIVE")
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def declared_schema(columns: list[str], table: str) -> T.StructType:
    """Types for a headered extract of ``table``: as declared for its raw
    columns, and text for every other one.  They never depend on the values,
    so keys keep their leading zeros and money is always parsed alike."""
    declared = {f.name: f.dataType for f in RAW_SCHEMAS.get(table, T.StructType([])).fields}
    return T.StructType([T.StructField(c, declared.get(c.strip().lower(), T.StringType()), True) for c in columns])


def write_csv_extract(df: DataFrame, path: str) -> None:
    """Write rows as a headered CSV extract: text fields with quotes,
    separators or line breaks quoted with inner quotes doubled, empty text
    as ``""``, NULL as an empty unquoted field, white space kept."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quoteAll", False)
        .option("escape", '"')
        .option("quote", '"')
        .option("nullValue", None)
        .option("emptyValue", '""')
        .option("escapeQuotes", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
