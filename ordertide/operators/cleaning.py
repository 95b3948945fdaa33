"""Cleaning steps for raw extracts.

Each step is a ``DataFrame -> DataFrame`` function, so the chains below are
plain ``DataFrame.transform`` calls that Catalyst fuses into one narrow
stage, apart from the single shuffle that duplicate removal needs.

A column named :data:`POSITION` may ride along to remember where a row sat
in its extract.  The steps never treat it as data: it is ignored when
deciding whether a row is empty or a repeat, and a repeat keeps the
earliest position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.functions.parse import parse_decimal, parse_long, parse_timestamp
from ordertide.functions.text import normalize_key, strip_ws
from ordertide.schemas import DEFAULT_KEYS, declared_types

# Hidden column holding a row's place in its extract: (file, row index).
POSITION = "_extract_pos"

# Name fragments that mark undeclared columns as timestamps or money.
TIMESTAMP_NAME_HINTS = ("date", "timestamp")
MONEY_NAME_HINTS = ("price", "value", "amount", "payment")


class ColumnCollision(ValueError):
    """Two column names became equal after standardization."""


def _data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != POSITION]


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.name != POSITION and isinstance(f.dataType, T.StringType)]


def standardize_columns(df: DataFrame) -> DataFrame:
    """Strip surrounding white space from column names and lower-case them.
    Raises :class:`ColumnCollision` if two names become equal."""
    names = [c if c == POSITION else c.strip().lower() for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ColumnCollision(f"columns {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return df.toDF(*names)


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which every column is NULL.  Empty text is a value."""
    cols = _data_columns(df)
    if not cols:
        return df
    return df.na.drop(how="all", subset=cols)


def drop_duplicates_by_bucket(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """:func:`drop_duplicate_rows` whose one shuffle also brings the rows of each
    bucket together, as a table in ``buckets`` by the cleaned ``key`` needs it."""
    cleaned = F.nullif(normalize_key(F.col(key)), F.lit(""))
    return df.withColumn("_bucket", F.pmod(F.hash(cleaned), F.lit(buckets))).repartition(buckets, "_bucket").dropDuplicates().drop("_bucket")


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one row of each set of identical rows (NULL equals NULL).

    Map-side partial aggregation collapses repeats before the shuffle, so a
    value repeated in a third of all rows costs no more than any other."""
    cols = _data_columns(df)
    if POSITION not in df.columns:
        return df.dropDuplicates()
    return df.groupBy(*cols).agg(F.min(POSITION).alias(POSITION))


def normalize_keys(df: DataFrame, keys: Iterable[str] = DEFAULT_KEYS) -> DataFrame:
    """Strip and upper-case whichever key columns exist.  NULL stays NULL;
    a key of only white space becomes empty text."""
    present = [k for k in keys if k in df.columns]
    if not present:
        return df
    return df.withColumns({k: normalize_key(F.col(k)) for k in present})


def empty_to_null(df: DataFrame) -> DataFrame:
    """Turn exactly empty text into NULL in every text column; white space
    stays as it is."""
    cols = _string_columns(df)
    if not cols:
        return df
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in cols})


def _timestamp_columns(df: DataFrame) -> list[str]:
    declared = declared_types()
    out = []
    for c in _data_columns(df):
        t = declared.get(c)
        if isinstance(t, T.TimestampNTZType) or (t is None and any(h in c for h in TIMESTAMP_NAME_HINTS)):
            out.append(c)
    return out


def _money_columns(df: DataFrame) -> list[str]:
    declared = declared_types()
    out = []
    for c in _data_columns(df):
        t = declared.get(c)
        if isinstance(t, T.DecimalType) or (t is None and any(h in c for h in MONEY_NAME_HINTS)):
            out.append(c)
    return out


def coerce_timestamps(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Parse timestamp columns: the declared ones, and undeclared columns
    whose names hold 'date' or 'timestamp'.  Invalid text becomes NULL."""
    cols = list(columns) if columns is not None else _timestamp_columns(df)
    types = dict(df.dtypes)
    todo = {c: parse_timestamp(F.col(c)) for c in cols if c in types and types[c] == "string"}
    return df.withColumns(todo) if todo else df


def coerce_numerics(
    df: DataFrame, columns: Sequence[str] | None = None, precision: int = 18, scale: int = 2
) -> DataFrame:
    """Parse money columns into DECIMAL(precision, scale): the declared ones,
    and undeclared columns whose names hold 'price', 'value', 'amount' or
    'payment'.  Declared text and integer columns keep their types; integer
    columns that arrive as text are parsed exactly."""
    cols = list(columns) if columns is not None else _money_columns(df)
    types = dict(df.dtypes)
    todo = {c: parse_decimal(F.col(c), precision, scale) for c in cols if c in types and types[c] == "string"}
    declared = declared_types()
    for c in _data_columns(df):
        if isinstance(declared.get(c), T.LongType) and types.get(c) == "string":
            todo[c] = parse_long(F.col(c))
    return df.withColumns(todo) if todo else df


def trim_truncate_strings(df: DataFrame, max_len: int = 255) -> DataFrame:
    """Strip every text column and keep its first ``max_len`` characters
    (code points).  NULL stays NULL; only-space text becomes empty text."""
    cols = _string_columns(df)
    if not cols:
        return df
    return df.withColumns({c: F.substring(strip_ws(F.col(c)), 1, max_len) for c in cols})


def conform(df: DataFrame, schema: T.StructType | None) -> DataFrame:
    """Order the declared columns first, with their declared types; extra
    columns follow unchanged."""
    if schema is None:
        return df
    declared = [f for f in schema.fields if f.name in df.columns]
    rest = [c for c in df.columns if c not in {f.name for f in declared}]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared], *rest)


def clean_staging(df: DataFrame, schema: T.StructType | None = None, unrepeated: Callable[[DataFrame], DataFrame] = drop_duplicate_rows) -> DataFrame:
    """The staging cleanup: names, empty rows, repeats, keys, empty text,
    timestamps, money -- in that order.  Repeats are removed before keys
    are normalized, so rows differing only in key case or padding both
    survive, now identical.  ``unrepeated`` is how repeats are removed."""
    return (
        df.transform(standardize_columns)
        .transform(drop_empty_rows)
        .transform(unrepeated)
        .transform(normalize_keys)
        .transform(empty_to_null)
        .transform(coerce_timestamps)
        .transform(coerce_numerics)
        .transform(lambda d: conform(d, schema))
    )


def clean_incremental(
    df: DataFrame, schema: T.StructType | None = None, max_len: int = 255, unrepeated: Callable[[DataFrame], DataFrame] = drop_duplicate_rows
) -> DataFrame:
    """The incremental loader's cleanup: names, empty rows, empty text,
    repeats, keys, timestamps, money, then every text column stripped and
    cut to ``max_len`` characters.  ``unrepeated`` is how repeats are removed."""
    return (
        df.transform(standardize_columns)
        .transform(drop_empty_rows)
        .transform(empty_to_null)
        .transform(unrepeated)
        .transform(normalize_keys)
        .transform(coerce_timestamps)
        .transform(coerce_numerics)
        .transform(lambda d: trim_truncate_strings(d, max_len))
        .transform(lambda d: conform(d, schema))
    )
