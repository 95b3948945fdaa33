"""Lenient parsers: text that is not in an accepted form becomes NULL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.functions.text import strip_ws

# Accepted timestamp text: a date, optionally followed by a space or 'T' and
# hours, minutes and seconds.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"

# Accepted number text: an optional sign, digits and at most one decimal point.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def parse_timestamp(c: Column) -> Column:
    """Text to TIMESTAMP_NTZ.  Impossible dates (Feb 30) and other forms,
    day-first ones included, give NULL instead of an error."""
    s = strip_ws(c.cast("string"))
    return F.when(s.rlike(TIMESTAMP_TEXT), s.try_cast(T.TimestampNTZType()))


def parse_decimal(c: Column, precision: int = 18, scale: int = 2) -> Column:
    """Text to DECIMAL(precision, scale).  '12,50', 'NaN', 'NA', exponent
    forms and empty text give NULL."""
    s = strip_ws(c.cast("string"))
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast(T.DecimalType(precision, scale)))


def timestamp_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal of a naive datetime.  Built from text, so no
    time zone (the Python process's or the session's) can shift it."""
    return F.lit(value.isoformat(sep=" ")).cast(T.TimestampNTZType())


def parse_long(c: Column) -> Column:
    """Text to BIGINT through an exact decimal, so '7' and '7.0' agree and
    '7.5' is NULL rather than truncated."""
    d = parse_decimal(c, 38, 10)
    return F.when(d == F.floor(d), d.try_cast(T.LongType()))
