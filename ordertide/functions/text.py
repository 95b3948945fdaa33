"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of text: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\x0b"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (not only spaces); NULL stays NULL."""
    return F.btrim(c, F.lit(WHITESPACE))


def normalize_key(c: Column) -> Column:
    """Key as text, stripped and upper-cased; NULL stays NULL."""
    return F.upper(strip_ws(c.cast("string")))
