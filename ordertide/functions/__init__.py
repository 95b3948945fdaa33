"""Column expressions used by the cleaning operators and the models."""

from ordertide.functions.business import (
    calendar_columns,
    delivery_days,
    delivery_status,
    item_total,
    payment_segment,
    review_sentiment,
)
from ordertide.functions.numeric import mean_half_up, ratio_half_up, to_cents
from ordertide.functions.parse import parse_decimal, parse_timestamp
from ordertide.functions.text import WHITESPACE, normalize_key, strip_ws

__all__ = [
    "WHITESPACE",
    "calendar_columns",
    "delivery_days",
    "delivery_status",
    "item_total",
    "mean_half_up",
    "normalize_key",
    "parse_decimal",
    "parse_timestamp",
    "payment_segment",
    "ratio_half_up",
    "review_sentiment",
    "strip_ws",
    "to_cents",
]
