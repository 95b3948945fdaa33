"""Business definitions shared by the models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def item_total(price: Column, freight: Column) -> Column:
    """Price plus freight; NULL if either is NULL."""
    return price + freight


def delivery_days(purchased: Column, delivered: Column, estimated: Column) -> tuple[Column, Column]:
    """Calendar days from purchase to delivery, and from delivery to the
    estimate (positive means early).  Only the date parts count, so 23:59 to
    00:01 the next day is one day."""
    return (
        F.datediff(delivered.cast("date"), purchased.cast("date")).cast("bigint"),
        F.datediff(estimated.cast("date"), delivered.cast("date")).cast("bigint"),
    )


def delivery_status(delivered: Column, estimated: Column) -> Column:
    """'on_time' when delivered at or before the estimate, 'not_delivered'
    without a delivery time, otherwise 'late' -- which includes deliveries
    with no estimate, and deliveries late by hours on the estimated day."""
    return (
        F.when(delivered <= estimated, F.lit("on_time"))
        .when(delivered.isNull(), F.lit("not_delivered"))
        .otherwise(F.lit("late"))
    )


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Purchase date, year and 'YYYY-MM' month of a timestamp."""
    return {
        "order_date": ts.cast("date"),
        "order_year": F.year(ts).cast("bigint"),
        "order_month": F.date_format(ts, "yyyy-MM"),
    }


def payment_segment(max_installments: Column) -> Column:
    """'full_payment' for one installment, 'short_emi' up to six (zero
    included), otherwise 'long_emi' -- which includes orders with no payment."""
    return (
        F.when(max_installments == 1, F.lit("full_payment"))
        .when(max_installments <= 6, F.lit("short_emi"))
        .otherwise(F.lit("long_emi"))
    )


def review_sentiment(avg_score: Column) -> Column:
    """'positive' from 4, 'neutral' from 3, otherwise 'negative' -- which
    includes orders with no review."""
    return (
        F.when(avg_score >= 4, F.lit("positive"))
        .when(avg_score >= 3, F.lit("neutral"))
        .otherwise(F.lit("negative"))
    )
