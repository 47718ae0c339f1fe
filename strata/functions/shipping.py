"""Shipping attributes: lead time, speed bucket and normalised ship mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds (inclusive, in days) of the express and standard buckets; above is slow.
SPEED_THRESHOLDS = (("express", 1), ("standard", 3))
SLOW_BUCKET = "slow"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def days_to_ship(order_date, ship_date) -> Column:
    """Ship date minus order date in days; null if either is null."""
    return F.datediff(_col(ship_date), _col(order_date))


def lead_time_columns(order_date, ship_date) -> dict[str, Column]:
    days = days_to_ship(order_date, ship_date)
    return {"days_to_ship": days,
            "same_day_shipping": days == 0,
            "is_negative_leadtime": days < 0}


def speed_bucket(days, thresholds=SPEED_THRESHOLDS, slow: str = SLOW_BUCKET) -> Column:
    """Bucket of a lead time: the first bucket whose bound it does not exceed, else ``slow``.

    Negative lead times fall in the first bucket; null stays null.
    """
    days = _col(days)
    expr = None
    for name, bound in thresholds:
        expr = (F.when(days <= bound, F.lit(name)) if expr is None
                else expr.when(days <= bound, F.lit(name)))
    return expr.when(days.isNotNull(), F.lit(slow))


def ship_mode_norm(c) -> Column:
    """Ship mode with edge spaces removed, lower-cased; inner spaces kept."""
    return F.lower(F.trim(_col(c)))
