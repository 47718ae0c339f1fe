"""Calendar attributes of a date column (all null when the date is null)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Attribute suffixes in output order.
CALENDAR_SUFFIXES = ("year", "quarter", "month", "day", "weekofyear", "day_of_week_num",
                     "day_of_week", "yyyymm", "is_workday", "is_month_start", "is_month_end")


def calendar_columns(d: str | Column, prefix: str) -> dict[str, Column]:
    """The eleven calendar attributes of ``d`` named ``prefix + suffix``.

    ``weekofyear`` is the ISO-8601 week, ``day_of_week_num`` runs from Sunday = 1 to
    Saturday = 7, ``is_workday`` is Monday to Friday without holidays and ``yyyymm`` is text
    such as ``2018-12``.
    """
    d = F.col(d) if isinstance(d, str) else d
    dow = F.dayofweek(d)
    exprs = {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "weekofyear": F.weekofyear(d),
        "day_of_week_num": dow,
        "day_of_week": F.date_format(d, "EEEE"),
        "yyyymm": F.date_format(d, "yyyy-MM"),
        "is_workday": dow.between(2, 6),
        "is_month_start": F.dayofmonth(d) == 1,
        "is_month_end": d == F.last_day(d),
    }
    return {prefix + s: exprs[s] for s in CALENDAR_SUFFIXES}


def date_partition_columns(d: str | Column, prefix: str = "order_") -> dict[str, Column]:
    """Zero-padded text partition values ``yyyy``, ``MM``, ``dd`` of a date; null with it."""
    d = F.col(d) if isinstance(d, str) else d
    return {prefix + "year": F.date_format(d, "yyyy"),
            prefix + "month": F.date_format(d, "MM"),
            prefix + "day": F.date_format(d, "dd")}
