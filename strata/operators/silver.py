"""Silver rows: typed, de-duplicated and enriched good order lines.

Typing parses the two dates and the amount, and renames ``ship_date``, ``ship_mode`` and
``segment`` to ``shipment_date``, ``shipment_mode`` and ``customer_segment``. Rows are made
distinct on the typed values *before* the features are added (the features are functions of
those values), so the shuffle carries the narrow row. The silver key hashes the typed business
values only, never lineage or load time, so rebuilding bronze does not change it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import validation as V
from strata.functions.calendar import calendar_columns
from strata.functions.keys import content_key
from strata.functions.shipping import lead_time_columns, ship_mode_norm, speed_bucket
from strata.functions.text import city_country, name_part_columns
from strata.operators.content import grouped_rows

# Raw name -> silver name of the renamed fields.
SILVER_RENAMES = {"ship_date": "shipment_date", "ship_mode": "shipment_mode",
                  "segment": "customer_segment"}
# Columns that describe a load, not the line; they never enter silver content.
LINEAGE_COLUMNS = ("nk", "order_year", "order_month", "order_day", "file_path",
                   "execution_datetime", "row_id", "file_id")


def typed_lines(lines: DataFrame, pattern: str = V.DATE_PATTERN,
                amount_type: str = V.AMOUNT_TYPE, lineage=LINEAGE_COLUMNS) -> DataFrame:
    """Parse dates and amounts and apply the silver names; other columns pass through."""
    out = []
    for c in lines.columns:
        if c in lineage:
            continue
        name = SILVER_RENAMES.get(c, c)
        if c in V.DATE_FIELDS:
            out.append(V.parse_date(c, pattern).alias(name))
        elif c in V.AMOUNT_FIELDS:
            out.append(V.parse_amount(c, amount_type).alias(name))
        else:
            out.append(F.col(c).alias(name))
    return lines.select(*out)


def sales_features(typed: DataFrame, order_col: str = "order_date",
                   ship_col: str = "shipment_date", ship_mode_col: str = "shipment_mode",
                   name_col: str = "customer_name", city_col: str = "city",
                   country_col: str = "country") -> DataFrame:
    """Add calendar, shipping, name and location features in one projection.

    Name, ship mode and location features are skipped when their input column is absent.
    """
    return typed.select("*", *feature_columns(typed.columns, order_col, ship_col, ship_mode_col,
                                              name_col, city_col, country_col))


def feature_columns(columns: list[str], order_col: str = "order_date",
                    ship_col: str = "shipment_date", ship_mode_col: str = "shipment_mode",
                    name_col: str = "customer_name", city_col: str = "city",
                    country_col: str = "country") -> list[Column]:
    """The features of typed lines that have these ``columns``."""
    feats = {}
    feats.update(calendar_columns(order_col, "order_"))
    feats.update(calendar_columns(ship_col, "ship_"))
    lead = lead_time_columns(order_col, ship_col)
    feats.update(lead)
    feats["ship_speed_bucket"] = speed_bucket(lead["days_to_ship"])
    if ship_mode_col in columns:
        feats["ship_mode_norm"] = ship_mode_norm(ship_mode_col)
    if name_col in columns:
        feats.update(name_part_columns(name_col))
    if city_col in columns and country_col in columns:
        feats["city_country"] = city_country(city_col, country_col)
    return [e.alias(n) for n, e in feats.items()]


def silver_rows(good_lines: DataFrame, pattern: str = V.DATE_PATTERN,
                amount_type: str = V.AMOUNT_TYPE) -> DataFrame:
    """Distinct typed good lines with features and the silver key ``nk``.

    ``good_lines`` may repeat: the single distinct on the typed values removes repeats too.
    """
    typed = grouped_rows(typed_lines(good_lines, pattern, amount_type))
    return typed.select(*_silver_columns(typed.columns))


def _silver_columns(business: list[str]) -> list[Column]:
    return [*map(F.col, business), *feature_columns(business), content_key(business).alias("nk")]


def silver_batch(good_lines: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """The rows of :func:`silver_rows` for a load, and a function that adds features and key.

    Without these, rows have only the typed values and their order day: all that has to be moved.
    """
    typed = grouped_rows(typed_lines(good_lines))
    columns = _silver_columns(typed.columns)
    return with_order_day_parts(typed), lambda rows: rows.select(*columns)


def mart_lines(valid: DataFrame, pattern: str = V.DATE_PATTERN) -> DataFrame:
    """Valid lines with parsed dates and the silver names the marts use (repeats kept)."""
    return valid.select(
        "order_id", "customer_id", "customer_name", F.col("segment").alias("customer_segment"),
        "country", "city", F.col("ship_mode").alias("shipment_mode"),
        V.parse_date("order_date", pattern).alias("order_date"),
        V.parse_date("ship_date", pattern).alias("shipment_date"))


def with_order_day_parts(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Integer ``order_year``, ``order_month``, ``order_day`` of a date column."""
    d = F.col(date_col)
    return df.withColumns({"order_year": F.year(d), "order_month": F.month(d),
                           "order_day": F.dayofmonth(d)})
