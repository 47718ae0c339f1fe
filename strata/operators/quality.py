"""Validation of order lines: split lines into good and bad without dropping any.

A line is bad when a validated field holds text that does not parse; missing values are never
failures. Good and bad are disjoint, and together they are all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import validation as V
from strata.operators.content import TECHNICAL_COLUMNS, as_content, grouped_rows


def _present(df: DataFrame, fields) -> tuple:
    """The fields that exist in ``df``; an absent field cannot fail."""
    return tuple(f for f in fields if f in df.columns)


def with_failed_columns(df: DataFrame, date_fields=V.DATE_FIELDS, amount_fields=V.AMOUNT_FIELDS,
                        pattern: str = V.DATE_PATTERN, amount_type: str = V.AMOUNT_TYPE,
                        name: str = "failed_columns") -> DataFrame:
    """Add the array of invalid field names (dates first, in the order listed)."""
    dates, amounts = _present(df, date_fields), _present(df, amount_fields)
    return df.withColumn(name, V.failed_columns(dates, amounts, pattern, amount_type))


def valid_lines(df: DataFrame, date_fields=V.DATE_FIELDS, amount_fields=V.AMOUNT_FIELDS,
                pattern: str = V.DATE_PATTERN, amount_type: str = V.AMOUNT_TYPE) -> DataFrame:
    """Lines with no invalid field, repeats kept.

    Validity depends only on a line's content, so aggregates that ignore repeats (distinct
    counts, minimum, maximum) can run on these lines and skip the wide de-duplication shuffle.
    """
    dates, amounts = _present(df, date_fields), _present(df, amount_fields)
    return df.where(~V.is_bad(dates, amounts, pattern, amount_type))


def good_contents(lines: DataFrame, technical=TECHNICAL_COLUMNS, **rules) -> DataFrame:
    """Distinct contents with no invalid field (empty text as null)."""
    return grouped_rows(valid_lines(as_content(lines, technical), **rules))


def bad_contents(lines: DataFrame, technical=TECHNICAL_COLUMNS, dedup: bool = True,
                 **rules) -> DataFrame:
    """Contents (or, with ``dedup=False``, lines) with an invalid field, plus ``failed_columns``."""
    content = as_content(lines, technical)
    flagged = with_failed_columns(content, **rules)
    bad = flagged.where(F.size("failed_columns") > 0)
    return bad.distinct() if dedup else bad


def split_good_bad(contents: DataFrame, **rules) -> tuple[DataFrame, DataFrame]:
    """Split rows into (good rows, bad rows with ``failed_columns``) from one projection."""
    flagged = with_failed_columns(contents, **rules)
    good = flagged.where(F.size("failed_columns") == 0).drop("failed_columns")
    bad = flagged.where(F.size("failed_columns") > 0)
    return good, bad
