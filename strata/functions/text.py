"""Text helpers: customer name parts, location label and header names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def name_part_columns(name) -> dict[str, Column]:
    """First and last token of a name split on space runs after trimming, and raw length.

    The last name is null for one-token names; both are null for null or blank names. The
    length counts code points of the untrimmed text, so composed and decomposed accents differ.
    """
    raw = _col(name)
    trimmed = F.trim(raw)
    tokens = F.split(trimmed, " +")
    present = trimmed != F.lit("")
    return {
        "customer_first_name": F.when(present, F.element_at(tokens, 1)),
        "customer_last_name": F.when(present & (F.size(tokens) >= 2), F.element_at(tokens, -1)),
        "customer_name_len": F.length(raw),
    }


def city_country(city, country) -> Column:
    """``'city, country'`` of the non-null parts; one part stands alone; ``''`` when both null."""
    return F.concat_ws(", ", _col(city), _col(country))


def normalize_name(name: str) -> str:
    """Lower-case a header field and turn each space or hyphen into ``_``; nothing else."""
    return re.sub(r"[ -]", "_", name.lower())


def normalize_name_col(c) -> Column:
    """Column form of :func:`normalize_name`."""
    return F.regexp_replace(F.lower(_col(c)), "[ -]", "_")
