"""Validation and typing of the raw text fields of an order line.

Three outcomes exist for each validated field:

* missing - null, empty or only space characters; never a failure,
* valid   - the text parses under the strict rule of the field,
* invalid - anything else; the line goes to the quarantine.

Dates are valid only when the text matches the pattern exactly, digit for digit, and names a
real calendar day (``31/02/2017`` is invalid). Amounts are valid when, with edge spaces removed,
they are a plain decimal number with optional sign, fraction and exponent that the amount's type
can hold; ``1e20`` is beyond ``decimal(18,4)`` and so invalid.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = "dd/MM/yyyy"
AMOUNT_TYPE = "decimal(18,4)"
# A plain decimal number: optional sign, digits with optional fraction, optional exponent.
AMOUNT_REGEX = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# The validated fields of an order line, in the order failures are reported.
DATE_FIELDS = ("order_date", "ship_date")
AMOUNT_FIELDS = ("sales",)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_pattern_regex(pattern: str) -> str:
    """Regular expression accepting exactly the shape of a datetime pattern.

    Each run of pattern letters becomes that many digits and every other character must match
    literally, so ``dd/MM/yyyy`` accepts ``05/03/2017`` but not ``5/3/2017`` or `` 05/03/2017``.
    """
    parts = []
    for run in re.finditer(r"([A-Za-z])\1*|[^A-Za-z]", pattern):
        text = run.group(0)
        parts.append(f"[0-9]{{{len(text)}}}" if text[0].isalpha() else re.escape(text))
    return "^" + "".join(parts) + r"\z"


def is_missing(c: str | Column) -> Column:
    """True for null, empty or all-space text (a tab is content). Never null."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def parse_date(c: str | Column, pattern: str = DATE_PATTERN) -> Column:
    """The date named by text of exactly ``pattern``'s shape, else null."""
    c = _col(c)
    return F.when(c.rlike(strict_pattern_regex(pattern)), F.try_to_date(c, pattern))


def parse_amount(c: str | Column, amount_type: str = AMOUNT_TYPE) -> Column:
    """The exact amount of a plain decimal text (edge spaces ignored), else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(AMOUNT_REGEX), t.try_cast(amount_type))


def fits(c: str | Column, type_name: str) -> Column:
    """True if a text is missing, or a plain decimal number that ``type_name`` holds exactly.

    ``type_name`` is a whole-number or decimal type. Nothing is rounded: ``12.50`` fits
    ``decimal(4,1)``, ``12.55`` doesn't. Never null.
    """
    scale = re.search(r",\s*(\d+)\)$", type_name)
    t = F.trim(_col(c))
    digits = F.regexp_replace(F.regexp_extract(t, r"^[+-]?([0-9.]+)", 1), r"\.", "")
    significant = F.length(F.rtrim(digits, F.lit("0")))
    fraction = F.length(F.regexp_extract(t, r"\.([0-9]+)", 1))
    exponent = F.coalesce(F.nullif(F.regexp_extract(t, "[eE](.*)", 1), F.lit(""))
                          .try_cast("bigint"), F.lit(0))
    decimals = fraction - (F.length(digits) - significant) - exponent
    exact = (significant == 0) | (decimals <= int(scale[1] if scale else 0))
    return is_missing(c) | (t.rlike(AMOUNT_REGEX) & exact
                            & as_number(c, type_name).isNotNull())


def as_number(c: str | Column, type_name: str) -> Column:
    """The number in a text that fits ``type_name``, else null or a rounded one."""
    t = F.trim(_col(c))
    wide = t.try_cast("decimal(38,0)") if "decimal" not in type_name else t
    return wide.try_cast(type_name)


def date_status(c: str | Column, pattern: str = DATE_PATTERN) -> Column:
    """'missing', 'valid' or 'invalid' for a date text."""
    return (F.when(is_missing(c), F.lit("missing"))
            .when(parse_date(c, pattern).isNotNull(), F.lit("valid"))
            .otherwise(F.lit("invalid")))


def amount_status(c: str | Column, amount_type: str = AMOUNT_TYPE) -> Column:
    """'missing', 'valid' or 'invalid' for an amount text."""
    return (F.when(is_missing(c), F.lit("missing"))
            .when(parse_amount(c, amount_type).isNotNull(), F.lit("valid"))
            .otherwise(F.lit("invalid")))


def date_invalid(c: str | Column, pattern: str = DATE_PATTERN) -> Column:
    """True when a date text is present but does not parse. Never null."""
    return ~is_missing(c) & parse_date(c, pattern).isNull()


def amount_invalid(c: str | Column, amount_type: str = AMOUNT_TYPE) -> Column:
    """True when an amount text is present but does not parse. Never null."""
    return ~is_missing(c) & parse_amount(c, amount_type).isNull()


def failed_columns(date_fields=DATE_FIELDS, amount_fields=AMOUNT_FIELDS,
                   pattern: str = DATE_PATTERN, amount_type: str = AMOUNT_TYPE) -> Column:
    """Array of the names of the invalid fields, dates first, in the order given."""
    checks = [F.when(date_invalid(f, pattern), F.lit(f)) for f in date_fields]
    checks += [F.when(amount_invalid(f, amount_type), F.lit(f)) for f in amount_fields]
    return F.array_compact(F.array(*checks))


def is_bad(date_fields=DATE_FIELDS, amount_fields=AMOUNT_FIELDS,
           pattern: str = DATE_PATTERN, amount_type: str = AMOUNT_TYPE) -> Column:
    """True when any validated field is invalid. Never null."""
    cond = F.lit(False)
    for f in date_fields:
        cond = cond | date_invalid(f, pattern)
    for f in amount_fields:
        cond = cond | amount_invalid(f, amount_type)
    return cond
