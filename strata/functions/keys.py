"""Content keys: SHA-256 digests that identify a row's content.

``content_key`` is the default. Columns are taken in name order and each non-null value is
encoded as ``name=length:value``; encodings are joined with ``|``. The length prefix makes the
encoding unambiguous, so ``('a', null, 'b')`` and ``('a', 'b', null)`` get different keys, the
key does not depend on column order, and adding a column that is null everywhere leaves every
existing key unchanged.

``legacy_key`` reproduces the older formula kept for comparison with existing tables: the
non-null values in the given order joined by ``||``. It skips nulls together with their
separator, so different contents can share a key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_key(cols: list[str]) -> Column:
    """Hex SHA-256 of the tagged encoding of ``cols`` (values cast to text)."""
    parts = []
    for name in sorted(cols):
        v = F.col(name).cast("string")
        parts.append(F.when(v.isNotNull(),
                            F.concat(F.lit(name + "="), F.length(v).cast("string"), F.lit(":"), v)))
    return F.sha2(F.concat_ws("|", *parts), 256)


def legacy_key(cols: list[str]) -> Column:
    """Hex SHA-256 of the non-null values of ``cols``, in order, joined by ``||``."""
    return F.sha2(F.concat_ws("||", *[F.col(c).cast("string") for c in cols]), 256)
