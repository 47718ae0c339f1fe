"""Business content of order lines.

The content of a line is every column except the technical ones (the export's row number and
the file it came in). Empty text counts as null; any other text is kept exactly, so case,
spacing and Unicode form still tell contents apart. Nulls compare equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.functions.keys import content_key

# Columns describing where a line was exported, not what it says.
TECHNICAL_COLUMNS = ("row_id", "file_id")
# Between the texts of a row that is packed into one, and before either sign within a text.
SEPARATOR, ESCAPE = "\x1f", "\x1e"
# The business columns of an order line, in export order.
ORDER_LINE_COLUMNS = ("order_id", "order_date", "ship_date", "ship_mode", "customer_id",
                      "customer_name", "segment", "country", "city", "state", "postal_code",
                      "region", "product_id", "category", "sub_category", "product_name",
                      "sales", "discount")


def business_columns(df: DataFrame, technical=TECHNICAL_COLUMNS) -> list[str]:
    return [c for c in df.columns if c not in technical]


def empty_as_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replace empty text by null in the given (default: all) string columns."""
    cols = set(df.columns if cols is None else cols)
    return df.select(*[
        F.nullif(F.col(f.name), F.lit("")).alias(f.name)
        if f.name in cols and isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields])


def as_content(df: DataFrame, technical=TECHNICAL_COLUMNS, keep: tuple = ()) -> DataFrame:
    """Business columns with empty text as null, plus any ``keep`` columns untouched."""
    cols = business_columns(df, technical + tuple(keep))
    return empty_as_null(df.select(*cols, *keep), cols)


def _packed(name: str) -> Column:
    """A text without separators; null becomes an empty text, an empty text a lone escape."""
    text = F.replace(F.replace(name, F.lit(ESCAPE), F.lit(ESCAPE + "0")),
                     F.lit(SEPARATOR), F.lit(ESCAPE + "1"))
    return F.when(F.col(name) == "", ESCAPE).otherwise(F.coalesce(text, F.lit("")))


def _unpacked(part: Column) -> Column:
    text = F.replace(F.replace(part, F.lit(ESCAPE + "1"), F.lit(SEPARATOR)),
                     F.lit(ESCAPE + "0"), F.lit(ESCAPE))
    return F.when(part == ESCAPE, "").when(part != "", text)


def grouped_rows(df: DataFrame, *counts: Column, beside: tuple = ()) -> DataFrame:
    """Each distinct row once, with aggregates over its copies.

    Columns named in ``beside`` are only for the aggregates: they don't tell rows apart.

    The texts are joined to one while rows are grouped: a row of many short texts takes less than
    half the memory then, and less of the shuffle.
    """
    columns = [c for c in df.columns if c not in beside]
    texts = [f.name for f in df.schema.fields
             if isinstance(f.dataType, StringType) and f.name in columns]
    if len(texts) < 2:
        return df.groupBy(*columns).agg(*counts) if counts else df.select(*columns).distinct()
    others = [c for c in columns if c not in texts]
    keys = [*others, "_texts"]
    packed = df.select(*others, F.concat_ws(SEPARATOR, *map(_packed, texts)).alias("_texts"), *beside)
    rows = packed.groupBy(*keys).agg(*counts) if counts else packed.select(*keys).distinct()
    parts = rows.withColumn("_texts", F.split("_texts", SEPARATOR, -1))
    return parts.select(*[_unpacked(F.col("_texts")[texts.index(c)]).alias(c) if c in texts
                          else F.col(c) for c in columns],
                        *[c for c in rows.columns if c not in keys])


def once_per_content(contents: DataFrame, *values: Column | str) -> DataFrame:
    """``values`` of each distinct content, one row per content.

    A digest tells contents apart, so only it and the values are moved, not whole lines.
    """
    digest = F.unhex(content_key(contents.columns)).alias("_content")
    return contents.select(digest, *values).distinct().drop("_content")


def distinct_contents(df: DataFrame, technical=TECHNICAL_COLUMNS) -> DataFrame:
    """One row per distinct content.

    Spark aggregates partially before the shuffle, so a content repeated many times costs one
    row per map task, not one per copy.
    """
    return grouped_rows(as_content(df, technical))


def content_copies(df: DataFrame, technical=TECHNICAL_COLUMNS, name: str = "copies") -> DataFrame:
    """One row per distinct content with the number of lines carrying it."""
    return grouped_rows(as_content(df, technical), F.count(F.lit(1)).alias(name))
