"""Content keys of order lines: stable keys, the legacy key and its collisions, duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.keys import content_key, legacy_key
from strata.operators.content import as_content, content_copies, distinct_contents
from strata.plans import sql_common as S
from strata.sources.tables import read_table


def with_natural_key(contents: DataFrame, name: str = "nk") -> DataFrame:
    return contents.withColumn(name, content_key(contents.columns))


def natural_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct content with its stable content key ``nk``."""
    return with_natural_key(distinct_contents(read_table(spark, tables_dir, "order_lines")))


def _tagged_sql(cols) -> str:
    parts = ", ".join(f"CASE WHEN {c} IS NOT NULL THEN '{c}=' || length({c}) || ':' || {c} END"
                      for c in sorted(cols))
    return f"sha256(concat_ws('|', {parts}))"


NATURAL_KEY_SQL = (f"SELECT {S.BUSINESS_LIST}, {_tagged_sql(S.BUSINESS)} AS nk "
                   f"FROM (SELECT DISTINCT * FROM ({S.CONTENT}) c) d")


def natural_key_reference_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct content with the legacy key (non-null values joined by ``||``)."""
    contents = distinct_contents(read_table(spark, tables_dir, "order_lines"))
    return contents.withColumn("nk", legacy_key(contents.columns))


NATURAL_KEY_REFERENCE_ENCODING_SQL = (
    f"SELECT {S.BUSINESS_LIST}, sha256(concat_ws('||', {S.BUSINESS_LIST})) AS nk "
    f"FROM (SELECT DISTINCT * FROM ({S.CONTENT}) c) d")


def key_collision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy keys shared by different contents, with the contents and lines behind them."""
    lines = as_content(read_table(spark, tables_dir, "order_lines"))
    # Digests stand for the contents, so no line is moved as a whole.
    copies = (lines.select(F.unhex(legacy_key(lines.columns)).alias("key"),
                           F.unhex(content_key(lines.columns)).alias("content"))
              .groupBy("key", "content").agg(F.count(F.lit(1)).alias("copies")))
    return (copies.groupBy("key").agg(F.count(F.lit(1)).alias("contents"),
                                      F.sum("copies").alias("lines"))
            .where(F.col("contents") >= 2)
            .select(F.lower(F.hex("key")).alias("nk"), "contents", "lines"))


KEY_COLLISION_REPORT_SQL = (
    f"SELECT sha256(concat_ws('||', {S.BUSINESS_LIST})) AS nk, count(*) AS contents, "
    f"CAST(sum(copies) AS BIGINT) AS lines FROM (SELECT {S.BUSINESS_LIST}, count(*) AS copies "
    f"FROM ({S.CONTENT}) c GROUP BY ALL) d GROUP BY 1 HAVING count(*) >= 2")


def dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct business content with the number of lines carrying it."""
    return content_copies(read_table(spark, tables_dir, "order_lines"))


DEDUP_LINES_SQL = (f"SELECT {S.BUSINESS_LIST}, count(*) AS copies FROM ({S.CONTENT}) c "
                   "GROUP BY ALL")

