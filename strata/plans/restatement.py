"""Monthly sales restated: silver rows that a re-exported file has replaced no longer count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.keys import content_key
from strata.operators.content import as_content
from strata.operators.manifest import newest_versions
from strata.operators.quality import valid_lines
from strata.operators.silver import typed_lines
from strata.plans import sql_common as S
from strata.sources.tables import read_table

SUM = "decimal(28,4)"


def restated_sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact sales per order month over all silver rows, and over the current ones only.

    A row is current while the newest version of any path delivers it. Only the rows' keys, dates
    and amounts are shuffled, after copies within a task have met.
    """
    lines, files = (read_table(spark, tables_dir, name) for name in ("order_lines", "landed_files"))
    newest = newest_versions(files.select("path", "batch_id", "file_id")).select(
        "file_id", F.lit(True).alias("newest"))
    # The file of a line is no part of its content, but travels with it to here.
    valid = valid_lines(as_content(lines, keep=("file_id",))).join(newest, "file_id", "left")
    marked = typed_lines(valid.drop("file_id"))
    business = [c for c in marked.columns if c != "newest"]
    rows = marked.groupBy(content_key(business).alias("nk")).agg(
        F.first("order_date").alias("order_date"), F.first("sales").alias("sales"),
        F.max(F.col("newest").isNotNull()).alias("current"))

    def total(amount):
        return F.coalesce(F.sum(amount), F.lit(0)).cast(SUM)

    return (rows.groupBy(F.date_format("order_date", "yyyy-MM").alias("order_yyyymm"))
            .agg(total(F.col("sales")).alias("stored_sales"),
                 total(F.when(F.col("current"), F.col("sales"))).alias("current_sales"),
                 F.count_if(~F.col("current")).alias("replaced_rows")))


_TYPED = S.SILVER_BUSINESS
RESTATED_SALES_BY_MONTH_SQL = (
    "WITH n AS (SELECT file_id FROM (SELECT file_id, row_number() OVER (PARTITION BY path ORDER BY "
    "batch_id DESC, file_id DESC) AS rn FROM landed_files) v WHERE rn = 1), "
    f"g AS (SELECT * FROM ({S.CONTENT_LINES}) c WHERE NOT {S.BAD}), "
    f"s AS (SELECT order_id, {S.date_of('order_date')} AS order_date, {S.date_of('ship_date')} AS "
    "shipment_date, ship_mode, customer_id, customer_name, segment, country, city, state, "
    "postal_code, region, product_id, category, sub_category, product_name, "
    f"{S.amount_of('sales')} AS sales, discount, bool_or(file_id IN (SELECT file_id FROM n)) AS "
    "is_current FROM (SELECT * FROM g) x GROUP BY ALL) "
    "SELECT strftime(order_date, '%Y-%m') AS order_yyyymm, "
    "CAST(coalesce(sum(sales), 0) AS DECIMAL(28,4)) AS stored_sales, "
    "CAST(coalesce(sum(sales) FILTER (is_current), 0) AS DECIMAL(28,4)) AS current_sales, "
    "count(*) FILTER (NOT is_current) AS replaced_rows FROM s GROUP BY 1")
