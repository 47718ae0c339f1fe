"""Customer marts over the good order lines: dimension, sales join and trailing-window counts.

Everything here is insensitive to repeated lines (distinct shipments, distinct orders, latest
attributes), so the jobs start from valid lines and never de-duplicate whole lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import marts as M
from strata.operators.content import as_content
from strata.operators.quality import valid_lines
from strata.operators.silver import mart_lines, with_order_day_parts
from strata.plans import sql_common as S
from strata.sources.tables import read_table

FIXED_AS_OF = "2018-12-30"


def _mart_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart_lines(valid_lines(as_content(read_table(spark, tables_dir, "order_lines"))))


def _sales_rows(lines: DataFrame) -> DataFrame:
    return with_order_day_parts(lines).select(*M.SALES_COLUMNS).distinct()


def customer_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer with the name, segment and country of the latest order."""
    return M.customer_dimension(_mart_lines(spark, tables_dir))


CUSTOMER_DIMENSION_SQL = S.CUSTOMER_DIMENSION


def sales_customer_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales row of a known customer with that customer's attributes.

    The dimension has one row per customer, so the join cannot multiply sales rows. Spark
    broadcasts the dimension when its measured size is small and otherwise sort-merge joins,
    with adaptive execution splitting a hot customer's partition.
    """
    lines = _mart_lines(spark, tables_dir)
    sales = _sales_rows(lines).where(F.col("customer_id").isNotNull())
    dim = M.customer_dimension(lines)
    return sales.join(dim, "customer_id", "inner").select(
        *M.SALES_COLUMNS, "customer_first_name", "customer_last_name", "customer_segment",
        "country")


SALES_CUSTOMER_JOIN_SQL = (
    "SELECT s.order_id, s.order_date, s.customer_id, s.shipment_date, s.shipment_mode, s.city, "
    "s.order_year, s.order_month, s.order_day, d.customer_first_name, d.customer_last_name, "
    f"d.customer_segment, d.country FROM ({S.SALES_ROWS}) s JOIN ({S.CUSTOMER_DIMENSION}) d "
    "ON s.customer_id = d.customer_id")


def latest_order_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The as-of date of the trailing metrics: the latest order date of a known customer."""
    return M.latest_order_date(_mart_lines(spark, tables_dir))


LATEST_ORDER_DATE_SQL = (f"SELECT max(order_date) AS as_of FROM ({S.MART_LINES}) m "
                         "WHERE customer_id IS NOT NULL")


def trailing_window_bounds(spark: SparkSession, tables_dir: str, as_of=None,
                           months=M.WINDOW_MONTHS) -> DataFrame:
    """Start and end of each trailing window and the distinct orders inside it."""
    lines = _mart_lines(spark, tables_dir).where(F.col("customer_id").isNotNull())
    # The newest line sets the date even if it lacks an order number; only then do such lines go.
    base = (M.with_as_of(lines.select("order_id", "order_date", "customer_id"), as_of)
            .where(F.col("order_id").isNotNull()))
    flags = [F.max(M.in_window(F.col("order_date"), F.col("as_of"), m).cast("int")).alias(f"w{m}")
             for m in months]
    per_order = base.groupBy("order_id").agg(*flags)
    totals = per_order.agg(*[F.coalesce(F.sum(f"w{m}"), F.lit(0)).alias(f"w{m}") for m in months])
    if as_of is None:
        as_of_col = M.latest_order_date(lines).scalar()
    else:
        as_of_col = F.lit(M.as_date(as_of))
    rows = [F.struct(F.lit(m).alias("months"), M.window_start(as_of_col, m).alias("window_start"),
                     as_of_col.alias("window_end"), F.col(f"w{m}").cast("bigint").alias("orders"))
            for m in months]
    return totals.select(F.inline(F.array(*rows)))


TRAILING_WINDOW_BOUNDS_SQL = " UNION ALL ".join(
    f"SELECT {m} AS months, CAST(a.as_of - INTERVAL {m} MONTH AS DATE) AS window_start, "
    f"a.as_of AS window_end, (SELECT count(DISTINCT order_id) FROM ({S.MART_LINES}) m "
    f"WHERE customer_id IS NOT NULL AND {S.in_window('order_date', 'a.as_of', m)}) AS orders "
    f"FROM ({LATEST_ORDER_DATE_SQL}) a" for m in M.WINDOW_MONTHS)


def customer_order_metrics_fixed_asof(spark: SparkSession, tables_dir: str,
                                      as_of: str = FIXED_AS_OF) -> DataFrame:
    """Distinct orders per customer in the 1, 6 and 12 months up to a fixed date, and ever."""
    return M.customer_order_counts(_mart_lines(spark, tables_dir), as_of=as_of)


def _order_counts_sql(as_of: str) -> str:
    wins = ", ".join(
        f"count(DISTINCT CASE WHEN {S.in_window('order_date', as_of, m)} THEN order_id END) "
        f"AS qty_orders_last_{m}m" for m in M.WINDOW_MONTHS)
    return wins + ", count(DISTINCT order_id) AS qty_orders_all_time"


CUSTOMER_ORDER_METRICS_FIXED_ASOF_SQL = (
    f"SELECT customer_id, {_order_counts_sql(repr(FIXED_AS_OF) + '::DATE')} "
    f"FROM ({S.MART_LINES}) m WHERE customer_id IS NOT NULL GROUP BY customer_id")


def customer_order_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders per customer in the trailing 1, 6 and 12 months up to the latest order
    date of any known customer, and over all time."""
    return M.customer_order_counts(_mart_lines(spark, tables_dir))


CUSTOMER_ORDER_METRICS_SQL = (
    f"SELECT customer_id, {_order_counts_sql('a.as_of')} FROM ({S.MART_LINES}) m, "
    f"({LATEST_ORDER_DATE_SQL}) a WHERE customer_id IS NOT NULL GROUP BY customer_id")


def customer_daily_metrics(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Sales-row counts per customer, city and order day within the trailing windows."""
    lines = _mart_lines(spark, tables_dir)
    return M.customer_daily_metrics(_sales_rows(lines), M.customer_dimension(lines), as_of)


CUSTOMER_DAILY_METRICS_SQL = (
    "SELECT d.customer_id, d.customer_first_name, d.customer_last_name, d.customer_segment, "
    "d.country, s.city, s.order_year, s.order_month, s.order_day, "
    + ", ".join(f"count(*) FILTER (WHERE {S.in_window('s.order_date', 'a.as_of', m)}) "
                f"AS qty_orders_last_{m}m" for m in M.WINDOW_MONTHS)
    + f", count(s.order_id) AS qty_orders_all_time FROM ({S.SALES_ROWS}) s "
    f"JOIN ({S.CUSTOMER_DIMENSION}) d ON s.customer_id = d.customer_id "
    f"CROSS JOIN (SELECT max(order_date) AS as_of FROM ({S.SALES_ROWS}) x "
    "WHERE customer_id IS NOT NULL) a "
    "GROUP BY ALL")


def customer_segment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each customer was first and last seen in each segment, and its orders there."""
    lines = _mart_lines(spark, tables_dir)
    seg = F.lower(F.trim(F.col("customer_segment")))
    rows = lines.where(F.col("customer_id").isNotNull()).withColumn("segment", seg) \
        .where(F.col("segment").isNotNull())
    return rows.groupBy("customer_id", "segment").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("orders"))


CUSTOMER_SEGMENT_HISTORY_SQL = (
    "SELECT customer_id, lower(trim(segment)) AS segment, min(order_date) AS first_order_date, "
    "max(order_date) AS last_order_date, count(DISTINCT order_id) AS orders "
    f"FROM ({S.MART_LINES}) m WHERE customer_id IS NOT NULL AND segment IS NOT NULL "
    "GROUP BY customer_id, lower(trim(segment))")


def customer_churn_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who ordered within the last 12 months but not within the last 6.

    One row each, with their orders in the 12 months and the date of the latest one.
    """
    lines = (_mart_lines(spark, tables_dir).where(F.col("customer_id").isNotNull())
             .select("customer_id", "order_id", "order_date"))
    orders = (M.with_as_of(lines).where("order_id IS NOT NULL AND order_date IS NOT NULL")
              .groupBy("customer_id", "order_id", "as_of")
              .agg(F.max("order_date").alias("order_date"),
                   F.max(M.in_window(F.col("order_date"), F.col("as_of"), 12)).alias("recent")))
    return (orders.groupBy("customer_id", "as_of")
            .agg(F.count_if("recent").alias("qty_orders_last_12m"),
                 F.max("order_date").alias("last_order_date"))
            .where((F.col("qty_orders_last_12m") > 0)
                   & (F.col("last_order_date") < M.window_start(F.col("as_of"), 6)))
            .drop("as_of"))


CUSTOMER_CHURN_FLAGS_SQL = (
    "SELECT customer_id, count(DISTINCT order_id) FILTER (WHERE "
    f"{S.in_window('order_date', 'a.as_of', 12)}) AS qty_orders_last_12m, "
    f"max(order_date) AS last_order_date FROM ({S.MART_LINES}) m, ({LATEST_ORDER_DATE_SQL}) a "
    "WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL "
    "GROUP BY customer_id, a.as_of HAVING qty_orders_last_12m > 0 "
    "AND max(order_date) < CAST(a.as_of - INTERVAL 6 MONTH AS DATE)")


def customer_activity_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing and all-time order counts of each customer on every date, past ones included.

    A customer's latest row up to a date holds the counts of that date, so reports of any day can
    be made again without a scan of the order lines.
    """
    return M.customer_activity(_mart_lines(spark, tables_dir))


# Every customer's counts on every day, of which the days with a change remain.
_COUNTS = [f"qty_orders_last_{m}m" for m in M.WINDOW_MONTHS]
CUSTOMER_ACTIVITY_OVER_TIME_SQL = (
    f"WITH o AS (SELECT DISTINCT customer_id, order_id, order_date FROM ({S.MART_LINES}) m WHERE "
    "customer_id IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL), "
    "d AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date) + INTERVAL 13 MONTH, "
    "INTERVAL 1 DAY)) AS DATE) AS day FROM o), "
    "w AS (SELECT customer_id, day, " + ", ".join(
        f"count(DISTINCT order_id) FILTER (WHERE {S.in_window('order_date', 'day', m)}) AS {c}"
        for m, c in zip(M.WINDOW_MONTHS, _COUNTS))
    + f" FROM o JOIN d ON {S.in_window('order_date', 'day', max(M.WINDOW_MONTHS))} GROUP BY ALL), "
    "f AS (SELECT customer_id, day, count(*) AS fresh FROM (SELECT customer_id, order_id, "
    "min(order_date) AS day FROM o GROUP BY ALL) x GROUP BY ALL), "
    "c AS (SELECT customer_id, day, " + ", ".join(f"coalesce({c}, 0) AS {c}" for c in _COUNTS)
    + ", CAST(sum(coalesce(fresh, 0)) OVER (PARTITION BY customer_id ORDER BY day) AS BIGINT) "
    "AS qty_orders_to_date FROM (SELECT DISTINCT customer_id FROM o) u CROSS JOIN d "
    "LEFT JOIN w USING (customer_id, day) LEFT JOIN f USING (customer_id, day)) "
    f"SELECT customer_id, day AS valid_from, {', '.join(_COUNTS)}, qty_orders_to_date FROM c QUALIFY "
    + " OR ".join(f"{c} <> lag({c}, 1, 0) OVER (PARTITION BY customer_id ORDER BY day)"
                  for c in (*_COUNTS, "qty_orders_to_date")))
