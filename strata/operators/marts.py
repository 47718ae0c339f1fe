"""Gold marts: sales rows, the customer dimension and trailing-window order counts.

Trailing windows: a date is inside the N-month window when
``as_of - N calendar months <= date <= as_of``, both ends inclusive. Month ends clamp, so
one month before 31 March is 28 (or 29) February.

All per-customer work is aggregated in two partial-aggregating stages (customer x order, then
customer), so an account holding a large share of all lines never funnels its raw lines through
one task. Only the history of counts has a window by customer, over one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.keys import content_key
from strata.functions.text import name_part_columns
from strata.operators.content import grouped_rows

SALES_COLUMNS = ("order_id", "order_date", "customer_id", "shipment_date", "shipment_mode",
                 "city", "order_year", "order_month", "order_day")
CUSTOMER_ATTRIBUTES = ("customer_first_name", "customer_last_name", "customer_segment",
                       "country")
WINDOW_MONTHS = (1, 6, 12)


def sales_rows(silver: DataFrame) -> DataFrame:
    """Distinct shipments of orders: the nine sales columns, nulls equal."""
    return grouped_rows(silver.select(*SALES_COLUMNS))


def gold_sales(silver: DataFrame) -> DataFrame:
    """Sales rows with ``nk``, the key of the nine values."""
    return with_sales_key(sales_rows(silver))


def with_sales_key(sales: DataFrame) -> DataFrame:
    return sales.withColumn("nk", content_key(list(SALES_COLUMNS)))


def latest_order_date(rows: DataFrame, date_col: str = "order_date",
                      customer_col: str = "customer_id") -> DataFrame:
    """One row, ``as_of``: the greatest date among rows with a customer (null if none)."""
    return (rows.where(F.col(customer_col).isNotNull())
            .agg(F.max(date_col).alias("as_of")))


def as_date(value) -> dt.date:
    """A date given as ``datetime.date`` or ISO text."""
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def window_start(as_of: Column, months: int) -> Column:
    return F.add_months(as_of, -months)


def in_window(date: Column, as_of: Column, months: int) -> Column:
    """True when ``date`` lies in the trailing ``months`` window ending at ``as_of``."""
    return date.between(window_start(as_of, months), as_of)


def with_as_of(rows: DataFrame, as_of=None, date_col: str = "order_date",
               customer_col: str = "customer_id") -> DataFrame:
    """Attach the as-of date as column ``as_of``.

    A given date becomes a literal that Catalyst folds into the window bounds. Otherwise the
    latest order date is a scalar subquery: a global aggregate whose single value every task
    reads, with no join.
    """
    if as_of is not None:
        return rows.withColumn("as_of", F.lit(as_date(as_of)))
    latest = latest_order_date(rows, date_col, customer_col)
    return rows.withColumn("as_of", latest.scalar())


def customer_dimension(rows: DataFrame, name_col: str = "customer_name",
                       segment_col: str = "customer_segment") -> DataFrame:
    """One row per non-null customer with the attributes of the latest order.

    Latest means greatest ``order_date`` (null lowest), then greatest ``order_id``, then the
    greatest segment, country and name. ``max`` over a struct is a partial aggregate.
    """
    latest = F.max(F.struct(F.col("order_date"), F.col("order_id"),
                            F.col(segment_col).alias("customer_segment"), F.col("country"),
                            F.col(name_col).alias("customer_name"))).alias("l")
    dim = rows.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(latest)
    parts = name_part_columns("l.customer_name")
    return dim.select("customer_id",
                      parts["customer_first_name"].alias("customer_first_name"),
                      parts["customer_last_name"].alias("customer_last_name"),
                      F.col("l.customer_segment").alias("customer_segment"),
                      F.col("l.country").alias("country"))


def customer_order_counts(rows: DataFrame, as_of=None, months=WINDOW_MONTHS) -> DataFrame:
    """Distinct orders per customer in each trailing window and over all time.

    One row per non-null customer. An order counts in a window when any of its lines has an
    order date in it; all-time counts every non-null order, null dates included.
    """
    base = rows.where(F.col("customer_id").isNotNull()).select("customer_id", "order_id",
                                                               "order_date")
    base = with_as_of(base, as_of)
    flags = [F.max(in_window(F.col("order_date"), F.col("as_of"), m).cast("int"))
             .alias(f"w{m}") for m in months]
    per_order = base.groupBy("customer_id", "order_id").agg(*flags)
    has_order = F.col("order_id").isNotNull()
    counts = [F.coalesce(F.sum(F.when(has_order, F.col(f"w{m}"))), F.lit(0)).cast("bigint")
              .alias(f"qty_orders_last_{m}m") for m in months]
    return per_order.groupBy("customer_id").agg(
        *counts, F.count("order_id").alias("qty_orders_all_time"))


def window_exit(date: Column, months: int) -> Column:
    """The first day on which ``date`` has left the trailing ``months`` window.

    Its window starts on the day after ``date`` or, if the later month lacks that day of the month,
    with the month after.
    """
    following = F.date_add(date, 1)
    later = F.add_months(following, months)
    return F.when(F.day(later) == F.day(following), later).otherwise(F.date_add(later, 1))


def customer_activity(rows: DataFrame, months=WINDOW_MONTHS) -> DataFrame:
    """Each customer's trailing order counts for every date, as one row per date of change.

    An order enters the windows on its date and leaves each one when the date expires, so the
    counts are running sums of entries less exits: one pass serves all dates. The changes of a
    day are summed first, so the running sum of a customer sees at most one row per calendar day,
    however many lines there are. Rows lacking customer, order or date don't count.
    """
    dates = (rows.select("customer_id", "order_id", "order_date").dropna()
             .groupBy("customer_id", "order_id")
             .agg(F.array_sort(F.collect_set("order_date")).alias("dates"))
             .select("customer_id", "dates", F.posexplode("dates").alias("at", "entry"))
             # Of several dates of an order, each counts until the next one takes over.
             .withColumn("next_entry", F.get("dates", F.col("at") + 1)))
    counts = [f"qty_orders_last_{m}m" for m in months]

    def change(day: Column, **by: Column | int) -> Column:
        return F.struct(day.alias("valid_from"), *[
            F.lit(by.get(c, 0)).alias(c) for c in (*counts, "qty_orders_to_date")])

    first = F.when(F.col("at") == 0, 1).otherwise(0)
    entry = change(F.col("entry"), **dict.fromkeys(counts, 1), qty_orders_to_date=first)
    exits = [change(F.least(window_exit(F.col("entry"), m), F.col("next_entry")), **{c: -1})
             for m, c in zip(months, counts)]
    counts.append("qty_orders_to_date")
    changes = (dates.select("customer_id", F.inline(F.array(entry, *exits)))
               .groupBy("customer_id", "valid_from").agg(*[F.sum(c).alias(c) for c in counts])
               .where(" OR ".join(f"{c} <> 0" for c in counts)))
    so_far = Window.partitionBy("customer_id").orderBy("valid_from").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return changes.select("customer_id", "valid_from",
                          *[F.sum(c).over(so_far).alias(c) for c in counts])


def customer_daily_metrics(sales: DataFrame, customers: DataFrame, as_of=None,
                           months=WINDOW_MONTHS) -> DataFrame:
    """Sales-row counts per customer, city and order day inside each trailing window.

    Rows are counted per (customer, city, day) first; the customer attributes are attached
    afterwards, so the join sees aggregated rows rather than raw sales rows.
    """
    base = with_as_of(sales.where(F.col("customer_id").isNotNull()), as_of)
    keys = ["customer_id", "city", "order_year", "order_month", "order_day"]
    counts = [F.count_if(F.coalesce(in_window(F.col("order_date"), F.col("as_of"), m),
                                    F.lit(False))).alias(f"qty_orders_last_{m}m")
              for m in months]
    per_day = base.groupBy(*keys).agg(*counts, F.count("order_id").alias("qty_orders_all_time"))
    joined = per_day.join(customers, "customer_id", "inner")
    return joined.select("customer_id", *CUSTOMER_ATTRIBUTES, "city", "order_year",
                         "order_month", "order_day",
                         *[f"qty_orders_last_{m}m" for m in months], "qty_orders_all_time")


def gold_customers(silver: DataFrame, as_of=None, months=WINDOW_MONTHS) -> DataFrame:
    """The gold customer table: latest attributes, window counts and the row key ``nk``.

    One two-stage aggregation computes both halves: per (customer, order) the window flags and
    the order's latest attributes, then per customer the flag sums and the overall latest
    attributes. The lines are scanned and shuffled once and no join is needed.
    """
    rows = with_as_of(silver.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "order_id", "order_date", "customer_segment", "country",
        "customer_name"), as_of)
    latest = F.struct(F.col("order_date"), F.col("order_id"), F.col("customer_segment"),
                      F.col("country"), F.col("customer_name"))
    flags = [F.max(in_window(F.col("order_date"), F.col("as_of"), m).cast("int")).alias(f"w{m}")
             for m in months]
    per_order = rows.groupBy("customer_id", "order_id").agg(*flags, F.max(latest).alias("l"))
    has_order = F.col("order_id").isNotNull()
    counts = [F.coalesce(F.sum(F.when(has_order, F.col(f"w{m}"))), F.lit(0)).cast("bigint")
              .alias(f"qty_orders_last_{m}m") for m in months]
    per_customer = per_order.groupBy("customer_id").agg(
        *counts, F.count("order_id").alias("qty_orders_all_time"), F.max("l").alias("l"))
    parts = name_part_columns("l.customer_name")
    cols = ["customer_id", *CUSTOMER_ATTRIBUTES,
            *[f"qty_orders_last_{m}m" for m in months], "qty_orders_all_time"]
    out = per_customer.select(
        "customer_id", parts["customer_first_name"].alias("customer_first_name"),
        parts["customer_last_name"].alias("customer_last_name"),
        F.col("l.customer_segment").alias("customer_segment"), F.col("l.country").alias("country"),
        *[f"qty_orders_last_{m}m" for m in months], "qty_orders_all_time")
    return out.withColumn("nk", content_key(cols))
