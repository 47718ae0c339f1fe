"""Table loads over the order lines: overwrite, append, incremental, schema-evolving, audited.

Load runs are the monthly batches of ``landed_files``: a line belongs to the run of the file it
arrived in. Each run reads only its own lines: the run's file ids (a short list) are pushed
into the Parquet scan as a filter, so row groups of other runs are skipped by their statistics.
Every job writes into a fresh folder under the session's shared checkpoint folder and returns
the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions import validation as V
from strata.functions.calendar import date_partition_columns
from strata.functions.keys import content_key
from strata.operators import marts as M
from strata.operators.content import as_content, business_columns, distinct_contents
from strata.operators.quality import bad_contents, valid_lines
from strata.operators.schema import evolved_schema, normalized_header, schema_changes
from strata.operators.silver import silver_batch, silver_rows
from strata.plans import sql_common as S
from strata.plans.quality import SILVER_ORDER
from strata.sinks import meta
from strata.sinks.incremental import append_new, conform
from strata.sinks.key_filters import append_filtered
from strata.sinks.rewrite import MAX_ROWS_PER_FILE, Rewrites, compact, partition_files
from strata.sinks.workspace import new_workspace
from strata.sinks.writers import ORDER_DAY_PARTITIONS, write_partitioned
from strata.sources.tables import read_pinned, read_table

PARTS = ORDER_DAY_PARTITIONS
MONTHS = PARTS[:2]


def run_ids(files: DataFrame) -> list[int]:
    """The load runs, in order (one value per run, not per line)."""
    return sorted(run_files(files))


def run_files(files: DataFrame) -> dict[int, list[int]]:
    """File ids of each load run, from one pass over the file listing (not the lines)."""
    out: dict[int, list[int]] = {}
    for row in files.select("batch_id", "file_id").collect():
        out.setdefault(row.batch_id, []).append(row.file_id)
    return out


def lines_of_run(lines: DataFrame, files, run_id: int) -> DataFrame:
    """The lines of one load run, selected by a pushed-down filter on the run's file ids.

    ``files`` is the file listing or the mapping returned by :func:`run_files`.
    """
    by_run = files if isinstance(files, dict) else run_files(files)
    return lines.where(F.col("file_id").isin(by_run.get(run_id, [])))


def with_day_partitions(df: DataFrame) -> DataFrame:
    return df.withColumns(date_partition_columns(V.parse_date("order_date")))


def _inputs(spark, tables_dir):
    return read_table(spark, tables_dir, "order_lines"), read_table(spark, tables_dir, "landed_files")


def _day_counts(df: DataFrame, name: str = "rows") -> DataFrame:
    return df.groupBy(*PARTS).agg(F.count(F.lit(1)).alias(name))


def partitioned_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a whole day-partitioned table with all distinct contents; rows per partition."""
    path = new_workspace(spark, "overwrite")
    contents = with_day_partitions(distinct_contents(read_table(spark, tables_dir, "order_lines")))
    write_partitioned(contents, path, "overwrite", PARTS)
    return _day_counts(read_pinned(spark, path, contents.schema))


def _appended_runs(spark: SparkSession, tables_dir: str) -> tuple[str, StructType]:
    """Append each run's distinct contents to a new day-partitioned table: its path and schema."""
    path = new_workspace(spark, "append")
    lines, files = _inputs(spark, tables_dir)
    by_run = run_files(files)
    schema = None
    for run in sorted(by_run):
        batch = with_day_partitions(distinct_contents(lines_of_run(lines, by_run, run)))
        schema = batch.schema
        write_partitioned(batch, path, "append", PARTS)
    return path, schema


def partitioned_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run appends its own distinct contents to a day-partitioned table; rows per partition.

    Stored files are never rewritten; nothing checks what is already stored.
    """
    return _day_counts(read_pinned(spark, *_appended_runs(spark, tables_dir)))


def compact_order_days(spark: SparkSession, tables_dir: str,
                       max_rows_per_file: int = MAX_ROWS_PER_FILE) -> DataFrame:
    """Merge the small files that monthly appends left; rows and files per partition afterwards."""
    path, schema = _appended_runs(spark, tables_dir)
    compact(Rewrites(spark, new_workspace(spark, "rewrites")), path, schema, PARTS,
            max_rows_per_file)
    return partition_files(read_pinned(spark, path, schema), PARTS).drop("fullest")


def quarantine_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite the quarantine with every rejected content, partitioned by order day.

    The table is written twice to show that a rewrite leaves the same content.
    """
    path = new_workspace(spark, "quarantine")
    bad = with_day_partitions(bad_contents(read_table(spark, tables_dir, "order_lines")))
    write_partitioned(bad, path, "overwrite", PARTS)
    write_partitioned(bad, path, "overwrite", PARTS)
    return read_pinned(spark, path, bad.schema).select(*bad.columns)


def _load_keyed_runs(spark: SparkSession, tables_dir: str, path: str, append) -> DataFrame:
    """Load the runs in order with ``append(batch, schema, stored_schema)``; the table at the end.

    Partitions are order months: a run's lines are of few months, so only those are compared.
    """
    lines, files = _inputs(spark, tables_dir)
    by_run = run_files(files)
    stored = None
    for run in sorted(by_run):
        content = distinct_contents(lines_of_run(lines, by_run, run))
        batch = with_day_partitions(
            content.withColumn("nk", content_key(content.columns))
            .withColumn("first_run_id", F.lit(run).cast("bigint"))).drop("order_day")
        schema = batch.schema
        if append(batch, schema, stored) or stored is None:
            stored = schema
    return read_pinned(spark, path, stored).drop(*MONTHS)


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the runs in order into a keyed table, appending only contents not stored yet.

    The result carries ``first_run_id``, the run that first delivered each content.
    """
    path = new_workspace(spark, "incremental")
    return _load_keyed_runs(
        spark, tables_dir, path, lambda batch, schema, stored: append_new(
            spark, batch, path, schema, stored, partition_by=MONTHS, prune=True))


def keyed_load_with_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incremental load, reading stored keys only where a filter names a possible repeat.

    Most lines of a run are new, which small Bloom filters tell without the stored keys.
    """
    root = new_workspace(spark, "filtered")
    path = f"{root}/table"
    return _load_keyed_runs(
        spark, tables_dir, path, lambda batch, schema, stored: append_filtered(
            spark, batch, path, f"{root}/_filters", schema, stored, MONTHS))


def columns_by_run(files: DataFrame) -> dict[int, set[str]]:
    """Normalised column names of each run's files (one pass over the file listing)."""
    names = (files.where(F.col("header").isNotNull())
             .select("batch_id", F.explode(normalized_header()).alias("c")).distinct().collect())
    out: dict[int, set[str]] = {}
    for r in names:
        out.setdefault(r.batch_id, set()).add(r.c)
    return out


def schema_evolving_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs append their distinct contents with only their own columns; the stored schema
    grows as columns appear (Discount from a later run on) and is recorded on each write.
    Before that, the run's added columns are noted in a table of changes.

    Reading back under the recorded schema gives null for columns a run did not have.
    """
    root = new_workspace(spark, "evolving")
    path, log = f"{root}/table", f"{root}/_schemas"
    lines, files = _inputs(spark, tables_dir)
    order = business_columns(lines)
    by_run = run_files(files)
    columns = columns_by_run(files)
    for run in sorted(by_run):
        have = columns.get(run, set())
        cols = [c for c in order if c in have]
        if not cols:
            continue
        batch = (as_content(lines_of_run(lines, by_run, run)).select(*cols).distinct()
                 .withColumn("run_id", F.lit(run).cast("bigint")))
        stored = meta.recorded_schema(spark, log, "table")
        meta.record_changes(spark, f"{root}/_changes", "table", run,
                            schema_changes(stored, batch.schema))
        schema = evolved_schema(stored, batch.schema)
        meta.record_schema(spark, log, "table", run, schema)
        write_partitioned(conform(batch, schema), path, "append", ("run_id",))
    table = read_pinned(spark, path, meta.recorded_schema(spark, log, "table"))
    return table.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"),
                                       F.count("discount").alias("discount_filled"))


def write_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One audit row per silver write of the monthly runs, with the running total.

    Rows written are counted while writing (an observed metric), not by a second pass.
    """
    root = new_workspace(spark, "audited")
    path, audit = f"{root}/silver", f"{root}/_audit"
    lines, files = _inputs(spark, tables_dir)
    by_run = run_files(files)
    stored = None
    for run in sorted(by_run):
        batch, with_features = silver_batch(
            valid_lines(as_content(lines_of_run(lines, by_run, run))))
        schema = evolved_schema(stored, with_features(batch).schema)
        rows = append_new(spark, batch, path, schema, stored, partition_by=MONTHS, prune=True,
                          derive=with_features)
        if rows:
            mode = "overwrite" if stored is None else "append"
            meta.append_audit(spark, audit, path, "silver", mode, schema, run, rows)
            stored = schema
    log = meta.read_audit(spark, audit)
    total = F.sum("rows_written").over(Window.orderBy("run_id")
                                       .rowsBetween(Window.unboundedPreceding, 0))
    return log.select("run_id", "mode", "rows_written", total.alias("total_rows"),
                      "columns_written")


def _silver(spark, tables_dir) -> DataFrame:
    return silver_rows(valid_lines(as_content(read_table(spark, tables_dir, "order_lines"))))


SALES_PARTITIONS = ("order_year", "order_month", "order_day")


def load_gold_sales(spark: SparkSession, silver: DataFrame, path: str,
                    stored_schema=None) -> int:
    """Append the gold sales rows of ``silver`` whose key is not stored at ``path`` yet.

    The first load creates the table; loading the same rows again adds nothing, and loading
    rows in parts gives the same table as loading them at once.
    """
    sales = M.gold_sales(silver)
    return append_new(spark, sales, path, sales.schema, stored_schema,
                      partition_by=SALES_PARTITIONS)


def gold_sales_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the gold sales table from the silver rows of the order lines and read it back."""
    path = new_workspace(spark, "gold-sales")
    silver = _silver(spark, tables_dir)
    load_gold_sales(spark, silver, path)
    schema = M.gold_sales(silver).schema
    return read_pinned(spark, path, schema).select(*schema.names)


def gold_customers_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the gold customer table in full (unpartitioned) and read it back."""
    path = new_workspace(spark, "gold-customers")
    customers = M.gold_customers(_silver(spark, tables_dir))
    write_partitioned(customers, path, "overwrite", ())
    return read_pinned(spark, path, customers.schema)


_DAY_SQL = ("strftime({d}, '%Y') AS order_year, strftime({d}, '%m') AS order_month, "
            "strftime({d}, '%d') AS order_day")
_RUN_CONTENTS_SQL = (f"SELECT DISTINCT f.batch_id AS run_id, c.* EXCLUDE (row_id, file_id) "
                     f"FROM ({S.CONTENT_LINES}) c JOIN landed_files f USING (file_id)")

PARTITIONED_OVERWRITE_SQL = (
    "SELECT " + _DAY_SQL.format(d=S.date_of("order_date")) + ", count(*) AS rows "
    f"FROM (SELECT DISTINCT * FROM ({S.CONTENT}) c) d GROUP BY 1, 2, 3")
PARTITIONED_APPEND_SQL = (
    "SELECT " + _DAY_SQL.format(d=S.date_of("order_date")) + ", count(*) AS rows "
    f"FROM ({_RUN_CONTENTS_SQL}) d GROUP BY 1, 2, 3")
COMPACT_ORDER_DAYS_SQL = f"SELECT *, CAST(1 AS BIGINT) AS files FROM ({PARTITIONED_APPEND_SQL}) p"
QUARANTINE_WRITE_SQL = (
    "SELECT *, " + _DAY_SQL.format(d=S.date_of("order_date"))
    + f" FROM ({S.VALIDATE_BAD}) q")
INCREMENTAL_LOAD_SQL = (
    f"SELECT {S.BUSINESS_LIST}, {S.tagged_key(S.BUSINESS)} AS nk, min(run_id) AS first_run_id "
    f"FROM ({_RUN_CONTENTS_SQL}) r GROUP BY ALL")
SCHEMA_EVOLVING_APPEND_SQL = (
    f"SELECT run_id, count(*) AS rows, count(discount) AS discount_filled "
    f"FROM ({_RUN_CONTENTS_SQL}) r GROUP BY run_id")
_RUN_SILVER_SQL = (
    "SELECT DISTINCT f.batch_id AS run_id, order_id, " + S.date_of("order_date") + " AS order_date, "
    + S.date_of("ship_date") + " AS shipment_date, ship_mode, customer_id, customer_name, segment, "
    "country, city, state, postal_code, region, product_id, category, sub_category, product_name, "
    + S.amount_of("sales") + f" AS sales, discount FROM ({S.CONTENT_LINES}) c "
    f"JOIN landed_files f USING (file_id) WHERE NOT {S.BAD}")
WRITE_AUDIT_SQL = (
    "WITH first AS (SELECT min(run_id) AS run_id FROM (" + _RUN_SILVER_SQL + ") s "
    "GROUP BY order_id, order_date, shipment_date, ship_mode, customer_id, customer_name, "
    "segment, country, city, state, postal_code, region, product_id, category, sub_category, "
    "product_name, sales, discount), per_run AS (SELECT run_id, count(*) AS rows_written FROM first GROUP BY run_id) "
    "SELECT run_id, CASE WHEN run_id = (SELECT min(run_id) FROM per_run) THEN 'overwrite' "
    "ELSE 'append' END AS mode, rows_written, "
    "CAST(sum(rows_written) OVER (ORDER BY run_id) AS BIGINT) AS total_rows, "
    f"{len(SILVER_ORDER)} AS columns_written FROM per_run")
_SALES_KEY = S.tagged_key(M.SALES_COLUMNS)
GOLD_SALES_LOAD_SQL = (
    f"SELECT *, {_SALES_KEY} AS nk FROM (SELECT DISTINCT order_id, order_date, customer_id, "
    "shipment_date, shipment_mode, city, CAST(year(order_date) AS INTEGER) AS order_year, "
    "CAST(month(order_date) AS INTEGER) AS order_month, CAST(day(order_date) AS INTEGER) AS order_day "
    f"FROM ({S.TYPED_GOOD}) t) s")
_CUSTOMER_COLS = ("customer_id", "customer_first_name", "customer_last_name", "customer_segment",
                  "country", "qty_orders_last_1m", "qty_orders_last_6m", "qty_orders_last_12m",
                  "qty_orders_all_time")
GOLD_CUSTOMERS_REFRESH_SQL = (
    f"WITH t AS (SELECT * FROM ({S.TYPED_GOOD}) x WHERE customer_id IS NOT NULL), "
    "a AS (SELECT max(order_date) AS as_of FROM t), "
    "d AS (SELECT customer_id, " + S.first_name("customer_name") + " AS customer_first_name, "
    + S.last_name("customer_name") + " AS customer_last_name, customer_segment, country FROM "
    "(SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC NULLS LAST, "
    "order_id DESC NULLS LAST, customer_segment DESC NULLS LAST, country DESC NULLS LAST, "
    "customer_name DESC NULLS LAST) AS rn FROM t) r WHERE rn = 1), "
    "c AS (SELECT customer_id, " + ", ".join(
        f"count(DISTINCT CASE WHEN {S.in_window('order_date', 'a.as_of', m)} THEN order_id END) "
        f"AS qty_orders_last_{m}m" for m in M.WINDOW_MONTHS)
    + ", count(DISTINCT order_id) AS qty_orders_all_time FROM t, a GROUP BY customer_id) "
    f"SELECT *, {S.tagged_key(_CUSTOMER_COLS)} AS nk FROM (SELECT d.customer_id, "
    "d.customer_first_name, d.customer_last_name, d.customer_segment, d.country, "
    "c.qty_orders_last_1m, c.qty_orders_last_6m, c.qty_orders_last_12m, c.qty_orders_all_time "
    "FROM d JOIN c USING (customer_id)) g")
