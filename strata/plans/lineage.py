"""File lineage: landed files, the manifest, headers and schemas, and where contents came from.

``landed_files`` lists every landed file version (path, run, size, time, header); a path
re-exported later gets a new version. Lines know their file version through ``file_id``.
Per-content work is keyed by the 64-character content key, so shuffles carry the key instead
of the whole line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import validation as V
from strata.functions.calendar import date_partition_columns
from strata.functions.keys import content_key
from strata.operators import manifest as MF
from strata.operators import schema as SC
from strata.operators.content import as_content, business_columns, empty_as_null
from strata.plans import sql_common as S
from strata.plans.quality import runs_of_lines
from strata.sources.tables import read_table

# Order month of load run 1; run n loads the lines of the n-th month from it.
FIRST_RUN_MONTH = (2015, 1)


def _files(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "landed_files")


def _keyed_lines(spark, tables_dir, keep=("file_id",)) -> DataFrame:
    """Content lines with ``nk`` and the listed technical columns."""
    content = as_content(read_table(spark, tables_dir, "order_lines"), keep=keep)
    return content.withColumn("nk", content_key(business_columns(content, keep)))


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The files in the landing folder: newest version of each path with size and time."""
    newest = MF.newest_versions(_files(spark, tables_dir))
    return newest.select("path", "size_bytes", "modified", "batch_id")


FILE_INVENTORY_SQL = ("SELECT path, arg_max(size_bytes, (batch_id, file_id)) AS size_bytes, "
                      "arg_max(modified, (batch_id, file_id)) AS modified, max(batch_id) AS batch_id "
                      "FROM landed_files GROUP BY path")


def file_change_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, changed, pending or unchanged status of each landed file, and whether to read it."""
    inventory = file_inventory(spark, tables_dir)
    state = MF.manifest_state(read_table(spark, tables_dir, "file_manifest"))
    return MF.classify_files(inventory, state).select("path", "status", "to_read")


_STATE_SQL = ("SELECT path, arg_max(size_bytes, (run_id, data_written)) AS size_bytes, "
              "arg_max(modified, (run_id, data_written)) AS modified, "
              "arg_max(data_written, (run_id, data_written)) AS data_written, max(run_id) AS run_id "
              "FROM file_manifest GROUP BY path")
_STATUS_SQL = (
    f"SELECT i.path, i.size_bytes, i.modified, CASE WHEN m.path IS NULL THEN 'new' "
    "WHEN i.size_bytes IS DISTINCT FROM m.size_bytes OR i.modified IS DISTINCT FROM m.modified "
    "THEN 'changed' WHEN NOT m.data_written THEN 'pending' ELSE 'unchanged' END AS status "
    f"FROM ({FILE_INVENTORY_SQL}) i LEFT JOIN ({_STATE_SQL}) m ON i.path = m.path")
FILE_CHANGE_DETECT_SQL = f"SELECT path, status, status <> 'unchanged' AS to_read FROM ({_STATUS_SQL}) s"


def manifest_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest state after the next run records the files it reads.

    The new entries are appended to the existing ones and the state is taken over the union,
    so the stored manifest is never rewritten; applying the same run twice changes nothing.
    """
    entries = read_table(spark, tables_dir, "file_manifest")
    next_run = entries.agg(F.max("run_id") + 1).scalar()
    inventory = file_inventory(spark, tables_dir)
    to_read = MF.classify_files(inventory, MF.manifest_state(entries)).where("to_read")
    appended = entries.select(*MF.MANIFEST_COLUMNS).unionByName(
        MF.written_entries(to_read, next_run))
    return MF.manifest_state(appended)


MANIFEST_UPSERT_SQL = (
    f"WITH s AS ({_STATUS_SQL}), nxt AS (SELECT max(run_id) + 1 AS r FROM file_manifest), "
    f"st AS ({_STATE_SQL}) "
    "SELECT s.path, s.size_bytes, s.modified, true AS data_written, nxt.r AS run_id FROM s, nxt "
    "WHERE s.status <> 'unchanged' UNION ALL SELECT st.* FROM st WHERE st.path NOT IN "
    "(SELECT path FROM s WHERE status <> 'unchanged')")


def header_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed file's header fields normalised to snake case, with collisions flagged."""
    return SC.header_fields(_files(spark, tables_dir))


_NORM = "regexp_replace(lower(h), '[ -]', '_', 'g')"
HEADER_NORMALIZE_SQL = (
    f"SELECT file_id, CAST(pos AS INTEGER) AS position, h AS header, {_NORM} AS column_name, "
    f"count(*) OVER (PARTITION BY file_id, {_NORM}) > 1 AS collides FROM "
    "(SELECT file_id, unnest(header) AS h, unnest(generate_series(1, len(header))) AS pos "
    "FROM landed_files WHERE header IS NOT NULL) x")


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the columns that appear for the first time or vanish from its files."""
    return SC.schema_drift(_files(spark, tables_dir))


_RUN_COLUMNS_SQL = (f"SELECT DISTINCT batch_id AS run_id, {_NORM} AS column_name FROM "
                    "(SELECT batch_id, unnest(header) AS h FROM landed_files "
                    f"WHERE header IS NOT NULL) x WHERE {_NORM} <> 'row_id'")
SCHEMA_DRIFT_REPORT_SQL = (
    f"WITH rc AS ({_RUN_COLUMNS_SQL}), runs AS (SELECT DISTINCT batch_id AS run_id FROM landed_files), "
    "fs AS (SELECT column_name, min(run_id) AS first_run FROM rc GROUP BY 1) "
    "SELECT first_run AS run_id, column_name, 'added' AS change FROM fs "
    "WHERE first_run > (SELECT min(run_id) FROM runs) UNION ALL "
    "SELECT r.run_id, fs.column_name, 'removed' FROM runs r JOIN fs ON r.run_id > fs.first_run "
    "WHERE NOT EXISTS (SELECT 1 FROM rc WHERE rc.run_id = r.run_id AND rc.column_name = fs.column_name)")


def schema_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored schema's columns after each run: every column seen so far, never dropped."""
    return SC.schema_history(_files(spark, tables_dir))


SCHEMA_HISTORY_SQL = (
    f"WITH rc AS ({_RUN_COLUMNS_SQL}), runs AS (SELECT DISTINCT batch_id AS run_id FROM landed_files) "
    "SELECT r.run_id, coalesce(list_sort(list_distinct(list(rc.column_name) FILTER "
    "(WHERE rc.column_name IS NOT NULL))), []) AS column_names, "
    "CAST(count(DISTINCT rc.column_name) AS INTEGER) AS column_count "
    "FROM runs r LEFT JOIN rc ON rc.run_id <= r.run_id GROUP BY r.run_id")


def file_lineage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed CSV file: its lines, its distinct contents and the contents it delivered first."""
    files = _files(spark, tables_dir).where(F.col("header").isNotNull()) \
        .select("file_id", "path", "batch_id")
    per_file = (_keyed_lines(spark, tables_dir).groupBy("file_id", "nk")
                .agg(F.count(F.lit(1)).alias("n")))
    counts = per_file.groupBy("file_id").agg(F.sum("n").alias("lines"),
                                              F.count(F.lit(1)).alias("distinct_contents"))
    first = (per_file.join(files.select("file_id", "batch_id"), "file_id", "inner")
             .groupBy("nk").agg(F.min(F.struct("batch_id", "file_id")).alias("f"))
             .groupBy(F.col("f.file_id").alias("file_id"))
             .agg(F.count(F.lit(1)).alias("first_contents")))
    out = files.join(counts, "file_id", "left").join(first, "file_id", "left")
    return out.select("file_id", "path", "batch_id",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("lines", "distinct_contents", "first_contents")])


_CONTENT_LINES_WITH_RUN = (f"SELECT c.*, f.batch_id FROM ({S.CONTENT_LINES}) c "
                           "JOIN landed_files f USING (file_id)")
FILE_LINEAGE_COUNTS_SQL = (
    f"WITH l AS ({_CONTENT_LINES_WITH_RUN}), "
    f"fc AS (SELECT file_id, count(*) AS lines, count(DISTINCT ({S.BUSINESS_LIST})) AS dc FROM l GROUP BY 1), "
    f"first AS (SELECT arg_min(file_id, (batch_id, file_id)) AS file_id FROM l GROUP BY {S.BUSINESS_LIST}), "
    "ff AS (SELECT file_id, count(*) AS n FROM first GROUP BY 1) "
    "SELECT f.file_id, f.path, f.batch_id, coalesce(fc.lines, 0) AS lines, "
    "coalesce(fc.dc, 0) AS distinct_contents, coalesce(ff.n, 0) AS first_contents "
    "FROM landed_files f LEFT JOIN fc USING (file_id) LEFT JOIN ff USING (file_id) "
    "WHERE f.header IS NOT NULL")


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contents delivered more than once: first occurrence, occurrences, files, same-file repeats.

    Lines are first counted per (content, file), then per content; the first occurrence is the
    least (run, file, row) and its file's count gives the repeats within that file.
    """
    files = _files(spark, tables_dir).select("file_id", "batch_id")
    keyed = _keyed_lines(spark, tables_dir, keep=("file_id", "row_id"))
    per_file = keyed.groupBy("nk", "file_id").agg(F.count(F.lit(1)).alias("n"),
                                                  F.min("row_id").alias("row_id"))
    per_file = per_file.join(files, "file_id", "inner")
    per_content = per_file.groupBy("nk").agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("files"),
        F.min(F.struct("batch_id", "file_id", "row_id", "n")).alias("f"))
    return per_content.where(F.col("occurrences") >= 2).select(
        F.col("f.file_id").alias("file_id"), F.col("f.row_id").alias("row_id"), "occurrences",
        "files", (F.col("f.n") - 1).alias("same_file_repeats"))


DUPLICATE_LINE_REPORT_SQL = (
    f"WITH l AS ({_CONTENT_LINES_WITH_RUN}), "
    f"g AS (SELECT {S.BUSINESS_LIST}, count(*) AS occurrences, count(DISTINCT file_id) AS files, "
    "arg_min(file_id, (batch_id, file_id, row_id)) AS ffile, "
    "arg_min(row_id, (batch_id, file_id, row_id)) AS frow FROM l GROUP BY ALL HAVING count(*) >= 2) "
    "SELECT g.ffile AS file_id, g.frow AS row_id, g.occurrences, g.files, "
    "(SELECT count(*) FROM l WHERE l.file_id = g.ffile AND "
    + " AND ".join(f"l.{c} IS NOT DISTINCT FROM g.{c}" for c in S.BUSINESS)
    + ") - 1 AS same_file_repeats FROM g")


def version_pairs(files: DataFrame) -> DataFrame:
    """(path, file_id, previous_file_id) for every file version that has a predecessor.

    The window runs over the small file listing, one path's few versions at a time.
    """
    w = Window.partitionBy("path").orderBy("batch_id", "file_id")
    return (files.select("path", "file_id", F.lag("file_id").over(w).alias("previous_file_id"))
            .where(F.col("previous_file_id").isNotNull()))


def file_version_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose values changed between a file's previous and newest version, and which
    columns changed (in table column order)."""
    pairs = version_pairs(_files(spark, tables_dir))
    lines = as_content(read_table(spark, tables_dir, "order_lines"), keep=("file_id", "row_id"))
    cols = business_columns(lines, ("file_id", "row_id"))
    # Only files with another version can differ from it; the others' lines aren't moved.
    versioned = pairs.select(F.explode(F.array("file_id", "previous_file_id")).alias("file_id"))
    rows = lines.join(versioned, "file_id", "left_semi").distinct()
    new = rows.join(pairs, "file_id", "inner")
    old = rows.select(F.col("file_id").alias("previous_file_id"), "row_id",
                      *[F.col(c).alias(f"old_{c}") for c in cols])
    j = new.join(old, ["previous_file_id", "row_id"], "inner")
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"old_{c}")), F.lit(c))
                                        for c in cols]))
    return j.select("path", "file_id", "previous_file_id", "row_id",
                    changed.alias("changed_columns")).where(F.size("changed_columns") > 0)


_PAIRS_SQL = ("SELECT * FROM (SELECT path, file_id, lag(file_id) OVER (PARTITION BY path "
              "ORDER BY batch_id, file_id) AS previous_file_id FROM landed_files) p "
              "WHERE previous_file_id IS NOT NULL")
FILE_VERSION_DIFF_SQL = (
    f"WITH r AS (SELECT DISTINCT * FROM ({S.CONTENT_LINES}) c) "
    "SELECT * FROM (SELECT p.path, p.file_id, p.previous_file_id, n.row_id, list_filter(["
    + ", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in S.BUSINESS)
    + f"], lambda x: x IS NOT NULL) AS changed_columns FROM ({_PAIRS_SQL}) p "
    "JOIN r n ON n.file_id = p.file_id JOIN r o ON o.file_id = p.previous_file_id "
    "AND o.row_id = n.row_id) x WHERE len(changed_columns) > 0")


def missing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contents of a file's previous version that its newer version no longer contains."""
    pairs = version_pairs(_files(spark, tables_dir))
    keyed = _keyed_lines(spark, tables_dir)
    cols = business_columns(keyed, ("file_id", "nk"))
    old = (keyed.join(pairs.withColumnRenamed("file_id", "newer_id")
                      .withColumnRenamed("previous_file_id", "file_id"), "file_id", "inner")
           .select("path", F.col("newer_id").alias("file_id"),
                   F.col("file_id").alias("previous_file_id"), "nk", *cols).distinct())
    newer = keyed.select("file_id", "nk")
    return old.join(newer, ["file_id", "nk"], "left_anti").select(
        "path", "file_id", "previous_file_id", *cols)


MISSING_ROWS_SQL = (
    f"WITH c AS (SELECT DISTINCT * EXCLUDE (row_id) FROM ({S.CONTENT_LINES}) x) "
    f"SELECT DISTINCT p.path, p.file_id, p.previous_file_id, {', '.join('o.' + c for c in S.BUSINESS)} "
    f"FROM ({_PAIRS_SQL}) p JOIN c o ON o.file_id = p.previous_file_id WHERE NOT EXISTS "
    "(SELECT 1 FROM c n WHERE n.file_id = p.file_id AND "
    + " AND ".join(f"n.{c} IS NOT DISTINCT FROM o.{c}" for c in S.BUSINESS) + ")")


def new_rows(spark: SparkSession, tables_dir: str, run: int = 48) -> DataFrame:
    """Distinct contents of a load run's lines that no earlier run delivered."""
    keyed = runs_of_lines(_keyed_lines(spark, tables_dir), _files(spark, tables_dir))
    cols = business_columns(keyed, ("file_id", "nk", "run_id"))
    incoming = keyed.where(F.col("run_id") == run).select("nk", *cols).distinct()
    stored = keyed.where(F.col("run_id") < run).select("nk")
    return incoming.join(stored, "nk", "left_anti").select(*cols)


NEW_ROWS_SQL = (
    f"SELECT DISTINCT {S.BUSINESS_LIST} FROM ({_CONTENT_LINES_WITH_RUN}) n WHERE batch_id = 48 "
    f"EXCEPT SELECT {S.BUSINESS_LIST} FROM ({_CONTENT_LINES_WITH_RUN}) o WHERE batch_id < 48")


def union_by_name(spark: SparkSession, tables_dir: str, distinct: bool = False) -> DataFrame:
    """All lines of all runs by column name; a column the line's file lacks is null."""
    files = _files(spark, tables_dir).select("file_id", SC.normalized_header().alias("cols"))
    lines = read_table(spark, tables_dir, "order_lines")
    out_cols = [c for c in lines.columns if c != "file_id"]
    j = lines.join(files, "file_id", "left")
    masked = j.select(*[F.when(F.array_contains("cols", c), F.col(c)).alias(c) for c in out_cols])
    out = empty_as_null(masked)
    return out.distinct() if distinct else out


UNION_BY_NAME_SQL = (
    "SELECT " + ", ".join(
        f"CASE WHEN list_contains(list_transform(f.header, lambda h: regexp_replace(lower(h), '[ -]', '_', 'g')), "
        f"'{c}') THEN nullif(l.{c}, '') END AS {c}" if c != "row_id" else
        "CASE WHEN list_contains(list_transform(f.header, lambda h: regexp_replace(lower(h), '[ -]', '_', 'g')), "
        "'row_id') THEN l.row_id END AS row_id"
        for c in ("row_id",) + S.BUSINESS)
    + " FROM order_lines l LEFT JOIN landed_files f USING (file_id)")


def late_arrival_report(spark: SparkSession, tables_dir: str,
                        first_month=FIRST_RUN_MONTH) -> DataFrame:
    """Per run: lines with a valid order date, how many arrived after their order month's run,
    how late at most, and the orders among them."""
    lines = as_content(read_table(spark, tables_dir, "order_lines"), keep=("file_id",))
    d = V.parse_date("order_date")
    dated = lines.select("file_id", "order_id", d.alias("d")).where(F.col("d").isNotNull())
    y0, m0 = first_month
    expected = (F.year("d") - y0) * 12 + (F.month("d") - m0) + 1
    runs = runs_of_lines(dated, _files(spark, tables_dir)).withColumn(
        "late_by", F.col("run_id") - expected)
    late = F.col("late_by") > 0
    return runs.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines"),
        F.coalesce(F.max(F.when(late, F.col("late_by"))), F.lit(0)).cast("bigint")
        .alias("max_months_late"),
        F.count_distinct(F.when(late, F.col("order_id"))).alias("late_orders"))


LATE_ARRIVAL_REPORT_SQL = (
    "SELECT run_id, count(*) AS lines, count(*) FILTER (WHERE late_by > 0) AS late_lines, "
    "CAST(coalesce(max(late_by) FILTER (WHERE late_by > 0), 0) AS BIGINT) AS max_months_late, "
    "count(DISTINCT order_id) FILTER (WHERE late_by > 0) AS late_orders FROM (SELECT f.batch_id AS run_id, "
    "order_id, f.batch_id - ((year(d) - 2015) * 12 + month(d)) AS late_by FROM (SELECT file_id, "
    f"order_id, {S.date_of('order_date')} AS d FROM ({S.CONTENT_LINES}) c) l "
    "JOIN landed_files f USING (file_id) WHERE d IS NOT NULL) t GROUP BY run_id")


def partition_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct contents, lines and orders per order-day partition, unparseable dates as null."""
    keyed = _keyed_lines(spark, tables_dir)
    parts = date_partition_columns(V.parse_date("order_date"))
    rows = keyed.select(*[e.alias(n) for n, e in parts.items()], "nk", "order_id")
    return rows.groupBy(*parts.keys()).agg(F.count_distinct("nk").alias("contents"),
                                           F.count(F.lit(1)).alias("lines"),
                                           F.count_distinct("order_id").alias("orders"))


PARTITION_DAY_COUNTS_SQL = (
    "SELECT strftime(d, '%Y') AS order_year, strftime(d, '%m') AS order_month, "
    "strftime(d, '%d') AS order_day, count(DISTINCT (" + S.BUSINESS_LIST + ")) AS contents, "
    "count(*) AS lines, count(DISTINCT order_id) AS orders FROM (SELECT *, "
    + S.date_of("order_date") + f" AS d FROM ({S.CONTENT}) c) t GROUP BY 1, 2, 3")
