"""Landed files that deliver an earlier file's lines again, under the same or another path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.keys import content_key
from strata.operators.content import as_content, business_columns
from strata.operators.similar_sets import similar_sets
from strata.plans import sql_common as S
from strata.sinks.workspace import new_workspace
from strata.sinks.writers import write_partitioned
from strata.sources.tables import read_pinned, read_table

MIN_SIMILARITY = 0.8


def repeated_files(contents: DataFrame, files: DataFrame,
                   min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(file_id, source_file_id, similarity): the most similar earlier version of each file.

    ``contents`` has distinct rows (file_id, item); ``files`` has one row (file_id, batch_id) per
    version, and versions count in the order of batch_id, then file_id. Of equally similar ones the
    latest is the source. Files of equal contents have equal fingerprints whatever the order of
    their lines; only one of them is compared with other files, so many copies of a file cost no
    more than a row each.
    """
    version = F.struct("batch_id", "file_id").alias("version")
    prints = (contents.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("item")).alias("x"),
        F.bit_xor(F.xxhash64(F.lit("second"), "item")).alias("y"))
        .join(files, "file_id").select("n", "x", "y", version))
    groups = prints.groupBy("n", "x", "y").agg(F.min("version").alias("first"))
    members = (prints.join(groups, ["n", "x", "y"])
               .select(F.col("first.file_id").alias("set_id"), "first", "version"))

    firsts = groups.select("first", F.col("first.file_id").alias("set_id"))
    items = contents.withColumnRenamed("file_id", "set_id").join(firsts.select("set_id"), "set_id",
                                                                 "left_semi")
    pairs = similar_sets(items, min_similarity)
    both = pairs.union(pairs.select("other_id", "set_id", "similarity"))
    # The first file of a group asks each similar group for its latest member before that file;
    # a later one finds its source in its own group.
    asked = both.join(firsts, "set_id").select(
        F.col("other_id").alias("set_id"), F.col("first").alias("version"), "similarity",
        F.lit(False).alias("member"))
    rows = members.select("set_id", "version", F.lit(1.0).alias("similarity"),
                          F.lit(True).alias("member")).union(asked)
    earlier = (Window.partitionBy("set_id").orderBy("version")
               .rowsBetween(Window.unboundedPreceding, -1))
    source = F.last(F.when(F.col("member"), F.col("version")), ignorenulls=True).over(earlier)
    return (rows.withColumn("source", source).where("source IS NOT NULL")
            .groupBy("version").agg(F.max(F.struct("similarity", "source")).alias("best"))
            .select("version.file_id", F.col("best.source.file_id").alias("source_file_id"),
                    "best.similarity"))


def moved_file_report(spark: SparkSession, tables_dir: str,
                      min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Each file that repeats most lines of an earlier one, and whether its path is another.

    The manifest knows files by path, so it takes a moved file for new and its lines are loaded
    again; this report finds them by what they hold.
    """
    lines = as_content(read_table(spark, tables_dir, "order_lines"), keep=("file_id",))
    key = F.unhex(content_key(business_columns(lines, ("file_id",))))
    found = lines.select("file_id", key.alias("item")).dropna().distinct()
    path = new_workspace(spark, "file-contents")
    write_partitioned(found, path, "overwrite", ())

    files = (read_table(spark, tables_dir, "landed_files").groupBy("file_id")
             .agg(F.min(F.struct("batch_id", "path")).alias("f")).select("file_id", "f.*"))
    repeated = repeated_files(read_pinned(spark, path, found.schema),
                              files.select("file_id", "batch_id"), min_similarity)
    paths = files.select("file_id", "path")
    sources = paths.toDF("source_file_id", "source_path")
    return (repeated.join(paths, "file_id").join(sources, "source_file_id")
            .select("file_id", "path", "source_file_id", "source_path", "similarity",
                    (~F.col("path").eqNullSafe(F.col("source_path"))).alias("moved")))


# Every pair of files that share a line is compared.
MOVED_FILE_REPORT_SQL = (
    f"WITH c AS (SELECT DISTINCT file_id, {S.tagged_key(S.BUSINESS)} AS k FROM ({S.CONTENT_LINES}) l), "
    "f AS (SELECT DISTINCT file_id, path, batch_id, n FROM landed_files JOIN "
    "(SELECT file_id, count(*) AS n FROM c GROUP BY ALL) s USING (file_id)), "
    "p AS (SELECT a.file_id, b.file_id AS source_file_id, count(*) AS shared FROM c a JOIN c b "
    "ON a.k = b.k AND a.file_id <> b.file_id GROUP BY ALL), "
    "s AS (SELECT p.file_id, a.path, source_file_id, b.path AS source_path, b.batch_id, "
    "shared / (a.n + b.n - shared) AS similarity FROM p JOIN f a ON a.file_id = p.file_id "
    "JOIN f b ON b.file_id = p.source_file_id "
    "WHERE (b.batch_id, b.file_id) < (a.batch_id, a.file_id)) "
    "SELECT file_id, path, source_file_id, source_path, similarity, path <> source_path AS moved "
    f"FROM s WHERE similarity >= {MIN_SIMILARITY} QUALIFY row_number() OVER (PARTITION BY file_id "
    "ORDER BY similarity DESC, batch_id DESC, source_file_id DESC) = 1")
