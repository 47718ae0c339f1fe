"""What the corpus operators share: stored intermediate tables, folds and labelled samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from strata.sinks.workspace import new_workspace


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This computes the rows once, cuts their lineage and survives the loss of any executor.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_checked(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """``df``, marked for broadcasting only if it is found to have few rows.

    For narrow tables that are usually small; a larger one is joined by a shuffle.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def fold_of(doc_id: Column, folds: int) -> Column:
    """The document's fold, 0 to ``folds - 1``: CRC-32 of the id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")).cast("bigint") % folds


def known_labels(labels: DataFrame, label: str, usable: Column) -> DataFrame:
    """(doc_id, label) of the labelled ids that meet ``usable``, a condition on ``doc_id``.

    Rows without a label are left out; an id labelled twice takes its greater label.
    """
    return (labels.select("doc_id", F.col(label).cast("int").alias("label"))
            .where(F.col("label").isNotNull() & usable)
            .groupBy("doc_id").agg(F.max("label").alias("label")))


def placed(df: DataFrame, *by: str) -> DataFrame:
    """``df`` with each row's ``place`` in the order of the columns ``by``, counted from 0.

    The rows are sorted and counted in parts, so no task sees all of them.
    """
    rows = df.orderBy(*by).rdd.zipWithIndex().map(lambda row: (*row[0], row[1]))
    return df.sparkSession.createDataFrame(
        rows, StructType([*df.schema.fields, StructField("place", LongType())]),
        verifySchema=False)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str,
                    usable: Column, max_rows: int) -> DataFrame:
    """(doc_id, text, label) of about ``max_rows`` labelled documents at most.

    ``usable`` is a condition on ``doc_id`` that keeps held-out documents out. The sample is
    chosen by a hash of the id, so it is the same in every run and independent of row order.
    Only the sampled ids, whose number is bounded, are broadcast to the scan of the documents.
    """
    known = known_labels(labels, label, usable)
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
