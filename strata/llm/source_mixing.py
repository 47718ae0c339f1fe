"""Mixing sources to target weights by repeating documents.

The words of each source are counted, weights turn into a target per source, and target over
size is the source's repetition rate. A document appears floor(rate) times, plus once more with a
probability equal to the rate's fraction. That last copy depends only on a hash of the document's
id and the seed, so every run draws the same mix, in any order and on any number of machines.

No source is repeated more than ``max_repeats`` times. What a source can't take goes to the
others by weight. Rather than sharing out the excess again and again, the common level is found
at once: with a share of ``level * weight`` words, or its limit if that is less, all sources
together take the wanted total.

Only Spark's own functions are used. The one window without partitions sees a row per source.

Defined results: a null or blank text has no words; it takes none, but is repeated like its
source. Null is a source of its own. Rows that repeat an id are drawn alike. Sources without
weight, or without words, take nothing. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.common import broadcast_checked, read_documents, stored

#: A word: characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def sized(documents: DataFrame) -> DataFrame:
    """(doc_id, source, size): the words of every document."""
    return documents.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))


def source_targets(sizes: DataFrame, total_share: float, max_repeats: float) -> DataFrame:
    """Add ``target``, the words to take from each source, to (source, source_size, weight).

    ``total_share`` is the size of the mix relative to that of all sources.
    """
    limit, weight = F.col("source_size") * max_repeats, F.coalesce("weight", F.lit(0.0))
    everywhere = Window.partitionBy()
    # The sources that reach their limit first, by the level at which they do.
    in_order = Window.orderBy(limit / F.nullif(weight, F.lit(0.0)), F.col("source"))
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = in_order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(everywhere) * total_share
    weighted = sizes.withColumn("total", total).where(weight > 0)
    # Were all sources before this one at their limit and no other, the level would be this. It
    # rises up to the first source below its limit and falls from there on.
    level = ((F.col("total") - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / F.sum(weight).over(onwards))
    return (weighted.withColumn("level", level)
            .withColumn("target", F.least(limit, weight * F.max("level").over(everywhere)))
            .select("source", "source_size", "target"))


def drawn(doc_id: Column, seed: int) -> Column:
    """A number from 0 to below 1 that depends only on the id and the seed."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) / F.lit(float(1 << 53))


def copies(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often each document is in the mix."""
    found = broadcast_checked(targets.withColumnRenamed("source", "of_source"))
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    times = F.floor(rate) + (drawn(F.col("doc_id"), seed) < rate - F.floor(rate)).cast("bigint")
    return (sizes.join(found, F.col("source").eqNullSafe(F.col("of_source")), "left")
            .drop("of_source").withColumn("copies", times))


def mixed(documents: DataFrame, weights: DataFrame, total_share: float = 1.0,
          max_repeats: float = 4.0, seed: int = 0) -> DataFrame:
    """The mix itself: every document as often as drawn, with its columns unchanged.

    ``weights`` holds (source, weight).
    """
    rows = documents.select("doc_id", "source", "text", F.struct("*").alias("row"))
    counted = rows.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)))
    sizes = counted.groupBy("source").agg(F.sum("size").cast("bigint").alias("source_size"))
    weights = weights.select(F.col("source").alias("of_source"), "weight")
    targets = stored(source_targets(
        sizes.join(weights, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source"),
        total_share, max_repeats), "targets")
    times = F.when(F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies").cast("int")))
    return copies(counted, targets, seed).select("row", F.explode(times)).select("row.*")


def source_mix(spark: SparkSession, tables_dir: str, total_share: float = 1.5,
               max_repeats: float = 2.0) -> DataFrame:
    """Mix all documents to half as many words again, sources weighing 5, 2, 1, 5, 2, 1, ...

    Sources count in order of their names, null last. One row per document: ``doc_id``, ``size``
    in words, ``source_size``, its source's ``target`` and the words ``taken`` from it.
    """
    sizes = stored(sized(read_documents(spark, tables_dir)), "sizes")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, (5.0, 2.0, 1.0))),
                                                  (place % 3 + 1).cast("int"))))
    targets = stored(source_targets(sources, total_share, max_repeats), "targets")
    return copies(sizes, targets).select("doc_id", "size", "source_size", "target",
                                         (F.col("size") * F.col("copies")).alias("taken"))
