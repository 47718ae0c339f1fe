"""Documents that contain an item of a benchmark, word for word or nearly so.

A window of a document as long as the item, in words, is compared with the item:

1. Windows are placed where a document contains one of an item's anchor shingles. A similarity of
   ``min_similarity`` needs most of an item's shingles; leaving out as many as may be missing,
   any one more is enough to anchor on, and the rarest are taken. So a phrase common to many
   items places no windows.
2. The exact similarity decides every window: shingles weighted by how often they occur, shared
   weight over joint weight.

Only windows that line up with an anchor are compared. A document that holds an item's parts in
another order can be as similar in a window between them, and is then not found.

Case, punctuation and white space don't count. Everything is built from Spark's own functions.

Defined results: documents and items without a word match nothing; an item shorter than a shingle
is one shingle; items of equal words count as one, the least ``item_id``; repeated documents give
one row each per item. Columns other than ids and texts are never read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.common import broadcast_checked, read_documents, stored


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"), "")


def _shingle_hashes(words: str, size: int) -> Column:
    """Hashes of all runs of ``size`` words, in order; none if there are fewer words."""
    run = ", ".join(f"{words}[i + {k}]" for k in range(size))
    return F.expr(f"if(size({words}) >= {size}, transform(sequence(0, size({words}) - {size}), "
                  f"i -> xxhash64({run})), array())")


def _shingles(words: str, size: str) -> Column:
    return F.expr(f"transform(sequence(1, size({words}) - {size} + 1), "
                  f"i -> concat_ws(' ', slice({words}, i, {size})))")


def _anchors(items: DataFrame, min_similarity: float) -> DataFrame:
    """(shingle, item_id, n_words, place): the rarest shingles of each item, enough to meet."""
    sizes = [row.size for row in items.select("size").distinct().collect()]  # five at most
    every = reduce(DataFrame.union, [
        items.where(F.col("size") == size)
        .select("item_id", "n_words", F.posexplode(_shingle_hashes("words", size))
                .alias("place", "shingle")).withColumn("size", F.lit(size))
        for size in sizes or [1]])
    rarity = every.groupBy("shingle").agg(F.count("*").alias("uses"))
    total = F.col("n_words") - F.col("size") + 1
    # A window that the document cuts short may hold nothing but this many of the item's shingles.
    needed = F.ceil(total * min_similarity - 1e-9)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy("uses", "place"))
    return (every.join(rarity, "shingle").withColumn("rank", rank)
            .where(F.col("rank") <= total - needed + 1)
            .select("shingle", "item_id", "n_words", "place", "size"))


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, shingle_words: int = 5,
                      min_similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, first_word, similarity): each benchmark item a document contains.

    ``first_word`` counts the document's words before the most similar window, the first one
    among equals.
    """
    words = _words("text")
    items = (benchmark.select("item_id", words.alias("words")).where("size(words) > 0")
             .groupBy("words").agg(F.min("item_id").alias("item_id"))
             .withColumn("n_words", F.size("words"))
             .withColumn("size", F.least(F.lit(shingle_words), F.col("n_words"))))
    items = stored(items.withColumn("shingles", _shingles("words", "size")), "items")
    anchors = stored(_anchors(items, min_similarity), "anchors")
    texts = documents.select("doc_id", "text")

    # A document's long list of shingles becomes rows only for this join, without its text.
    sizes = [row.size for row in anchors.select("size").distinct().collect()]  # five at most
    found = [texts.select("doc_id", words.alias("words"))
             .select("doc_id", F.posexplode(_shingle_hashes("words", size)).alias("at", "shingle"))
             .join(broadcast_checked(anchors.where(F.col("size") == size).drop("size")), "shingle")
             .select("doc_id", "item_id", "n_words",
                     F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("first_word"))
             for size in sizes or [shingle_words]]
    windows = stored(reduce(DataFrame.union, found).distinct().groupBy("doc_id")
                     .agg(F.collect_list(F.struct("item_id", "first_word", "n_words"))
                          .alias("windows")), "windows")

    placed = stored(texts.join(broadcast_checked(windows), "doc_id")
                    .select("doc_id", "windows", words.alias("words"))
                    .select("doc_id", F.explode(F.expr(
                        "transform(windows, w -> struct(w.item_id, w.first_word, "
                        "slice(words, w.first_word + 1, w.n_words) as words))")).alias("window"))
                    .select("doc_id", "window.*"), "placed")

    shared = F.expr("""aggregate(array_intersect(own, shingles), 0, (n, s) -> n + least(
        size(filter(own, x -> x = s)), size(filter(shingles, x -> x = s))))""")
    return (placed.join(items.select("item_id", "size", "shingles"), "item_id")
            .where(F.size("words") >= F.col("size"))
            .withColumn("own", _shingles("words", "size")).withColumn("shared", shared)
            .withColumn("similarity", F.col("shared") / (F.size("own") + F.size("shingles")
                                                         - F.col("shared")))
            .where(F.col("similarity") >= min_similarity)
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("similarity", (-F.col("first_word")).alias("before")))
                 .alias("best"))
            .select("doc_id", "item_id", (-F.col("best.before")).alias("first_word"),
                    "best.similarity"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, one row per document and item."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return benchmark_matches(read_documents(spark, tables_dir), benchmark)
