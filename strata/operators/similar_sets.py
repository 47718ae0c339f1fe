"""Sets of items, such as the lines of files, that share most of their items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Items used about equally often are told apart by this many hash slots.
SLOTS = 256


def similar_sets(items: DataFrame, min_similarity: float) -> DataFrame:
    """(set_id, other_id, similarity) of all pairs of sets at least this similar.

    ``items`` has distinct rows (set_id, item). Similarity is the number of shared items over that
    of all items of both sets; ``min_similarity`` is above 0. Each pair comes once, the lesser id
    first.

    Two similar sets lack few of each other's items, so they meet within a short leading part of
    each if all sets list their items in one order. That order starts with the rarest items: lines
    that occur in most files pair up no files. Only the pairs that meet are compared in full. Where
    a leading part ends is read from counts per slot of the order, without sorting a set's items.
    """
    uses = items.groupBy("item").agg(F.count(F.lit(1)).alias("uses"))
    slot = F.floor(F.log2("uses")) * SLOTS + F.pmod(F.xxhash64("item"), F.lit(SLOTS))
    ordered = items.join(uses, "item").withColumn("slot", slot)

    own = Window.partitionBy("set_id")
    before = own.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    leading = (ordered.groupBy("set_id", "slot").agg(F.count(F.lit(1)).alias("held"))
               .select("set_id", "slot", F.sum("held").over(own).alias("n"),
                       F.coalesce(F.sum("held").over(before), F.lit(0)).alias("earlier"))
               .where(F.col("earlier") <= F.col("n") - F.ceil(F.col("n") * min_similarity - 1e-9))
               .groupBy("set_id").agg(F.max("slot").alias("last_slot"), F.max("n").alias("n")))
    heads = (ordered.where("uses > 1").join(leading, "set_id").where("slot <= last_slot")
             .select("set_id", "item", "n"))
    others = heads.select(F.col("set_id").alias("other_id"), "item", F.col("n").alias("other_n"))
    met = (heads.join(others, "item").where("set_id < other_id")
           .where(F.least("n", "other_n") >= F.greatest("n", "other_n") * min_similarity - 1e-9)
           .select("set_id", "other_id", "n", "other_n").distinct())

    shared = (met.join(items, "set_id")
              .join(items.withColumnRenamed("set_id", "other_id"), ["other_id", "item"])
              .groupBy("set_id", "other_id", "n", "other_n")
              .agg(F.count(F.lit(1)).alias("shared")))
    return (shared.select("set_id", "other_id", (F.col("shared") / (
        F.col("n") + F.col("other_n") - F.col("shared"))).alias("similarity"))
        .where(F.col("similarity") >= min_similarity))
