"""Locate damage between two replicas of web archives by comparing hash trees.

Each archive file is a tree. Its records are hashed with SHA-256; the records that start in the
same range of ``LEAF_BYTES`` bytes form a leaf, and ``FANOUT`` neighbouring ranges at a time form
the next node up, whose hash covers its children's hashes in order. Replicas with equal roots are
equal. Where roots differ, only the children of differing nodes are compared, level by level,
down to the records. As ranges follow byte offsets, a lost record changes its own branch alone.

Defined results: null content is hashed as a value of its own; a null archive is one, too, and
records without an offset form a branch of their own in their archive; a record stored twice at one
offset differs from the same record stored once; an archive that one replica lacks has all its
records reported; empty replicas are equal. Columns other than the three used are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import stored

LEAF_BYTES = 1 << 18
FANOUT = 16


def record_hashes(records: DataFrame) -> DataFrame:
    """(archive, offset, hash) from (archive, offset, content), one row per offset.

    The archive is put in a struct, as nulls in one are equal in joins. A null offset becomes -1,
    which stays apart from all others on every level.
    """
    hashed = records.select(F.struct("archive").alias("archive"),
                            F.coalesce("offset", F.lit(-1)).alias("offset"),
                            F.coalesce(F.sha2("content", 256), F.lit("none")).alias("hash"))
    # Sums over the digits of all hashes cover every copy in any order, so a hot offset needs no
    # list. Each part of 15 hexadecimal digits fits a bigint.
    sums = [F.sum(F.conv(F.substring("hash", start, 15), 16, 10).cast("decimal(38,0)"))
            .cast("string").alias(f"sum_{start}") for start in (1, 16, 31, 46)]
    return (hashed.groupBy("archive", "offset")
            .agg(F.min("hash").alias("low"), F.count("*").alias("n"), *sums)
            .select("archive", "offset", F.when(F.col("n") == 1, F.col("low")).otherwise(
                F.sha2(F.concat_ws("|", "n", "sum_1", "sum_16", "sum_31", "sum_46"), 256))
                .alias("hash")))


def _parents(children: DataFrame, width: int) -> DataFrame:
    """(archive, node, hash): the nodes above, each over the children in ``width`` numbers."""
    return (children.groupBy("archive", F.floor(F.col("node") / width).alias("parent"))
            .agg(F.sort_array(F.collect_list(F.struct("node", "hash"))).alias("below"))
            .select("archive", F.col("parent").alias("node"), F.sha2(F.concat_ws(
                "|", F.transform("below", lambda c: F.concat_ws(":", c["node"], c["hash"]))), 256)
                .alias("hash")))


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """(archive, node, left_hash, right_hash) of nodes that aren't equal in both replicas."""
    return (left.withColumnRenamed("hash", "left_hash")
            .join(right.withColumnRenamed("hash", "right_hash"), ["archive", "node"], "full")
            .where(~F.col("left_hash").eqNullSafe(F.col("right_hash"))))


def damaged_records(original: DataFrame, replica: DataFrame) -> DataFrame:
    """(archive, offset, damage, original_hash, replica_hash) of every record that differs.

    Both tables hold (archive, offset, content). ``damage`` is ``missing`` or ``extra`` where
    only the original or only the replica has a record at the offset, else ``altered``.
    """
    trees = []
    for name, records in (("original", original), ("replica", replica)):
        hashes = stored(record_hashes(records), f"{name}-records").withColumnRenamed("offset",
                                                                                     "node")
        trees.append([hashes, stored(_parents(hashes, LEAF_BYTES), f"{name}-level")])
    # One level more than the longest archive needs, so that each tree ends in a single root.
    last = max((tree[1].agg(F.max("node")).first()[0] or 0) for tree in trees)
    while last > 0:
        last //= FANOUT
        for tree in trees:
            tree.append(stored(_parents(tree[-1], FANOUT), "level"))

    found = _differing(trees[0][-1], trees[1][-1])
    for level in range(len(trees[0]) - 2, -1, -1):
        width = FANOUT if level else LEAF_BYTES
        branches = stored(found.select("archive", F.col("node").alias("parent")), "branches")
        below = [tree[level].withColumn("parent", F.floor(F.col("node") / width))
                 .join(branches, ["archive", "parent"], "left_semi").drop("parent")
                 for tree in trees]
        found = _differing(*below)
    damage = (F.when(F.col("right_hash").isNull(), "missing")
              .when(F.col("left_hash").isNull(), "extra").otherwise("altered"))
    return found.select("archive.archive", F.nullif("node", F.lit(-1)).alias("offset"),
                        damage.alias("damage"),
                        F.col("left_hash").alias("original_hash"),
                        F.col("right_hash").alias("replica_hash"))
