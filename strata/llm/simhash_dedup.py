"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint has a bit set where more than half of the text's word shingles have it set in
their XXH64 hash. Two fingerprints that differ in at most ``max_bits`` bits differ in at most
as many of their eight bytes. They are found through an inverted index on byte positions:

1. The eight positions form ``max_bits + 2`` groups. A posting holds the fingerprints that agree
   in all bytes of two groups, so linked fingerprints always share a posting. (A posting per
   single byte would hold a 256th of the whole corpus, and its pairs would grow with the square
   of the corpus.)
2. For each pair in a posting the equal bytes are tallied; pairs below the guaranteed
   ``8 - max_bits`` are dropped.
3. The bits of the remaining pairs are compared.

Postings of more than ``crowded`` fingerprints, as thousands of slightly edited copies make, are
linked without forming pairs: fingerprints at most two bits apart are both at most one bit away
from a common value, so each joins the least fingerprint around each such value.

Defined results: texts without a word have fingerprint zero and are linked like any other; a
text of fewer words than a shingle is one shingle; repeated rows get equal results. Columns
other than id and text are never read.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.common import read_documents, stored
from strata.llm.components import component_stars

#: Shingles whose bits are counted at once.
CHUNK = 1 << 15


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The text's SimHash as a signed 64-bit integer."""
    # Both steps treat bytes: only A to Z change case, and only ASCII white space separates.
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(min(shingle_words, len(words)))]
    hashes = np.fromiter((xxh64_intdigest(b" ".join(run), 42) for run in zip(*runs)), np.uint64)
    ones = sum(np.unpackbits(hashes[i:i + CHUNK].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little").sum(0, dtype=np.int64)
               for i in range(0, len(hashes), CHUNK))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint) of every document."""
    of = F.pandas_udf(lambda texts: pd.Series([fingerprint(t, shingle_words) for t in texts],
                                              dtype="int64"), "bigint")
    return documents.select("doc_id", of("text").alias("fingerprint"))


def _postings(max_bits: int) -> str:
    """SQL array of a fingerprint's index keys: the bytes of two position groups, numbered."""
    groups = np.array_split(np.arange(8), max_bits + 2)
    keys = []
    for number, (one, other) in enumerate(combinations(groups, 2)):
        mask = sum(255 << (8 * int(i)) for i in (*one, *other))
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(f"named_struct('groups', {number}, 'bytes', fingerprint & {signed}L)")
    return f"array({', '.join(keys)})"


def links(distinct: DataFrame, max_bits: int, crowded: int = 200) -> DataFrame:
    """(a, b): pairs of ``fingerprint`` values that connect all those within ``max_bits``."""
    entries = distinct.select("fingerprint", F.explode(F.expr(_postings(max_bits)))
                              .alias("posting"))
    shared = entries.groupBy("posting").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(entries.join(shared, "posting"), "postings")

    few = members.where(F.col("size") <= crowded).select("posting", "fingerprint")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    equal_bytes = sum((F.shiftrightunsigned(differing, 8 * i).bitwiseAND(F.lit(255)) == 0)
                      .cast("int") for i in range(8))
    pairs = (few.withColumnRenamed("fingerprint", "a")
             .join(few.withColumnRenamed("fingerprint", "b"), "posting").where("a < b")
             .where(equal_bytes >= 8 - max_bits)
             .where(F.bit_count(differing) <= max_bits).select("a", "b"))

    # At two bits, values one bit away (or none) are common; at one bit, the rest without a bit.
    if max_bits == 2:
        near = ("transform(sequence(0, 64), i -> named_struct('bit', 0, 'value', "
                "if(i = 64, fingerprint, fingerprint ^ shiftleft(1L, i))))")
    else:
        near = ("transform(sequence(0, 63), i -> named_struct('bit', i, 'value', "
                "fingerprint | shiftleft(1L, i)))")
    around = (members.where(F.col("size") > crowded).select("fingerprint").distinct()
              .select("fingerprint", F.explode(F.expr(near)).alias("value")))
    least = (around.groupBy("value").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    stars = around.join(least, "value").where("fingerprint <> b").select("fingerprint", "b")
    return pairs.union(stars)


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    crowded: int = 200) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``component_id`` is the least id among all documents that a chain of links reaches. Equal
    fingerprints meet before anything is linked, so a text copied a million times counts once.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    prints = stored(fingerprints(documents, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                      "distinct")
    if max_bits:
        found = links(distinct.select("fingerprint"), max_bits, crowded)
        ids = distinct.select(F.col("fingerprint").alias("a"), F.col("first_id").alias("node_a"))
        edges = (found.join(ids, "a").join(ids.toDF("b", "node_b"), "b")
                 .select("node_a", "node_b"))
        stars = component_stars(edges)
        distinct = (distinct.join(stars, distinct.first_id == stars.node, "left")
                    .select("fingerprint", F.coalesce("component", "first_id")
                            .alias("component_id")))
    else:
        distinct = distinct.withColumnRenamed("first_id", "component_id")
    return prints.join(distinct, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: shingles of three words, two bits apart at most.

    One row per document: ``doc_id``, ``fingerprint`` in hexadecimal and ``component_id``.
    """
    found = near_duplicates(read_documents(spark, tables_dir), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
