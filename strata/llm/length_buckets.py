"""Batches of texts of similar length, with bucket boundaries that pad the least.

Texts are padded to their bucket's length. A histogram of all text lengths is enough to find the
boundaries with the least total padding, by dynamic programming. Within a bucket, texts form
batches that stay within a token budget, padding included.

Defined results: a text longer than ``max_tokens`` is cut into pieces of that length and a rest,
so no token is lost; a null or empty text is one piece of no token, in the first bucket; repeated
rows are packed each on its own; an empty table gives no batch. Columns other than id and text
are never read.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.common import read_documents, stored
from strata.llm.token_ids import token_ids

MAX_TOKENS = 4096
N_BUCKETS = 16
#: Tokens in a batch, padding included.
BATCH_TOKENS = 65_536
#: Pieces of one bucket that one task numbers, about.
PIECES_PER_GROUP = 50_000


def best_boundaries(counts: np.ndarray, n_buckets: int) -> list[int]:
    """Bucket lengths that minimise padding, ascending; the last is the greatest length present.

    ``counts[n]`` is the number of texts of length ``n``.
    """
    lengths = np.flatnonzero(counts)
    if not len(lengths):
        return []
    texts = np.append(0, np.cumsum(counts[lengths])).astype(float)
    # least[j]: least padded size of the first j lengths in the buckets used so far.
    least = np.append(0.0, np.full(len(lengths), np.inf))
    choices = []
    for _ in range(min(n_buckets, len(lengths))):
        new, choice = np.full(len(least), np.inf), np.zeros(len(least), int)
        new[0] = 0
        for j in range(1, len(least)):
            padded = least[:j] + lengths[j - 1] * (texts[j] - texts[:j])
            choice[j] = padded.argmin()
            new[j] = padded[choice[j]]
        least = new
        choices.append(choice)
    found, j = [], len(lengths)
    for choice in reversed(choices):
        if j == 0:
            break
        found.append(int(lengths[j - 1]))
        j = choice[j]
    return found[::-1]


def pieces(documents: DataFrame, tokenizer_file: str, max_tokens: int) -> DataFrame:
    """(doc_id, piece, n_tokens): the pieces of at most ``max_tokens`` that each text makes."""
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ids_of = token_ids(tokenizer_file)
        for texts in batches:
            yield texts.map(lambda text: len(ids_of(text)) // 4).astype("int64")

    total = F.pandas_udf(count, "bigint")
    last = F.greatest(F.lit(0), F.ceil(F.col("total") / max_tokens) - 1)
    return (documents.select("doc_id", total("text").alias("total"))
            .select("doc_id", "total", F.explode(F.sequence(F.lit(0).cast("bigint"), last))
                    .alias("piece"))
            .select("doc_id", "piece", F.least(F.lit(max_tokens), F.col("total")
                                               - F.col("piece") * max_tokens).alias("n_tokens")))


def pack(documents: DataFrame, tokenizer_file: str, max_tokens: int = MAX_TOKENS,
         n_buckets: int = N_BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """(doc_id, piece, n_tokens, bucket_tokens, batch_id, place) of every piece of every text.

    A batch holds at most ``batch_tokens // bucket_tokens`` pieces (at least one), all padded to
    ``bucket_tokens``. Pieces are mixed by a hash of their id, so a batch is not made of
    neighbouring documents.
    """
    sized = stored(pieces(documents, tokenizer_file, max_tokens), "pieces")
    # At most max_tokens + 1 rows reach the driver, whatever the size of the corpus.
    counts = np.zeros(max_tokens + 1, np.int64)
    for row in sized.groupBy("n_tokens").agg(F.count("*").alias("n")).collect():
        counts[row.n_tokens] = row.n
    buckets = best_boundaries(counts, n_buckets) or [max_tokens]
    tokens = F.array(*[F.lit(b) for b in buckets])
    bucket = F.filter(tokens, lambda b: b >= F.col("n_tokens"))[0]
    # A bucket may hold most of the corpus, so it is numbered in groups whose number grows with
    # it; only the last batch of a group can be partly filled.
    groups = max(1, -(-int(counts.sum()) // PIECES_PER_GROUP))
    mixed = F.xxhash64("doc_id", "piece")
    order = Window.partitionBy("bucket_tokens", "pack_group").orderBy("mixed", "doc_id", "piece")
    held = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.greatest("bucket_tokens",
                                                                         F.lit(1))))
    return (sized.withColumn("bucket_tokens", bucket).withColumn("mixed", mixed)
            .withColumn("pack_group", F.pmod(F.col("mixed"), F.lit(groups)))
            .withColumn("number", F.row_number().over(order) - 1)
            .select("doc_id", "piece", "n_tokens", "bucket_tokens",
                    F.concat_ws("-", "bucket_tokens", "pack_group", F.floor(F.col("number") / held))
                    .alias("batch_id"), (F.col("number") % held).alias("place")))


def packed_documents(spark: SparkSession, tables_dir: str,
                     tokenizer_file: str | None = None) -> DataFrame:
    """Every document in length-bucketed batches of 65,536 tokens, one row per piece."""
    return pack(read_documents(spark, tables_dir), tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
