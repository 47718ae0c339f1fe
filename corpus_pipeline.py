"""From raw documents to training batches: filter, de-duplicate, decontaminate, pack.

Each stage takes the documents that the stage before kept and returns those it keeps, with their
columns unchanged; the last one returns the packed batches. A stage's result is stored in the
shared checkpoint folder before the next one reads it.

In every stage a null text counts as an empty one. The quality stage keeps or rejects such
documents by their signals, the language stage rejects them. Rows that repeat a ``doc_id`` are
one document; the near-duplicate stage leaves one of them, and drops rows without an id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (decontamination, language_spans, length_buckets, quality_ranking,
                        simhash_dedup)
from strata.llm.common import broadcast_checked, fold_of, read_documents, stored

#: Share of its letters that a document's main language must hold.
MIN_LANGUAGE_SHARE = 0.4


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that rank above the quality threshold learned from the labelled ones."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    model = quality_ranking.fit(docs, labels, fold_of(F.col("doc_id"), 5) != 0)
    return docs.where(quality_ranking.score_texts(spark, model)("text")
                      >= quality_ranking.KEEP_FROM)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a main language; those without a letter or in a jumble of languages go."""
    model = language_spans.fit(docs, fold_of(F.col("doc_id"), 4) != 2)
    found = language_spans.label_texts(spark, model)("text")
    return docs.where(found["score"] >= MIN_LANGUAGE_SHARE)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one of least id, of every group of near duplicates."""
    groups = simhash_dedup.near_duplicates(docs, shingle_words=3, max_bits=2)
    first = groups.where("doc_id = component_id").select("doc_id")
    return (docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .select(docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    matches = stored(decontamination.benchmark_matches(docs, benchmark).select("doc_id")
                     .distinct(), "contaminated")
    return docs.join(broadcast_checked(matches), "doc_id", "left_anti").select(docs.columns)


def in_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every remaining document in length-bucketed batches, one row per piece."""
    return length_buckets.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"],
                                                  "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_quality),
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("packing", in_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
