"""Toxicity scores from character n-grams weighted by naive Bayes log-count ratios.

A document is the set of hashed character n-grams it contains. From labelled documents the
operator counts in how many toxic and clean ones each n-gram occurs; the log ratio of these two
shares scales the n-gram's feature, and a logistic regression over the scaled features gives
the final weights. The n-grams need no word list and work in every script.

Defined results: null and empty texts have no n-gram and score by the share of toxic documents
alone; equal texts score equally; columns other than the text are never read. Without labels
of both kinds nothing can be learned, and every text gets the same score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import fold_of, labelled_sample, read_documents

#: N-gram lengths in characters, and the bits of the table they are hashed into.
SIZES = (4, 5, 6)
BITS = 18
#: Labelled documents the model is fitted on, at most (about). They meet in one task.
MAX_LABELLED = 8_000
#: Standard deviations by which an n-gram's share of the toxic documents must differ from its
#: share of the clean ones to count as telling.
MIN_DEVIATIONS = 4.0
#: Characters hashed at once, which bounds the memory a very long text takes.
SLICE = 1 << 20


def ngram_buckets(text: str | None, seen: np.ndarray) -> np.ndarray:
    """Table positions of the n-grams in ``text``, each once.

    Letter case and the kind of white space don't matter. ``seen`` is an all-False scratch
    array of the table's size, left as it was.
    """
    codes = np.frombuffer(f" {' '.join((text or '').lower().split())} ".encode("utf-32-le",
                                                                               "replace"), "<u4")
    for start in range(0, len(codes), SLICE):
        part = codes[start:start + SLICE + max(SIZES) - 1].astype(np.uint64)
        rolled = part
        for size in range(2, max(SIZES) + 1):
            if len(part) < size:
                break
            rolled = rolled[:-1] * np.uint64(0x100000001B3) + part[size - 1:]
            if size in SIZES:
                mixed = (rolled ^ (rolled >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
                seen[mixed >> np.uint64(64 - BITS)] = True
    found = np.flatnonzero(seen)
    seen[found] = False
    return found.astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    """Weight per n-gram bucket, and the score's offset."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pd.Series) -> pd.Series:
        seen = np.zeros(1 << BITS, dtype=bool)
        raw = np.empty(len(texts))
        for i, text in enumerate(texts):
            found = ngram_buckets(text, seen)
            raw[i] = self.weights[found].sum()
        return pd.Series(1 / (1 + np.exp(-np.clip(raw + self.bias, -30, 30))))


def fit_weights(features: list[np.ndarray], labels: np.ndarray,
                steps: int = 300, penalty: float = 1e-4) -> ToxicityModel:
    """Logistic regression over n-gram features scaled by their log-count ratios.

    N-grams about as common in toxic as in clean documents tell nothing and get no weight.
    """
    toxic = labels > 0
    if not len(labels) or toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 0.0)
    in_toxic, in_clean = np.zeros(1 << BITS), np.zeros(1 << BITS)
    for found, is_toxic in zip(features, toxic, strict=True):
        (in_toxic if is_toxic else in_clean)[found] += 1
    n_toxic, n_clean = toxic.sum(), (~toxic).sum()
    ratio = np.log((in_toxic + 1) / (n_toxic + 2)) - np.log((in_clean + 1) / (n_clean + 2))
    share = (in_toxic + in_clean + 1) / (len(labels) + 2)
    noise = np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_clean))
    ratio[np.abs(in_toxic / n_toxic - in_clean / n_clean) < MIN_DEVIATIONS * noise] = 0

    telling = [found[ratio[found] != 0] for found in features]
    row = np.repeat(np.arange(len(labels)), [len(found) for found in telling])
    kept, column = np.unique(np.concatenate(telling), return_inverse=True)
    value = ratio[kept][column]
    # Toxic documents are rare; weighing both kinds equally keeps the score from hiding them.
    weigh = np.where(toxic, 0.5 / n_toxic, 0.5 / n_clean)
    # This step length keeps accelerated descent on the logistic loss stable.
    rate = 4 / (1 + np.bincount(row, value ** 2, len(labels)) @ weigh)
    weights, bias = np.zeros(len(kept)), 0.0
    ahead, ahead_bias = weights, bias
    for step in range(steps):
        raw = np.bincount(row, value * ahead[column], len(labels)) + ahead_bias
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - toxic) * weigh
        grad = np.bincount(column, value * error[row], len(kept)) + penalty * ahead
        new, new_bias = ahead - rate * grad, ahead_bias - rate * error.sum()
        pace = step / (step + 3)
        ahead, ahead_bias = new + pace * (new - weights), new_bias + pace * (new_bias - bias)
        weights, bias = new, new_bias
    table = np.zeros(1 << BITS, np.float32)
    table[kept] = weights * ratio[kept]
    return ToxicityModel(table, float(bias))


def fit(documents: DataFrame, labels: DataFrame, usable: Column,
        max_rows: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from a bounded sample of the labelled documents that meet ``usable``."""
    sample = labelled_sample(documents, labels, "toxic", usable, max_rows)

    def fit_one(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        seen = np.zeros(1 << BITS, dtype=bool)
        model = fit_weights([ngram_buckets(text, seen) for text in rows["text"]],
                            rows["label"].to_numpy())
        return pd.DataFrame({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    fitted = (sample.groupBy().applyInPandas(fit_one, "weights binary, bias double")
              .collect())
    if not fitted:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 0.0)
    return ToxicityModel(np.frombuffer(fitted[0].weights, np.float32), fitted[0].bias)


def score_texts(spark: SparkSession, model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function that scores texts from 0 (clean) to 1 (toxic)."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield shared.value.score(texts)

    return score


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out third.

    One row per document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score
    of 0.7 on).
    """
    documents = read_documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    held_out = fold_of(F.col("doc_id"), 3) == 1
    score = score_texts(spark, fit(documents, labels, ~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
