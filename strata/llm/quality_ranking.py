"""Document quality learned from preferences: a Bradley-Terry model over text signals.

Each labelled pair of a good and a poor document says "this one rather than that one". The
chance of such a preference is modelled as the logistic function of the difference of two
document scores, each a weighted sum of the document's text signals, so a logistic regression
without intercept on signal differences yields the weights. A quantile of the labelled
documents' scores, at the share of poor ones among them, is the threshold; the published score
is shifted so that it lies at ``KEEP_FROM``.

Defined results: null and blank texts have all signals at zero; equal texts score equally;
columns other than the text are never read. Without labels of both kinds there is no
preference to learn from, and every document gets the score ``KEEP_FROM``, which keeps it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import fold_of, known_labels, placed, read_documents, stored

#: Score from which a document counts as good.
KEEP_FROM = 0.3
#: Preferences each good document takes part in.
PAIRS_EACH = 4

SIGNALS = ("symbols", "exclamations", "capitals", "digits", "sentence_marks", "long_words",
           "short_words", "repeated_words", "top_word", "repeated_lines", "compression",
           "is_short")


def text_signals(text: str | None) -> list[float]:
    """The document's ``SIGNALS``, each between 0 and about 1."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * len(SIGNALS)
    size = len(raw)
    chars = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    letters = max(1, chars[65:91].sum() + chars[97:123].sum())
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    distinct, counts = np.unique(np.fromiter(map(hash, words), np.int64, len(words)),
                                 return_counts=True)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return [
        min(1.0, 10 * sum(int(chars[c]) for c in b"#$%&*<>|=~^\\{}[]") / size),
        min(1.0, 10 * float(chars[33] + chars[63]) / size),
        float(chars[65:91].sum() / letters),
        float(chars[48:58].sum() / size),
        min(1.0, 10 * float(chars[44] + chars[46]) / size),
        float((lengths > 20).mean()),
        float((lengths < 3).mean()),
        1 - len(distinct) / len(words),
        float(counts.max() / len(words)),
        1 - len(set(lines)) / len(lines),
        min(1.0, len(zlib.compress(raw, 1)) / size),
        float(len(words) < 20),
    ]


@dataclass(frozen=True)
class QualityModel:
    """A weight per signal, and the score at the threshold."""

    weights: np.ndarray
    threshold: float

    def score(self, texts: pd.Series) -> pd.Series:
        raw = np.array([text_signals(t) for t in texts]).reshape(-1, len(SIGNALS)) @ self.weights
        shift = np.log(KEEP_FROM / (1 - KEEP_FROM))
        # Rounded, so that a text right at the threshold is kept on every machine.
        return pd.Series((1 / (1 + np.exp(-np.clip(raw - self.threshold + shift, -30, 30))))
                         .round(9))


def preference_pairs(signals: DataFrame, pairs_each: int = PAIRS_EACH) -> DataFrame:
    """(label, difference): signals of a good minus those of a poor document, or the reverse.

    ``signals`` holds (doc_id, label, signals) of the labelled documents. Every good one meets
    ``pairs_each`` poor ones chosen by hash, so the pairs grow with the documents, not with
    their square. Half of them are turned round, as a classifier needs both outcomes.
    """
    poor = signals.where("label = 0")
    n_poor = max(1, poor.count())
    poor = placed(poor, "doc_id", "signals").select("place", F.col("signals").alias("poor"))
    good = (signals.where("label > 0")
            .select("doc_id", "signals", F.explode(F.sequence(F.lit(1), F.lit(pairs_each)))
                    .alias("turn"))
            .withColumn("place", F.pmod(F.xxhash64("doc_id", "turn"), F.lit(n_poor))))
    sign = F.when(F.pmod(F.xxhash64("turn", "doc_id"), F.lit(2)) == 0, 1.0).otherwise(-1.0)
    return (good.join(poor, "place").withColumn("sign", sign)
            .select((F.col("sign") > 0).cast("double").alias("label"),
                    F.zip_with("signals", "poor", lambda a, b: a - b).alias("difference"), "sign")
            .select("label", F.transform("difference", lambda d: d * F.col("sign"))
                    .alias("difference")))


def fit(documents: DataFrame, labels: DataFrame, usable: Column) -> QualityModel:
    """Learn from all labelled documents that meet ``usable``, a condition on ``doc_id``."""
    signals_of = F.pandas_udf(lambda texts: texts.map(text_signals), "array<double>")
    # Texts are measured before the join, so that only their few signals are moved.
    measured = documents.where(usable).select("doc_id", signals_of("text").alias("signals"))
    known = stored(measured.join(known_labels(labels, "quality", usable), "doc_id")
                   .select("doc_id", "label", "signals"), "signals")
    kinds = {bool(row.good): row.n for row in
             known.groupBy((F.col("label") > 0).alias("good")).agg(F.count("*").alias("n"))
             .collect()}
    if len(kinds) < 2:
        return QualityModel(np.zeros(len(SIGNALS)), 0.0)
    pairs = preference_pairs(known).select("label", array_to_vector("difference")
                                           .alias("features"))
    ranking = LogisticRegression(fitIntercept=False, regParam=1e-4, maxIter=50).fit(pairs)
    weights = ranking.coefficients.toArray()
    raw = F.pandas_udf(lambda signals: pd.Series(np.stack(signals) @ weights), "double")
    # The threshold lies halfway between the two scores where the share of poor ones ends.
    border = (placed(known.select(raw("signals").alias("raw")), "raw")
              .where(F.col("place").isin(kinds[False] - 1, kinds[False]))
              .agg(F.avg("raw")).first())
    return QualityModel(weights, float(border[0]))


def score_texts(spark: SparkSession, model: QualityModel) -> Callable[[Column], Column]:
    """A column function that scores texts from 0 (poor) to 1 (good)."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield shared.value.score(texts)

    return score


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside the held-out fifth.

    One row per document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score
    of ``KEEP_FROM`` on).
    """
    documents = read_documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    score = score_texts(spark, fit(documents, labels, ~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int")))
