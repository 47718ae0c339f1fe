"""Ranked search against scoring every document for every query."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from strata.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked(texts, queries, k):
    docs = {i: terms(t) for i, t in texts if i is not None and terms(t)}
    n_docs, n_terms = len(docs), sum(map(len, docs.values()))
    out = set()
    for item in {i for i, _ in queries}:
        asked = {t for i, text in queries if i == item for t in terms(text)}
        scores = {}
        for i, words in docs.items():
            m = 50 + 50 * len(words) * n_docs // n_terms
            for t in asked & set(words):
                df, tf = sum(t in other for other in docs.values()), words.count(t)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                scores[i] = scores.get(i, 0) + weight * (10**9 * tf // (1000 * tf + 20 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out |= {(item, r, i, -s) for r, (s, i) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("limits", [{}, {"SEGMENT_TERMS": 300, "WINDOW": 8},
                                    {"SEGMENT_TERMS": 2_000, "WINDOW": 16, "SHORT": 0.3},
                                    {"QUERY_BYTES": 400}])
def test_rankings_equal_scoring_everything(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(ranked_search, name, value)
    pick = random.Random(len(limits))
    words = [f"w{i}" for i in range(60)]
    common = [1 / (i + 1) for i in range(60)]

    def text(n):
        return pick.choice([" ", "-", "_"]).join(pick.choices(words, common, k=n)).title()

    texts = [(i, text(pick.choice([1, 5, 30, 200]))) for i in range(250)]
    texts += [(300 + i, texts[7][1]) for i in range(20)]
    texts += [(400, None), (401, ""), (402, " .;\x00"), (403, "Éa éa 語x9"), (404, "w1 " * 30_000),
              (None, "w1 w2"), (2**60 + 1, "W3")]
    queries = [(i, text(pick.choice([1, 4, 40]))) for i in range(12)]
    queries += [(20, "éa unknown"), (21, None), (22, ""), (0, "w5 w5"), (None, "w2")]
    docs = spark.createDataFrame([(i, t, 5, 1) for i, t in texts],
                                 "doc_id bigint, text string, score int, item_id int")
    asked = spark.createDataFrame(queries, "item_id int, text string").withColumn("rank", F.lit(1))
    found = ranked_search.best_documents(docs, asked, k=15)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(row) for row in found.collect()} == ranked(texts, queries, 15)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert ranked_search.best_documents(docs.limit(0), asked).isEmpty()
    assert ranked_search.best_documents(docs, asked.limit(0)).isEmpty()
