"""Toxicity, quality and language models on small made-up corpora with held-out documents."""

import itertools
import random

from pyspark.sql import functions as F

from strata.llm import language_spans, quality_ranking, toxicity

PLAIN = "the river bends slowly past old stone houses where people talk about weather".split()
GERMAN = "der alte fluss fließt langsam durch das tal und über die grünen wiesen".split()
ODD = [None, "", " \n ", "42 %", "word " * 50_000]


def _texts(words, n, seed, size=60):
    pick = random.Random(seed)
    return [" ".join(pick.choices(words, k=size)) for _ in range(n)]


def _labels(spark, name, values):
    rows = [(i, v) for i, v in enumerate(values, 1)]
    return spark.createDataFrame([*rows, rows[0], (10**9, 1), (2, None)],
                                 f"doc_id bigint, {name} int")


def test_toxicity_of_held_out_texts(spark, documents):
    clean = _texts(PLAIN, 90, 1)
    toxic = [f"{text} you vile grumblewort" for text in _texts(PLAIN, 90, 2)]  # made-up insult
    docs = documents(*clean, *toxic, *ODD)
    model = toxicity.fit(docs, _labels(spark, "toxic", [0] * 90 + [1] * 90),
                         F.col("doc_id") % 3 != 1)
    scores = [r.s for r in docs.orderBy("doc_id").select(
        toxicity.score_texts(spark, model)("text").alias("s")).collect()]
    assert max(scores[:90]) < 0.7 <= min(scores[90:180])
    assert all(0 <= s < 0.7 for s in scores[180:]) and scores[180] == scores[181]


def test_quality_of_held_out_texts(spark, documents):
    good = _texts(PLAIN, 60, 3)
    poor = [" ".join(f"{w}###" for w in text.split()) for text in _texts(PLAIN, 30, 4)]
    docs = documents(*good, *poor, *ODD)
    model = quality_ranking.fit(docs, _labels(spark, "quality", [1] * 60 + [0] * 30),
                                F.col("doc_id") % 5 != 0)
    scores = [r.s for r in docs.orderBy("doc_id").select(
        quality_ranking.score_texts(spark, model)("text").alias("s")).collect()]
    assert max(scores[60:90]) < quality_ranking.KEEP_FROM <= min(scores[:60])
    assert all(0 <= s <= 1 for s in scores)


def test_quality_learns_from_every_label(spark):
    """One poor document among 40,000 good ones is enough to tell poor texts."""
    ids = spark.range(40_000).withColumnRenamed("id", "doc_id")
    is_poor = F.col("doc_id") == 7
    docs = ids.select("doc_id", F.when(is_poor, "### $$$ " * 30).otherwise(
        F.concat(F.lit(" ".join(PLAIN * 3) + " "), "doc_id")).alias("text"))
    labels = ids.select("doc_id", F.when(is_poor, 0).otherwise(1).alias("quality"))
    model = quality_ranking.fit(docs, labels, F.lit(True))
    scores = docs.where("doc_id in (7, 8)").orderBy("doc_id").select(
        quality_ranking.score_texts(spark, model)("text").alias("s")).collect()
    assert scores[0].s < quality_ranking.KEEP_FROM <= scores[1].s


def test_nothing_to_learn_from(spark, documents):
    docs, none = documents("some text", None), spark.createDataFrame(
        [], "doc_id bigint, toxic int, quality int")
    every = F.lit(True)
    scores = docs.select(
        toxicity.score_texts(spark, toxicity.fit(docs, none, every))("text").alias("t"),
        quality_ranking.score_texts(spark, quality_ranking.fit(docs, none, every))("text")
        .alias("q"),
        language_spans.label_texts(spark, language_spans.fit(docs, every))("text").alias("l"))
    assert {(r.t, round(r.q, 6), r.l.lang) for r in scores.collect()} == {(0.5, 0.3, "und")}
    assert scores.where("t > 9").isEmpty() and toxicity.fit(docs.limit(0), none, every).bias == 0


def test_languages_and_spans(spark, documents):
    known = [(t, "en") for t in _texts(PLAIN, 30, 5)] + [(t, "de") for t in _texts(GERMAN, 30, 6)]
    known += [("река течёт медленно через старый город " * 5, "ru")] * 5
    mixed = " ".join(PLAIN * 3 + GERMAN * 2)
    docs = documents(*known, mixed, "река", "日本語", *ODD)
    model = language_spans.fit(docs, F.col("doc_id") <= 65)
    found = [r.f for r in docs.orderBy("doc_id").select(
        language_spans.label_texts(spark, model)("text").alias("f")).collect()]
    assert [f.lang for f in found[:65]] == [lang for _, lang in known]
    assert [(s.first_word, s.n_words, s.lang) for s in found[65].spans] == [
        (0, 3 * len(PLAIN), "en"), (3 * len(PLAIN), 2 * len(GERMAN), "de")]
    assert found[66].lang == "ru" and found[67].lang in ("de", "en", "ru")
    assert [f.lang for f in found[68:72]] == ["und"] * 4 and found[72].score == 1


def test_best_path_equals_brute_force():
    import itertools

    import numpy as np
    scores = np.random.default_rng(0).normal(size=(9, 3)) * 2
    offsets = np.array([0, 0, 5, 6, 9])
    path = language_spans.best_path(scores, offsets, 1.5)
    for start, end in zip(offsets, offsets[1:], strict=False):
        def value(states, start=start):
            return (sum(scores[start + i, s] for i, s in enumerate(states))
                    - 1.5 * sum(a != b for a, b in itertools.pairwise(states)))
        best = max(map(value, itertools.product(range(3), repeat=end - start)))
        assert abs(value(path[start:end]) - best) < 1e-9


def test_languages_are_learned_from_every_document(spark):
    # Made-up words of three letters, one a document.
    words = ["".join(w) for w in itertools.islice(itertools.product("abcdefghijklmnopqrs", repeat=3),
                                                  4000)]
    docs = spark.createDataFrame([(i, w, "xx") for i, w in enumerate(words)],
                                 "doc_id bigint, text string, lang string")
    learned = language_spans.fit(docs, F.lit(True)).table[:, 0]
    assert (learned[language_spans.letter_trigrams(words)[0]] > learned.min()).all()
