"""Near duplicates and benchmark matches against brute force on small made-up corpora."""

import random

import pytest
from pyspark.sql import functions as F

from strata.llm import decontamination, simhash_dedup
from strata.llm.components import component_stars

WORDS = [f"w{i}" for i in range(400)]


def _corpus(seed):
    pick = random.Random(seed)
    texts = [" ".join(pick.choices(WORDS, k=pick.choice([2, 40, 300]))) for _ in range(25)]
    for text in texts[:12]:
        words = text.split()
        for _ in range(4):
            words[pick.randrange(len(words))] = pick.choice(WORDS)
            texts.append(" ".join(words))
    return [*texts, texts[0], texts[0], None, "", "one", "ONE", "long " * 100_000]


@pytest.mark.parametrize(("max_bits", "crowded"), [(2, 200), (2, 1), (1, 200), (1, 1), (0, 200)])
def test_near_duplicates_equal_brute_force(documents, max_bits, crowded):
    texts = _corpus(1)
    prints = [simhash_dedup.fingerprint(t, 3) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints)
                           if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits)
    found = simhash_dedup.near_duplicates(documents(*texts), 3, max_bits, crowded).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: g + 1 for i, g in
                                                         enumerate(group, 1)}


def test_no_documents(documents):
    assert simhash_dedup.near_duplicates(documents("x").limit(0)).isEmpty()


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 102), (102, 101), (7, 7), (1, 2)]
    found = component_stars(spark.createDataFrame(edges, "x bigint, y bigint")).collect()
    assert {(r.node, r.component) for r in found} == {(i, 1) for i in range(2, 61)} | {
        (101, 100), (102, 100)}


def test_benchmark_items_in_documents(spark, documents):
    pick = random.Random(3)
    items = [" ".join(pick.choices(WORDS, k=n)) for n in (40, 60, 12, 3)]
    edited = items[1].split()
    edited[1] = "changed"
    other = " ".join(pick.choices(WORDS, k=200))
    texts = [f"{other}. {items[0].upper()}, {other}", f"{other} {' '.join(edited)}", items[2],
             f"start {items[3]} end", other, " ".join(items[0].split()[:20]), None, "",
             f"{items[0]} {items[2]} {items[0]}", "long " * 100_000]
    benchmark = spark.createDataFrame(
        [(i, t, 1.0) for i, t in enumerate([*items, items[0], None, " "])],
        "item_id bigint, text string, similarity double")
    found = decontamination.benchmark_matches(documents(*texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {
        (1, 0, 200), (2, 1, 200), (3, 2, 0), (4, 3, 1), (9, 0, 0), (9, 2, 40)}
    assert {r.similarity == 1 for r in found if r.doc_id != 2} == {True}
    empty = benchmark.where(F.lit(False))
    assert decontamination.benchmark_matches(documents(*texts), empty).isEmpty()
    assert decontamination.benchmark_matches(documents("x").limit(0), benchmark).isEmpty()


def test_items_cut_short_by_the_document(spark, documents):
    pick = random.Random(4)
    items = [[f"i{k}w{n}" for n in range(44)] for k in range(20)]
    # Other items share the closing words, so the rarest shingles are the missing opening ones.
    shared = pick.choices(WORDS, k=36)
    items = [item[:8] + shared[:28] + item[36:] if k else item[:8] + shared for k, item in
             enumerate(items)]
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)],
                                      "item_id bigint, text string")
    found = decontamination.benchmark_matches(documents(" ".join(items[0][8:])), benchmark)
    assert [(r.item_id, r.first_word, r.similarity) for r in found.collect()] == [(0, 0, 0.8)]


def test_items_with_changed_last_words(spark, documents):
    # Few words differ, yet a fingerprint of all words would differ in many bits.
    pick = random.Random(466)
    item = [f"w{pick.randrange(400)}" for _ in range(pick.choice([31, 40, 49]))]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    found = decontamination.benchmark_matches(
        documents(" ".join([*item[:-3], "x0", "x1", "x2"])), benchmark).collect()
    assert [(r.item_id, r.first_word, r.similarity) for r in found] == [(1, 0, 0.8)]
