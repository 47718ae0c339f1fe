"""Source mixing against shares dealt out one by one, and the words that a mix takes."""

import random
from collections import Counter

import pytest

from strata.llm import source_mixing


def dealt(sizes, weights, total, max_repeats):
    """Share out ``total`` by weight; take back what exceeds a limit and share that again."""
    targets, left = dict.fromkeys(sizes, 0.0), total
    while left > 1e-6:
        open_ = {s for s in sizes if targets[s] < max_repeats * sizes[s] and weights[s] > 0}
        if not open_:
            break
        whole = sum(weights[s] for s in open_)
        for s in open_:
            targets[s] += left * weights[s] / whole
        left = 0.0
        for s in open_:
            over = max(0.0, targets[s] - max_repeats * sizes[s])
            targets[s] -= over
            left += over
    return targets


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_sharing(spark, seed):
    pick = random.Random(seed)
    sizes = {f"s{i}" if i else None: pick.choice([0, 3, 50, 1_000, 20_000]) for i in range(12)}
    weights = {s: float(pick.choice([0, 1, 2, 5])) for s in sizes}
    rows = spark.createDataFrame([(s, n, weights[s]) for s, n in sizes.items()],
                                 "source string, source_size bigint, weight double")
    share, limit = pick.choice([(1.5, 2.0), (0.3, 1.0), (9.0, 2.0)])
    found = source_mixing.source_targets(rows, share, limit).collect()
    expected = dealt(sizes, weights, share * sum(sizes.values()), limit)
    assert {r.source: r.target for r in found} == pytest.approx(
        {s: t for s, t in expected.items() if weights[s]}, abs=1e-3)


def test_mix_repeats_whole_rows(spark):
    rows = [(i, f"w{i} w w", ["a", "b", None][i % 3], -1.0) for i in range(3_000)]
    rows += [(3_000, None, "a", 0.0), (3_001, "\t ", "c", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, target double")
    weights = spark.createDataFrame([("a", 1.0), ("b", 3.0), (None, 4.0)],
                                    "source string, weight double")
    mix = source_mixing.mixed(docs, weights, total_share=1.0, max_repeats=1.5)
    assert mix.columns == docs.columns
    found = Counter(tuple(r) for r in mix.collect())
    assert found == Counter(tuple(r) for r in source_mixing.mixed(
        docs.repartition(7), weights, total_share=1.0, max_repeats=1.5).collect())
    assert set(found) <= set(rows) and max(found.values()) == 2
    taken = Counter()
    for (_, _, source, _), times in found.items():
        taken[source] += times
    # Words: 3,000 a source. Wanted: 9,000 in all, at most 4,500 from each.
    assert taken["a"] == pytest.approx(375, abs=60) and taken["b"] == pytest.approx(1_125, abs=60)
    assert taken[None] == pytest.approx(1_500, abs=75) and not taken["c"]


def test_report_of_a_mix(spark, tmp_path):
    pick = random.Random(1)
    rows = [(i, " ".join(["x"] * pick.randint(0, 60)), pick.choice(["a", "b", "é", None]))
            for i in range(4_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = source_mixing.source_mix(spark, str(tmp_path)).join(docs, "doc_id").toPandas()
    assert len(found) == len(rows) and (found["taken"] <= 2 * found["size"]).all()
    sizes = found.groupby("source", dropna=False)["size"].sum()
    expected = dealt(dict(enumerate(sizes)), {0: 5, 1: 2, 2: 1, 3: 5}, 1.5 * sizes.sum(), 2.0)
    for i, (_, group) in enumerate(found.groupby("source", dropna=False)):
        assert group.target.iloc[0] == pytest.approx(expected[i])
        assert group.taken.sum() == pytest.approx(expected[i], rel=0.08)


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert source_mixing.source_mix(spark, str(tmp_path)).isEmpty()
