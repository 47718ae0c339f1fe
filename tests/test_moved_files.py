"""Files delivered again: the same files are found as by comparing every pair."""

import random

import pytest

from strata.operators.similar_sets import similar_sets
from strata.plans.moved_files import MOVED_FILE_REPORT_SQL, moved_file_report, repeated_files
from tests.conftest import tables
from tests.oracle import diff


def _similarity(a, b):
    return len(a & b) / len(a | b)


def _sets():
    """Made-up files: changed, extended and equal ones, and lines that occur almost everywhere."""
    pick = random.Random(5)
    sets = []
    for base in range(12):
        lines = [f"{base}-{i}" for i in range(pick.choice([1, 4, 5, 30, 200]))]
        for _ in range(6):
            kept = [line for line in lines if pick.random() > pick.choice([0, 0, 0.05, 0.2])]
            extra = [f"everywhere-{i}" for i in range(4)] if len(lines) > 5 else []
            sets.append(frozenset(kept + extra))
    return dict(enumerate((s for s in sets if s), 1))


@pytest.mark.parametrize("least", [0.3, 0.8, 1.0])
def test_pairs_equal_brute_force(spark, least):
    sets = _sets()
    items = spark.createDataFrame([(i, x) for i, s in sets.items() for x in s],
                                  "set_id bigint, item string")
    found = {(r.set_id, r.other_id): r.similarity for r in similar_sets(items, least).collect()}
    assert found == {(i, j): _similarity(a, b) for i, a in sets.items() for j, b in sets.items()
                     if i < j and _similarity(a, b) >= least}


def test_source_is_the_latest_of_the_most_similar_earlier_files(spark):
    sets = _sets()
    pick = random.Random(6)
    runs = {i: pick.randrange(5) for i in sets}
    items = spark.createDataFrame([(i, x) for i, s in sets.items() for x in s],
                                  "file_id bigint, item string")
    files = spark.createDataFrame(list(runs.items()), "file_id bigint, batch_id bigint")
    expected = {}
    for i, a in sets.items():
        earlier = [(_similarity(a, b), runs[j], j) for j, b in sets.items()
                   if (runs[j], j) < (runs[i], i) and _similarity(a, b) >= 0.8]
        if earlier:
            expected[i] = max(earlier)[2], max(earlier)[0]
    found = repeated_files(items, files).collect()
    assert {r.file_id: (r.source_file_id, r.similarity) for r in found} == expected
    assert repeated_files(items.limit(0), files).isEmpty()


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
def test_equals_reference_sql(spark, data_root, dataset):
    folder = tables(data_root, dataset)
    problem = diff(moved_file_report(spark, folder), folder, MOVED_FILE_REPORT_SQL)
    assert problem is None, problem
