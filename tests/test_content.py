"""Grouping equal contents: exact for any text, and without moving whole lines where few columns count."""

import re

import pytest
from pyspark.sql import functions as F

from strata.operators.content import ESCAPE, SEPARATOR, grouped_rows, once_per_content
from strata.plans import keys, lineage
from tests.conftest import tables
from tests.test_plans import _plan


def test_grouped_rows_keep_every_text(spark):
    texts = [None, "", "a", SEPARATOR, ESCAPE, ESCAPE + "0", ESCAPE + "1", f"a{SEPARATOR}{ESCAPE}b"]
    rows = [(a, i % 2, b) for a in texts for b in texts for i in range(2)]
    df = spark.createDataFrame(rows + rows, "a string, n int, b string")
    assert set(map(tuple, grouped_rows(df).collect())) == set(rows)
    counted = grouped_rows(df, F.count("*").alias("copies")).collect()
    assert sorted(map(str, counted)) == sorted(map(str, [
        type(counted[0])(a=a, n=n, b=b, copies=2) for a, n, b in rows]))


def test_values_of_equal_contents_count_once(spark):
    df = spark.createDataFrame([("a", None), ("a", None), (None, "a"), ("b", "x")],
                               "a string, b string")
    assert sorted(r.v for r in once_per_content(df, F.lit(1).alias("v")).collect()) == [1, 1, 1]


def _widest_exchange(df) -> int:
    """The most columns that any shuffle of the plan moves."""
    moved = re.findall(r"\) Exchange\nInput \[(\d+)\]", _plan(df))
    return max(map(int, moved))


def test_version_diff_moves_only_files_with_versions(spark, data_root):
    plan = _plan(lineage.file_version_diff(spark, tables(data_root, "odd")))
    assert "LeftSemi" in plan
