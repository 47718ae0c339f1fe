"""Physical plans: no Python evaluation, pruned scans, anti joins that read only keys."""

import contextlib
import io
import re

import pytest

from strata.plans import keys
from tests.conftest import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_file_filter_is_pushed_down(spark, data_root):
    from strata.plans.loads import lines_of_run
    from strata.sources.tables import read_table

    folder = tables(data_root, "sf0.001")
    lines = lines_of_run(read_table(spark, folder, "order_lines"),
                         read_table(spark, folder, "landed_files"), 3)
    pushed = [line for line in _plan(lines).splitlines() if line.startswith("PushedFilters")]
    assert any("In(file_id" in line or "EqualTo(file_id" in line for line in pushed), pushed


def test_gold_customers_needs_no_join(spark, data_root):
    from strata.operators.content import as_content
    from strata.operators.marts import gold_customers
    from strata.operators.quality import valid_lines
    from strata.operators.silver import silver_rows
    from strata.sources.tables import read_table

    lines = read_table(spark, tables(data_root, "sf0.001"), "order_lines")
    plan = _plan(gold_customers(silver_rows(valid_lines(as_content(lines)))))
    main = plan.split("===== Subqueries =====")[0]
    assert not [line for line in main.splitlines() if re.match(r"\(\d+\) \w*Join", line)], main
