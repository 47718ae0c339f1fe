"""Every job with reference SQL equals that SQL on the small and the odd tables."""

import pytest

from strata.operators.content import ORDER_LINE_COLUMNS
from strata.plans import customers, keys
from tests.conftest import tables
from tests.oracle import diff


def test_newest_line_without_order_number_sets_the_windows(spark, tmp_path):
    line = {c: None for c in ORDER_LINE_COLUMNS} | {"customer_id": "C1"}
    rows = [line | {"order_id": "O1", "order_date": "28/01/2015"},
            line | {"order_id": None, "order_date": "31/12/2018"}]
    schema = ", ".join(f"{c} string" for c in ORDER_LINE_COLUMNS)
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/order_lines.parquet")
    bounds = customers.trailing_window_bounds(spark, str(tmp_path)).collect()
    assert {(str(r.window_end), r.orders) for r in bounds} == {("2018-12-31", 0)}
