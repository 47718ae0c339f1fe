"""Restated sales: replaced lines leave the total unless another path still delivers them."""

import datetime as dt

import pytest

from strata.operators.content import ORDER_LINE_COLUMNS
from strata.plans.restatement import RESTATED_SALES_BY_MONTH_SQL, restated_sales_by_month
from tests.conftest import tables
from tests.oracle import diff


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
def test_equals_reference_sql(spark, data_root, dataset):
    folder = tables(data_root, dataset)
    problem = diff(restated_sales_by_month(spark, folder), folder, RESTATED_SALES_BY_MONTH_SQL)
    assert problem is None, problem


def test_other_paths_keep_a_line_current(spark, tmp_path):
    day = dt.datetime(2018, 1, 1)
    files = [(1, "a.csv", 1, 10, day, ["x"]), (2, "a.csv", 2, 11, day, ["x"]),
             (3, "b.csv", 1, 12, day, ["x"])]
    spark.createDataFrame(files, "file_id bigint, path string, batch_id bigint, size_bytes bigint, "
                          "modified timestamp, header array<string>").write.parquet(
        str(tmp_path / "landed_files.parquet"))
    lines = [(1, 1, "o1", "5"), (2, 1, "o2", "7"), (3, 1, "o3", "1"), (1, 2, "o1", "6"),
             (2, 2, "o3", "1.0"), (1, 3, "o2", "7")]
    texts = [c for c in ORDER_LINE_COLUMNS if c not in ("order_id", "order_date", "sales")]
    spark.createDataFrame(
        [(r, f, o, "03/02/2018", s, *[None] * len(texts)) for r, f, o, s in lines],
        "row_id bigint, file_id bigint, order_id string, order_date string, sales string, "
        + ", ".join(f"{c} string" for c in texts)).write.parquet(str(tmp_path / "order_lines.parquet"))
    row, = restated_sales_by_month(spark, str(tmp_path)).collect()
    # Of the first version of a.csv, o1 was corrected; b.csv still delivers o2.
    assert (row.order_yyyymm, row.stored_sales, row.current_sales, row.replaced_rows) == (
        "2018-02", 19, 14, 1)
