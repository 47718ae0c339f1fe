"""Write jobs equal their reference SQL once read back."""

import pytest

from strata.plans import loads
from tests.conftest import tables
from tests.oracle import diff

FAST = [
    (loads.partitioned_overwrite, loads.PARTITIONED_OVERWRITE_SQL),
    (loads.quarantine_write, loads.QUARANTINE_WRITE_SQL),
    (loads.gold_sales_load, loads.GOLD_SALES_LOAD_SQL),
    (loads.gold_customers_refresh, loads.GOLD_CUSTOMERS_REFRESH_SQL),
]
PER_RUN = [
    (loads.incremental_load, loads.INCREMENTAL_LOAD_SQL),
    (loads.keyed_load_with_filters, loads.INCREMENTAL_LOAD_SQL),
    (loads.schema_evolving_append, loads.SCHEMA_EVOLVING_APPEND_SQL),
    (loads.write_audit, loads.WRITE_AUDIT_SQL),
    (loads.partitioned_append, loads.PARTITIONED_APPEND_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", FAST, ids=[j.__name__ for j, _ in FAST])
def test_fast_loads(spark, data_root, dataset, job, sql):
    folder = tables(data_root, dataset)
    problem = diff(job(spark, folder), folder, sql)
    assert problem is None, problem


@pytest.mark.parametrize("job,sql", PER_RUN, ids=[j.__name__ for j, _ in PER_RUN])
def test_per_run_loads(spark, data_root, job, sql):
    folder = tables(data_root, "sf0.001")
    problem = diff(job(spark, folder), folder, sql)
    assert problem is None, problem


def test_overwrite_leaves_no_earlier_rows(spark, tmp_path):
    from strata.sinks.writers import overwrite_partitioned
    from strata.sources.tables import read_pinned

    path = str(tmp_path / "t")
    schema = "x string, order_year string, order_month string, order_day string"
    big = spark.createDataFrame([(str(i), "2018", "01", f"{i % 28 + 1:02d}") for i in range(50)],
                                schema)
    small = spark.createDataFrame([("a", "2018", "02", "01"), ("b", None, None, None)], schema)
    assert overwrite_partitioned(big, path) == 50
    assert overwrite_partitioned(small, path) == 2
    back = read_pinned(spark, path, small.schema)
    assert sorted(tuple(r) for r in back.select("x", "order_month").collect()) == \
        [("a", "02"), ("b", None)]


def test_gold_sales_in_two_parts_equals_one_load(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from strata.operators.content import as_content
    from strata.operators.marts import gold_sales
    from strata.operators.quality import valid_lines
    from strata.operators.silver import silver_rows
    from strata.sources.tables import read_pinned, read_table

    folder = tables(data_root, "odd")
    silver = silver_rows(valid_lines(as_content(read_table(spark, folder, "order_lines"))))
    schema = gold_sales(silver).schema
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    loads.load_gold_sales(spark, silver, whole)
    early = F.coalesce(F.col("order_date") < F.lit("2017-01-01").cast("date"), F.lit(True))
    loads.load_gold_sales(spark, silver.where(early), parts)
    loads.load_gold_sales(spark, silver.where(~early), parts, schema)
    assert loads.load_gold_sales(spark, silver, parts, schema) == 0
    a = sorted(r.nk for r in read_pinned(spark, whole, schema).collect())
    b = sorted(r.nk for r in read_pinned(spark, parts, schema).collect())
    assert a == b and len(a) == len(set(a))


def test_concurrent_writes_restore_the_session(spark, tmp_path):
    from concurrent.futures import ThreadPoolExecutor

    from strata.sinks.writers import MIN_COALESCED_SIZE, append_partitioned

    before = spark.conf.get(MIN_COALESCED_SIZE, None)
    schema = "x string, order_year string, order_month string, order_day string"
    df = spark.createDataFrame([(str(i), "2018", "01", f"{i % 9 + 1:02d}") for i in range(30)], schema)
    with ThreadPoolExecutor(3) as pool:
        counts = list(pool.map(lambda i: append_partitioned(df, str(tmp_path / f"t{i}")), range(3)))
    assert counts == [30, 30, 30]
    assert spark.conf.get(MIN_COALESCED_SIZE, None) == before
