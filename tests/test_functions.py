"""Column functions on small hand-built rows, odd ones included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions import validation as V
from strata.functions.keys import content_key, legacy_key
from strata.functions.shipping import speed_bucket
from strata.functions.text import name_part_columns, normalize_name
from strata.operators import marts as M


def test_strict_date_parsing(spark):
    texts = ["29/02/2016", "31/02/2017", "12/13/2017", "2017-02-03", "5/3/2017", " 05/03/2017",
             "n/a", "", "   ", None, "\t"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: (r.d, r.s) for r in df.select(
        "t", V.parse_date("t").alias("d"), V.date_status("t").alias("s")).collect()}
    assert got["29/02/2016"] == (dt.date(2016, 2, 29), "valid")
    for bad in ["31/02/2017", "12/13/2017", "2017-02-03", "5/3/2017", " 05/03/2017", "n/a", "\t"]:
        assert got[bad] == (None, "invalid"), bad
    for missing in ["", "   ", None]:
        assert got[missing] == (None, "missing"), missing


def test_amount_parsing(spark):
    texts = ["12.50", " 1.5 ", "1e3", "-3.25", "+2", "$9.00", "1,204.50", "abc", "-", "12..5",
             "#VALUE!", "  ", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: (r.a, r.s) for r in df.select(
        "t", V.parse_amount("t").alias("a"), V.amount_status("t").alias("s")).collect()}
    assert got["1e3"] == (Decimal("1000.0000"), "valid")
    assert got[" 1.5 "] == (Decimal("1.5000"), "valid")
    assert got["-3.25"] == (Decimal("-3.2500"), "valid")
    for bad in ["$9.00", "1,204.50", "abc", "-", "12..5", "#VALUE!"]:
        assert got[bad] == (None, "invalid"), bad
    assert got["  "] == (None, "missing") and got[None] == (None, "missing")


def test_failed_columns_order(spark):
    df = spark.createDataFrame([("31/02/2018", "soon", "$9"), ("01/01/2018", "", "1")],
                               "order_date string, ship_date string, sales string")
    got = [r.f for r in df.select(V.failed_columns().alias("f")).collect()]
    assert got == [["order_date", "ship_date", "sales"], []]


def test_content_key_separates_null_positions(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None)], "x string, y string, z string")
    tagged = [r.k for r in df.select(content_key(["x", "y", "z"]).alias("k")).collect()]
    legacy = [r.k for r in df.select(legacy_key(["x", "y", "z"]).alias("k")).collect()]
    assert tagged[0] != tagged[1]
    assert legacy[0] == legacy[1]


def test_content_key_ignores_column_order_and_null_columns(spark):
    a = spark.createDataFrame([("1", "2")], "x string, y string")
    b = a.select("y", "x").withColumn("extra", F.lit(None).cast("string"))
    ka = a.select(content_key(a.columns)).first()[0]
    kb = b.select(content_key(b.columns)).first()[0]
    assert ka == kb and len(ka) == 64


def test_name_parts(spark):
    rows = [("Ann Lee",), ("  Bo  van Dam ",), ("Cyr",), ("   ",), (None,)]
    df = spark.createDataFrame(rows, "n string")
    parts = name_part_columns("n")
    got = [tuple(r) for r in df.select(*[e for e in parts.values()]).collect()]
    assert got == [("Ann", "Lee", 7), ("Bo", "Dam", 14), ("Cyr", None, 3), (None, None, 3),
                   (None, None, None)]


def test_speed_bucket_edges(spark):
    df = spark.createDataFrame([(-1,), (0,), (1,), (2,), (3,), (4,), (None,)], "d int")
    assert [r.b for r in df.select(speed_bucket("d").alias("b")).collect()] == \
        ["express", "express", "express", "standard", "standard", "slow", None]


def test_month_end_clamps(spark):
    df = spark.createDataFrame([(dt.date(2018, 2, 28),), (dt.date(2018, 2, 27),)], "d date")
    as_of = F.lit(dt.date(2018, 3, 31))
    got = [r.w for r in df.select(M.in_window(F.col("d"), as_of, 1).alias("w")).collect()]
    assert got == [True, False]


def test_header_normalisation():
    assert normalize_name("Product-ID") == "product_id"
    assert normalize_name("SUB-CATEGORY") == "sub_category"
    assert normalize_name(" Row  ID") == "_row__id"
    assert normalize_name(normalize_name("Order Date")) == "order_date"
