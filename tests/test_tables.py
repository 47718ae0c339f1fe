import random

from strata.sources import tables


def test_large_tables_are_read_in_small_parts(spark, tmp_path, monkeypatch):
    # Random digits, made up for this test: they hardly compress.
    digits = random.Random(1)
    rows = [(n, str(digits.getrandbits(400))) for n in range(8000)]
    (spark.createDataFrame(rows, "id long, text string").coalesce(1).write
     .option("parquet.block.size", 64 * 1024).parquet(f"{tmp_path}/numbers.parquet"))
    monkeypatch.setattr(tables, "SPLIT_SIZE", "128k")
    kept = spark.conf.get("spark.sql.files.maxPartitionBytes")
    read = tables.read_table(spark, str(tmp_path), "numbers")
    assert read.rdd.getNumPartitions() >= 5
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == kept
    # The table belongs to the session it was asked for with.
    read.createOrReplaceTempView("numbers_read")
    assert spark.sql("SELECT count(*) FROM numbers_read").first()[0] == len(rows)
