"""Partitioned Parquet writes.

Rows are spread with a ``rebalance`` on the partition columns before the write: with adaptive
execution on, Spark splits a partition value holding a large share of the rows over several
tasks and merges small ones, so each day directory gets few files and a hot day does not
funnel through one task.

While writing, the smallest partition adaptive execution may merge into is lowered to one
byte. Large writes are unaffected (they still merge towards the advisory size), but a small
batch spread over many days is written by all cores instead of one task opening every day's
file in turn.
"""

from __future__ import annotations

import contextlib
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MIN_COALESCED_SIZE = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


_LOCK = threading.Lock()
_ACTIVE = {"writes": 0, "saved": None}


@contextlib.contextmanager
def _spread_small_writes(spark: SparkSession):
    """Lower the setting for the duration of the outermost of any concurrent writes."""
    with _LOCK:
        if _ACTIVE["writes"] == 0:
            _ACTIVE["saved"] = spark.conf.get(MIN_COALESCED_SIZE, None)
            spark.conf.set(MIN_COALESCED_SIZE, "1")
        _ACTIVE["writes"] += 1
    try:
        yield
    finally:
        with _LOCK:
            _ACTIVE["writes"] -= 1
            if _ACTIVE["writes"] == 0:
                if _ACTIVE["saved"] is None:
                    spark.conf.unset(MIN_COALESCED_SIZE)
                else:
                    spark.conf.set(MIN_COALESCED_SIZE, _ACTIVE["saved"])

ORDER_DAY_PARTITIONS = ("order_year", "order_month", "order_day")


def _prepared(df: DataFrame, partition_by) -> DataFrame:
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_partitioned(df: DataFrame, path: str, mode: str,
                      partition_by=ORDER_DAY_PARTITIONS,
                      max_records_per_file: int | None = None,
                      keep_other_partitions: bool = False,
                      derive: Callable[[DataFrame], DataFrame] | None = None) -> int:
    """Write ``df`` to ``path`` partitioned by ``partition_by``; return the rows written.

    The row count is observed while writing, not by a second pass. Null partition values go
    to Spark's default partition directory. With ``keep_other_partitions``, an overwrite replaces
    only the partitions that ``df`` has rows for. ``derive`` adds columns that follow from the
    others once the rows are spread, so that these columns are never moved.
    """
    obs = Observation()
    spread = _prepared(df, partition_by)
    rows = spread if derive is None else derive(spread)
    observed = rows.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if keep_other_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with _spread_small_writes(df.sparkSession):
        writer.parquet(path)
    return int(obs.get.get("rows", 0) or 0)


def overwrite_partitioned(df: DataFrame, path: str, partition_by=ORDER_DAY_PARTITIONS) -> int:
    """Replace the whole table at ``path``; no row of the earlier table remains."""
    return write_partitioned(df, path, "overwrite", partition_by)


def append_partitioned(df: DataFrame, path: str, partition_by=ORDER_DAY_PARTITIONS) -> int:
    """Add rows to the table at ``path`` without rewriting stored files."""
    return write_partitioned(df, path, "append", partition_by)
