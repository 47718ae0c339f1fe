"""Reading Parquet tables: sessions, named input tables, optional tables and schema-pinned reads."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


#: Parquet bytes of a table that one task reads at most. Order lines take 20 to 30 bytes each there, but
#: several hundred once a task groups them, so Spark's 128 MB would come to gigabytes.
SPLIT_SIZE = "16m"


def own_session(spark: SparkSession) -> SparkSession:
    """A new session with the settings of ``spark``, for changes that it shouldn't see."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and spark.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``, in parts of ``SPLIT_SIZE``."""
    session = own_session(spark)
    session.conf.set("spark.sql.files.maxPartitionBytes", SPLIT_SIZE)
    # The size is a setting of the session that reads. A view hands the table on to the caller's.
    view = f"table_{uuid.uuid4().hex}"
    session.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").createGlobalTempView(view)
    try:
        return spark.table(f"global_temp.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def _path_missing(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    name = cond() if cond else None
    return name == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err)


def read_optional(spark: SparkSession, path: str, schema: StructType | None = None,
                  folders: list[str] | None = None) -> DataFrame | None:
    """The stored table at ``path``, or None if nothing was ever written there.

    Only a missing path means "no table"; every other failure is raised, because treating an
    unreadable table as empty would make the next incremental load append duplicates.

    With ``folders``, partition folders relative to ``path``, only those that exist are listed
    and read.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    if folders is not None:
        reader = reader.option("basePath", path)
        path = f"{path}/{{{','.join(folders)}}}"
    try:
        df = reader.parquet(path)
        df.schema  # resolve now, so a missing path surfaces here
        return df
    except AnalysisException as err:
        if _path_missing(err):
            return None
        raise


def read_pinned(spark: SparkSession, path: str, schema: StructType,
                folders: list[str] | None = None) -> DataFrame:
    """Read a layer under its recorded schema; absent columns read as null.

    Pinning the schema keeps zero-padded text partition values as text (``'02'``, not 2) and
    lets files written before a column was added read back beside newer ones. A table that
    was never written reads as empty. ``folders`` limits the read to some partition folders.
    """
    df = None if folders == [] else read_optional(spark, path, schema, folders)
    return df if df is not None else spark.createDataFrame([], schema)
