"""Jobs: each public function takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is the folder holding the input tables as ``<name>.parquet``. Constants named
``*_SQL`` state the same result as DuckDB SQL over views named like the input tables; tests
compare the two.
"""
