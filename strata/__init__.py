"""strata: a Spark-native layered ETL for retail order lines.

Raw order-line CSV exports land in a folder; strata moves them through three Parquet layers:

* bronze - distinct raw lines with content keys, lineage and order-day partitions,
* silver - validated, typed and enriched lines, with rejected lines kept in a quarantine,
* gold   - a sales table loaded incrementally and a customer table refreshed in full.

Every transform is a ``DataFrame -> DataFrame`` function built from Spark's built-in column
functions, so Catalyst plans, prunes and pushes down the work and Tungsten runs it in
generated code.
"""

__version__ = "0.1.0"
