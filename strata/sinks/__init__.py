"""Sinks: partitioned writes, incremental loads, schema records, audits and the manifest."""
