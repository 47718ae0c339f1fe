"""Sources: named Parquet tables, landed CSV files and stored layer tables."""
