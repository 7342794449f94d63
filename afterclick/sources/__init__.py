"""Data I/O: schemas, Parquet and CSV datasets, persisted tables and working directories."""
