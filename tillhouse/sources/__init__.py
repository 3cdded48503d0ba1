"""I/O for landed CSV files, Parquet tables, the catalog and scratch space."""
