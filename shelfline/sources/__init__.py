"""I/O for Parquet tables, delimited files, the two feeds and scratch space."""
