"""I/O for Parquet tables, CSV folders, scratch space and incrementally updated tables."""
