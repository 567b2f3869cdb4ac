"""I/O for Parquet, CSV, SQL dumps, stored tables and the shared working directory."""
