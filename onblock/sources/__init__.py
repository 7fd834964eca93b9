"""Reading and writing: CSV exports, Parquet layers, versioned tables, releases, scratch space."""
