"""Output storage: Parquet tables, report directories and shared scratch space."""
