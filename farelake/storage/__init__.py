"""Storage layer: Parquet tables in the Spark catalog and per-run scratch space."""
