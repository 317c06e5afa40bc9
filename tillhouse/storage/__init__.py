"""Storage layer: Parquet tables with atomic commits, the catalog, and scratch space."""
