"""Storage for job output: Parquet tables with atomic commits, staging areas and scratch space."""
