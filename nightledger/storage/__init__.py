"""Storage layer: published Parquet folders and scratch tables on shared storage."""
