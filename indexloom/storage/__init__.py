"""Keyed Parquet tables, report export and scratch storage on any Hadoop-compatible file system."""
