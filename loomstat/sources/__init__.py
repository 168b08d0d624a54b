"""Readers and writers: Parquet tables, text, CSV, JSON Lines, JDBC, Hadoop formats, streams."""
