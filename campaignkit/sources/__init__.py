"""Readers and writers: Parquet tables, CSV folders, JDBC databases and message topics."""
