"""Readers and writers: Parquet tables, CSV, JSON, JDBC, the position store and its ledger."""
