"""Readers and writers: raw tables with declared schemas, Parquet sinks, lookups and run reports."""
