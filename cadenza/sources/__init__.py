"""Readers and writers: staging Parquet, raw budget files, remote rate services, warehouse sinks."""
