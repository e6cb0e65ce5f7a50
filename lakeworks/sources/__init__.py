"""Readers: Parquet and CSV tables, the distributed pandas CSV reader, incremental file streams
and message topics."""
