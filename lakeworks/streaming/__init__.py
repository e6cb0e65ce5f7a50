"""Structured Streaming jobs: raw message capture, decoded and filtered payments, incremental,
partitioned and windowed totals, landed-file ingestion and the stream-stream order-line join."""
