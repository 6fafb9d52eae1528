"""Structured Streaming jobs: incremental upload ingest and once-per-record scoring."""
