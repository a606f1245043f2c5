"""Structured Streaming jobs: incremental ingest, running page counts, watch-list alerts."""
