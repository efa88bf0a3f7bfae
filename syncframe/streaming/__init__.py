"""Structured Streaming jobs: incremental sync from the HR change feed and live run summaries."""
