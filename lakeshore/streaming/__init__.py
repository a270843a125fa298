"""Structured Streaming jobs: latest-row tables kept by key and landed-file ingestion."""
