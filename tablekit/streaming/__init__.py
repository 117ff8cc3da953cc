"""Structured Streaming jobs: incremental ingestion with checkpointed progress."""
