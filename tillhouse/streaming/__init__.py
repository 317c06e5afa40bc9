"""Structured Streaming jobs that update tables as files and sales arrive, with exactly-once semantics."""
