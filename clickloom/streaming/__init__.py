"""Structured Streaming jobs that update tables incrementally and resume with exactly-once semantics."""
