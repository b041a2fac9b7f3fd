"""Structured Streaming jobs that keep quote tables current as files land."""
