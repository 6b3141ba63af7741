"""Structured Streaming jobs that keep totals current as rows arrive."""
