"""Structured Streaming jobs that keep reports and stored tables current as rows arrive."""
