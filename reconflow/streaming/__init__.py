"""Incremental versions of the jobs, built on Structured Streaming."""
