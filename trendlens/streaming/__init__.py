"""Streaming forms of the jobs, built on Structured Streaming."""
