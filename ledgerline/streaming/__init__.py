"""Structured Streaming versions of the log and sales jobs."""
