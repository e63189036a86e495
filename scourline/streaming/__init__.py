"""Structured Streaming versions of the jobs, with exactly-once output across restarts."""
