"""Structured Streaming jobs that keep marts and history current."""
