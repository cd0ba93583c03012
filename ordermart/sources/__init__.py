"""Declared raw schemas, source scans and table sinks."""
