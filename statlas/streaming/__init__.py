"""Structured Streaming queries that incrementally update tables as extracts and corrections arrive."""
