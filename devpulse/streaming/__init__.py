"""Continuous ingest of landing archive files with Structured Streaming."""
