"""Ingestion and auditing of live feeds and archive files."""
