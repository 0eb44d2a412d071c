"""Ingestion of raw responses into stored tables: loading, merging and auditing."""
