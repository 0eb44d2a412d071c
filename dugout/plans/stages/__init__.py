"""Intermediate stages between the source feeds and published tables, each exposed as a table."""
