"""Sinks for per-league exports and tables that are updated over time."""
