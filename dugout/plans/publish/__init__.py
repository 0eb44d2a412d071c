"""Publish the CSV and JSON files consumed by dashboards and web pages."""
