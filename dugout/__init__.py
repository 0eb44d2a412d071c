"""Spark analytics for head-to-head fantasy football draft leagues."""
