"""Forecasts, probabilities, segments and recommendations."""
