"""Generic DataFrame operators with no football-specific logic."""
