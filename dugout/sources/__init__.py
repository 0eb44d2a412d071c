"""Source tables, raw API responses and the feeds they contain."""
