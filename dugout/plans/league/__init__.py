"""Members, matches, league tables and team ratings."""
