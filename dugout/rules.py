"""Game rules, feed codes and entity keys."""

from collections.abc import Sequence

# Season length and squad sizes.
GAMEWEEKS = 38
SQUAD_SIZE = 15
STARTERS = 11

# The published draft board assumes this many picks per round, regardless of league size.
PICKS_PER_ROUND = 9

# Match results and the league points awarded for each.
WIN, DRAW, LOSE = "Win", "Draw", "Lose"
RESULT_POINTS = {WIN: 3, DRAW: 1, LOSE: 0}

# Published defaults for a missing team name, and for a missing player name or result.
AVERAGE_TEAM_NAME = "Average"
UNKNOWN = "Unknown"

# Transfer feed codes: the two request kinds, and the result of an accepted request.
WAIVER, FREE_AGENT = "w", "f"
ACCEPTED = "a"

# Playing positions by element_type.
PLAYING_POSITIONS = {1: "keeper", 2: "defender", 3: "midfielder", 4: "forward"}

# Ids are reassigned each season, so every key starts with `season`. A member has two ids: `team` in
# matches and `entry_id` in line-ups. The draft and transfer feeds call the latter `entry`.
LEAGUE_KEY = ["season", "league_id"]
LEAGUE_WEEK_KEY = [*LEAGUE_KEY, "gw"]
TEAM_KEY = [*LEAGUE_KEY, "team"]
ENTRY_KEY = [*LEAGUE_KEY, "entry_id"]
LINEUP_KEY = [*ENTRY_KEY, "gw"]
MANAGER_KEY = [*LEAGUE_KEY, "entry"]
PLAYER_KEY = ["season", "element"]
PLAYER_WEEK_KEY = [*PLAYER_KEY, "gw"]


def to_sort_key(key: Sequence[str]) -> list[str]:
    """Reorder key columns for sorting, which is fastest with a high-cardinality column first."""
    return sorted(key, key=lambda name: (name != "league_id", name == "season"))
