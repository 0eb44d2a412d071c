"""Column expressions that implement the game rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dugout.rules import (
    ACCEPTED,
    DRAW,
    LOSE,
    RESULT_POINTS,
    AVERAGE_TEAM_NAME,
    STARTERS,
    UNKNOWN,
    WAIVER,
    WIN,
)


def team_name() -> Column:
    """Return the team name, with a default for the unnamed average team in odd-sized leagues."""
    return F.coalesce("entry_name", F.lit(AVERAGE_TEAM_NAME))


def side_result() -> Column:
    """Return the match result for one team, based only on the scores."""
    team = F.col("team_points")
    opponent = F.col("opponent_points")
    return (
        F.when(team > opponent, WIN)
        .when(team < opponent, LOSE)
        .when(team == opponent, DRAW)
        .otherwise(UNKNOWN)
    )


def result_points(result: Column) -> Column:
    """Return the league points for a result, or null if the result is unknown."""
    return F.coalesce(
        *(F.when(result == name, points) for name, points in RESULT_POINTS.items())
    )


def is_starter(n_starters: int = STARTERS) -> Column:
    """Return whether a pick is in the starting lineup. A null position counts as benched."""
    return F.coalesce(F.col("position") <= n_starters, F.lit(False))


def is_appearance() -> Column:
    """Return whether a stat row records any minutes played."""
    return F.expr("coalesce(stat = 'minutes' AND value > 0, false)")


def is_accepted() -> Column:
    """Return whether a transfer request was accepted."""
    return F.col("result").eqNullSafe(ACCEPTED)


def is_waiver() -> Column:
    """Return whether a transfer request is a waiver claim."""
    return F.col("kind").eqNullSafe(WAIVER)


def full_name() -> Column:
    """Concatenate a player's first and second names without trimming whitespace."""
    return F.concat_ws(" ", "first_name", "second_name")


def price_in_millions(price_col: str = "value") -> Column:
    """Convert a feed price from tenths of a million to millions."""
    return F.col(price_col) / 10


def overall_pick(picks_per_round: int | Column) -> Column:
    """Return the overall draft pick number across all rounds."""
    return (F.col("round").cast("long") - 1) * picks_per_round + F.col("pick")
