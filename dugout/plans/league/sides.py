"""Reshape matches into one row per side, the input to all league statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.functions.game import result_points, side_result
from dugout.rules import DRAW, LEAGUE_KEY, LOSE, WIN
from dugout.sources.tables import MATCHES

MATCH_VALUES = [
    "league_entry_2",
    "finished",
    "league_entry_1_points",
    "league_entry_2_points",
]


def deduplicate_matches(matches: DataFrame) -> DataFrame:
    """Return one row per match."""
    return MATCHES.distinct(matches, *MATCH_VALUES)


def is_settled() -> Column:
    """Return a predicate for finished matches where both scores are non-null."""
    has_scores = F.isnotnull("league_entry_1_points") & F.isnotnull(
        "league_entry_2_points"
    )
    return F.col("finished") & has_scores


def stack_sides(matches: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot each match into two rows, one with each side as ``team``, in a single pass."""
    side_structs = (
        f"""struct(league_entry_{team_no} AS team, league_entry_{opponent_no} AS opponent,
            league_entry_{team_no}_points AS team_points,
            league_entry_{opponent_no}_points AS opponent_points)"""
        for team_no, opponent_no in ((1, 2), (2, 1))
    )
    inline_expr = f"inline(array({', '.join(side_structs)}))"
    return matches.selectExpr(
        *LEAGUE_KEY, "event AS gw", "finished", inline_expr, *extra_cols
    )


def match_outcomes(sides: DataFrame) -> DataFrame:
    """Add ``team_result``, which is unknown if either score is missing."""
    return sides.withColumn("team_result", side_result())


def with_match_points(sides: DataFrame) -> DataFrame:
    """Add the points difference and the league points awarded for ``team_result``."""
    return sides.withColumns(
        {
            "points_difference": F.expr("team_points - opponent_points"),
            "result_points": result_points(F.col("team_result")),
        }
    )


def get_scored_sides(matches: DataFrame) -> DataFrame:
    """Return both sides of every match with result and points. An unplayed 0-0 counts as a draw."""
    return with_match_points(match_outcomes(stack_sides(deduplicate_matches(matches))))


def settled_sides(matches: DataFrame) -> DataFrame:
    """Return both sides of every settled match with result and points."""
    return get_scored_sides(matches.filter(is_settled()))


def record_aggregates() -> dict[str, Column]:
    """Return the aggregates that compute a playing record from settled sides, keyed by alias."""
    result = F.col("team_result")
    aggregates = {
        "played": F.count("*"),
        "won": F.count_if(result == WIN),
        "drawn": F.count_if(result == DRAW),
        "lost": F.count_if(result == LOSE),
        "points_for": F.sum("team_points"),
        "points_against": F.sum("opponent_points"),
        "league_points": F.sum("result_points"),
    }
    return {name: aggregate.alias(name) for name, aggregate in aggregates.items()}
