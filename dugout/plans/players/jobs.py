"""Jobs for player statistics, prices and ID mapping."""

from pyspark.sql import DataFrame, SparkSession

from dugout.operators.columns import cast_ids_to_string, require_rows
from dugout.plans.players import catalogue, prices, scoring
from dugout.sources.tables import (
    CLASSIC_PLAYERS,
    PLAYERS,
    PRICE_HISTORY,
    SCORE_LINES,
    read_tables,
)


def player_week_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points and appearances per catalogue player and gameweek, including empty weeks.

    Raises ValueError if there are no score lines, which indicates a failed download.
    """
    score_lines, players = read_tables(spark, data_dir, SCORE_LINES, PLAYERS)
    weekly_stats = scoring.build_dense_week_stats(
        require_rows(score_lines, "score lines"), players
    )
    return cast_ids_to_string(weekly_stats, "element").selectExpr(
        "season", "gw", "element AS number", "total_points", "minutes_played"
    )


def weekly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forward-filled price and weekly change per classic game player and gameweek.

    Uses the last record in each week and does not backfill before a player's first record.
    ``price_round`` is the gameweek that the price comes from.
    """
    return prices.build_price_calendar(
        *read_tables(spark, data_dir, CLASSIC_PLAYERS, PRICE_HISTORY)
    )


def player_season_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's season points per 90 minutes and per unit price, and the catalogue gap.

    Points and minutes are summed from the score lines. ``catalogue_gap`` is the catalogue's total
    minus the summed points.
    """
    return scoring.compute_season_value(
        *read_tables(spark, data_dir, PLAYERS, SCORE_LINES, PRICE_HISTORY)
    )


def player_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each player to their classic game ID by name, to detect incorrect price joins.

    ``verdict`` is 'same_id', 'other_id', 'ambiguous' (multiple name matches), or 'unmatched'.
    ``classic_id`` is only set for the first two.
    """
    return catalogue.build_crosswalk(
        *read_tables(spark, data_dir, PLAYERS, CLASSIC_PLAYERS)
    )
