"""Player points by gameweek.

These tables scale with the season, not with the number of leagues. Plans that read line-ups or
requests join to them, and Spark broadcasts them as long as they are small enough.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.game import is_appearance, price_in_millions
from dugout.functions.totals import total
from dugout.operators.lookups import with_join_hint
from dugout.operators.series import build_spine
from dugout.plans.players.catalogue import build_player_dimension
from dugout.rules import GAMEWEEKS, PLAYER_KEY, PLAYER_WEEK_KEY
from dugout.sources.tables import SCORE_LINES


def deduplicate_score_lines(score_lines: DataFrame) -> DataFrame:
    """Deduplicate score lines and rename ``element_id`` to ``element``."""
    lines = SCORE_LINES.distinct(score_lines, "points", "value")
    return lines.withColumnRenamed("element_id", "element")


def known_score_lines(lines: DataFrame, players: DataFrame) -> DataFrame:
    """Filter score lines to players who are still in the catalogue."""
    return lines.join(build_player_dimension(players), PLAYER_KEY, "left_semi")


def played_flag(lines: DataFrame) -> DataFrame:
    """Add ``played``: 1 if the score line records playing time, otherwise 0."""
    return lines.withColumn("played", is_appearance().cast("int"))


def player_week_totals(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum points per player and gameweek, and flag whether the player appeared in any fixture."""
    return (
        played_flag(lines)
        .groupBy(*PLAYER_WEEK_KEY, *extra_keys)
        .agg(total("points").alias("total_points"), F.max("played").alias("played"))
    )


def played_label(totals: DataFrame) -> DataFrame:
    """Replace ``played`` with the published ``minutes_played``, which is 'yes' or 'no'."""
    return totals.withColumn(
        "minutes_played", F.expr("if(played > 0, 'yes', 'no')")
    ).drop("played")


def player_spine(players: DataFrame, gameweeks: int = GAMEWEEKS) -> DataFrame:
    """Build a spine with one row per catalogue player and gameweek."""
    return build_spine(build_player_dimension(players), "gw", gameweeks)


def densify_scores(spine: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join totals to a player-week spine. Weeks without score lines have null totals."""
    return spine.join(totals, PLAYER_WEEK_KEY, "left")


def build_dense_week_stats(
    score_lines: DataFrame, players: DataFrame, gameweeks: int = GAMEWEEKS
) -> DataFrame:
    """Return points and an appearance flag for every catalogue player and gameweek."""
    lines = known_score_lines(deduplicate_score_lines(score_lines), players)
    totals = played_label(player_week_totals(lines))
    player_weeks = densify_scores(player_spine(players, gameweeks), totals)
    return player_weeks.withColumn("total_points", F.col("total_points").cast("double"))


def aggregate_week_points(score_lines: DataFrame) -> DataFrame:
    """Sum ``points`` for each player-week with score lines, including uncatalogued players."""
    totals = player_week_totals(deduplicate_score_lines(score_lines))
    return totals.selectExpr(*PLAYER_WEEK_KEY, "total_points AS points")


def with_week_points(df: DataFrame, score_lines: DataFrame) -> DataFrame:
    """Add ``points`` for each row's player and gameweek, or 0 if there are no score lines."""
    points = with_join_hint(
        aggregate_week_points(score_lines), no_larger_than=score_lines
    )
    return df.join(points, PLAYER_WEEK_KEY, "left").fillna(0, ["points"])


def with_points_history(
    df: DataFrame, score_lines: DataFrame, player_column: str, output_column: str
) -> DataFrame:
    """Add the season history of the player in ``player_column`` as an array of (gw, points).

    Points can then be summed over any range of weeks without a range join or a shuffle of ``df``.
    """
    by_player = aggregate_week_points(score_lines).groupBy(
        "season", F.col("element").alias(player_column)
    )
    history = by_player.agg(
        F.collect_list(F.struct("gw", "points")).alias(output_column)
    )
    return df.join(history, ["season", player_column], "left")


def compute_season_value(
    players: DataFrame, score_lines: DataFrame, price_history: DataFrame
) -> DataFrame:
    """Sum each player's season points and compare them with minutes, price and catalogue total."""
    totals = (
        deduplicate_score_lines(score_lines)
        .groupBy("season", F.col("element").alias("id"))
        .agg(
            total("points").alias("points"),
            total("value", F.col("stat") == "minutes").alias("minutes"),
            F.count_if(is_appearance()).alias("appearances"),
        )
    )
    last_prices = price_history.groupBy("season", F.col("element_id").alias("id")).agg(
        F.max_by(price_in_millions(), F.struct("round", "src_pos")).alias("last_price")
    )
    return (
        players.select("season", "id", "total_points")
        .join(totals, ["season", "id"], "left")
        .fillna(0, ["points", "minutes", "appearances"])
        .join(last_prices, ["season", "id"], "left")
        .selectExpr(
            "season",
            "id",
            "points",
            "minutes",
            "appearances",
            "if(minutes > 0, 90 * points / minutes, NULL) AS points_per_90",
            "last_price",
            "if(last_price > 0, points / last_price, NULL) AS points_per_price",
            "total_points - points AS catalogue_gap",
        )
    )
