"""Infer trades between managers from lineup changes, since no feed records them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.totals import sum_points_in_range
from dugout.operators.skew import GroupSizes
from dugout.plans.players.scoring import with_points_history
from dugout.plans.squads.ownership import detect_squad_changes
from dugout.rules import LEAGUE_WEEK_KEY, LINEUP_KEY
from dugout.storage import materialize

_SWAP_KEY = [*LEAGUE_WEEK_KEY, "player_in", "player_out"]


def detect_trades(
    picks: DataFrame, requests: DataFrame, score_lines: DataFrame
) -> DataFrame:
    """Return one row per side of each trade: a two-way player exchange with no matching transfer.

    Swaps are self-joined on the reversed (player in, player out) pair, so the many owners of a
    player in an open league are paired only when their swaps are reciprocal.
    """
    unexplained_changes = detect_squad_changes(picks, requests).filter("NOT explained")
    remaining_points = sum_points_in_range("weeks", F.col("gw")).alias("points")
    player = F.struct("element", remaining_points)
    direction_aggs = (
        F.collect_list(F.when(F.col("direction") == direction, player)).alias(
            f"all_{direction}"
        )
        for direction in ("in", "out")
    )
    lineups = (
        with_points_history(unexplained_changes, score_lines, "element", "weeks")
        .groupBy(LINEUP_KEY)
        .agg(*direction_aggs)
    )
    swaps = (
        materialize(lineups)
        .withColumn("player_in", F.explode("all_in"))
        .withColumn("player_out", F.explode("all_out"))
        .select(*_SWAP_KEY, "entry_id")
    )
    reversed_swaps = swaps.toDF(*LEAGUE_WEEK_KEY, "player_out", "player_in", "partner")
    matched_swaps = GroupSizes(swaps, _SWAP_KEY).join(swaps, reversed_swaps)
    trade_sides = matched_swaps.groupBy(*LEAGUE_WEEK_KEY, "entry_id", "partner").agg(
        F.sort_array(F.collect_set("player_in")).alias("received"),
        F.sort_array(F.collect_set("player_out")).alias("given"),
    )
    return trade_sides.selectExpr(
        *LEAGUE_WEEK_KEY,
        "entry_id",
        "partner",
        "array_join(received.element, ',') AS players_in",
        "array_join(given.element, ',') AS players_out",
        "aggregate(received.points, 0L, (sum, points) -> sum + points) AS points_in",
        "aggregate(given.points, 0L, (sum, points) -> sum + points) AS points_out",
    ).withColumn("net_points", F.expr("points_in - points_out"))
