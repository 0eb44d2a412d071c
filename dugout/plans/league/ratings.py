"""Elo and Colley team ratings, which account for opponent strength.

Both ratings are recurrences over a league's matches. Each normal-sized league is computed with
NumPy in a single task, so all of them need only one shuffle. Oversized leagues run the same
recurrence as iterative joins.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.operators.columns import empty_dataframe
from dugout.operators.fixed_point import optimal_momentum, solve_by_group
from dugout.operators.skew import GroupSizes
from dugout.plans.league.sides import record_aggregates, settled_sides
from dugout.rules import GAMEWEEKS, LEAGUE_KEY, TEAM_KEY
from dugout.storage import materialize

# Elo parameters: the initial rating, the K-factor (maximum change per match), and the rating
# difference that corresponds to 10:1 odds.
ELO_START, ELO_K, ELO_SCALE = 1500.0, 32.0, 400.0

_ELO_SCHEMA = """season int, league_id bigint, team bigint, gw int, rating_before double,
    rating_after double"""


def compute_elo_ratings(matches: DataFrame, k: float = ELO_K) -> DataFrame:
    """Compute each team's Elo rating before and after each gameweek it had a settled match in."""
    games = settled_sides(matches).selectExpr(
        *TEAM_KEY, "gw", "opponent", "(signum(points_difference) + 1) / 2 AS outcome"
    )
    return GroupSizes(matches, LEAGUE_KEY).route(
        games,
        lambda small: _elo_in_tasks(small, k),
        lambda large: _elo_by_joins(large, k),
    )


def _elo_in_tasks(games: DataFrame, k: float) -> DataFrame:
    def rate_league(league: pd.DataFrame) -> pd.DataFrame:
        teams, team_idx = np.unique(league["team"], return_inverse=True)
        opponent_idx = np.searchsorted(teams, league["opponent"])
        weeks = league["gw"].to_numpy()
        outcomes = league["outcome"].to_numpy()
        ratings = np.full(len(teams), ELO_START)
        before = np.empty(len(league))
        after = np.empty(len(league))
        for gw in np.unique(weeks):
            gw_rows = np.flatnonzero(weeks == gw)
            before[gw_rows] = ratings[team_idx[gw_rows]]
            expected = 1 / (
                1
                + 10 ** ((ratings[opponent_idx[gw_rows]] - before[gw_rows]) / ELO_SCALE)
            )
            np.add.at(ratings, team_idx[gw_rows], k * (outcomes[gw_rows] - expected))
            after[gw_rows] = ratings[team_idx[gw_rows]]
        rated = league[[*TEAM_KEY, "gw"]].assign(
            rating_before=before, rating_after=after
        )
        return rated.drop_duplicates(["team", "gw"])

    return games.groupBy(LEAGUE_KEY).applyInPandas(rate_league, _ELO_SCHEMA)


def _elo_by_joins(games: DataFrame, k: float) -> DataFrame:
    """Iterate over gameweeks, reading only that week's games and materializing all team ratings."""
    games = materialize(games, "gw")
    weeks = sorted(row.gw for row in games.select("gw").distinct().collect())
    ratings = materialize(
        games.select(TEAM_KEY).distinct().withColumn("rating", F.lit(ELO_START))
    )
    residual_expr = f"outcome - 1 / (1 + pow(10, (opposed - rating) / {ELO_SCALE}))"
    history = []
    for gw in weeks:
        opponents = ratings.selectExpr(
            *LEAGUE_KEY, "team AS opponent", "rating AS opposed"
        )
        week_games = games.where(F.col("gw") == gw).join(
            opponents, [*LEAGUE_KEY, "opponent"]
        )
        week_ratings = materialize(
            ratings.join(week_games, TEAM_KEY, "left")
            .groupBy(TEAM_KEY)
            .agg(
                F.first("gw").alias("gw"),
                F.first("rating").alias("rating_before"),
                F.expr(
                    f"first(rating) + {k} * zeroifnull(sum({residual_expr})) AS rating_after"
                ),
            )
        )
        history.append(week_ratings.where("gw IS NOT NULL"))
        ratings = week_ratings.selectExpr(*TEAM_KEY, "rating_after AS rating")
    return reduce(
        DataFrame.unionByName, history, empty_dataframe(games.sparkSession, _ELO_SCHEMA)
    )


def compute_colley_ratings(matches: DataFrame) -> DataFrame:
    """Compute each team's Colley rating and the mean rating of the opponents it played.

    The ratings solve (2 + played) * rating = 1 + (won - lost) / 2 + sum of opponent ratings.
    """
    aggregates = record_aggregates()
    head_to_head = materialize(
        settled_sides(matches)
        .groupBy(*TEAM_KEY, "opponent")
        .agg(aggregates["played"], aggregates["won"], aggregates["lost"])
    )
    record_sums = [F.sum(name).alias(name) for name in ("played", "won", "lost")]
    constant_terms = (
        head_to_head.groupBy(TEAM_KEY)
        .agg(*record_sums)
        .selectExpr(
            *LEAGUE_KEY,
            "team AS node",
            "(1 + (won - lost) / 2) / (2 + played) AS constant",
        )
    )
    weight = F.col("played") / (2 + F.sum("played").over(Window.partitionBy(TEAM_KEY)))
    edges = head_to_head.withColumn("weight", weight).selectExpr(
        *LEAGUE_KEY, "team AS node", "opponent AS source", "weight"
    )
    momentum = optimal_momentum(GAMEWEEKS / (GAMEWEEKS + 2))
    ratings = solve_by_group(
        constant_terms, edges, GroupSizes(head_to_head, LEAGUE_KEY), momentum
    )
    return (
        head_to_head.join(
            ratings.withColumnRenamed("node", "opponent"), [*LEAGUE_KEY, "opponent"]
        )
        .groupBy(TEAM_KEY)
        .agg(
            *record_sums,
            F.expr("sum(played * value) / sum(played) AS schedule_strength"),
        )
        .join(ratings.withColumnRenamed("node", "team"), TEAM_KEY)
        .selectExpr(
            *TEAM_KEY, "played", "won", "lost", "value AS rating", "schedule_strength"
        )
    )
