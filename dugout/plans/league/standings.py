"""Published standings: a snapshot of every league table after each gameweek."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.operators.columns import cast_columns, cast_ids_to_string
from dugout.operators.ranking import Rank, RowNumber, TiedRank, with_ranks
from dugout.operators.series import running_sum
from dugout.operators.skew import GroupSizes
from dugout.plans.league.members import name_entries
from dugout.plans.league.sides import get_scored_sides
from dugout.rules import LEAGUE_KEY, LEAGUE_WEEK_KEY, TEAM_KEY, to_sort_key
from dugout.sizes import inherit_row_bounds

STANDINGS_COLUMNS = """gw finished team team_entry_id team_name team_player_first_name
    team_player_last_name opponent opponent_entry_id opponent_name opponent_player_first_name
    opponent_player_last_name team_points opponent_points points_difference team_result
    result_points cumulative_team_points cumulative_opponent_points cumulative_result_points
    league_position gw_team_points_rank gw_opponent_points_rank""".split()
STANDINGS_ORDER = ["gw", "league_position"]


def attach_both_sides(sides: DataFrame, entries: DataFrame) -> DataFrame:
    """Join team and opponent entry details, dropping matches that involve a non-member."""
    members = cast_ids_to_string(name_entries(entries), "entry_id")
    # Join on the team last so the running totals can reuse the join's partitioning.
    for side in ("opponent", "team"):
        member_details = members.selectExpr(
            *LEAGUE_KEY,
            f"id AS {side}",
            f"entry_id AS {side}_entry_id",
            f"entry_name AS {side}_name",
            f"player_first_name AS {side}_player_first_name",
            f"player_last_name AS {side}_player_last_name",
        )
        join_key = [*LEAGUE_KEY, side]
        sides = sides.join(member_details, to_sort_key(join_key))
        sides = sides.select(*join_key, *sides.columns[len(join_key) :])
    return sides


def running_totals(sides: DataFrame) -> DataFrame:
    """Add each team's cumulative points for, points against and league points."""
    return sides.withColumns(
        {
            f"cumulative_{name}": running_sum(
                name, to_sort_key(TEAM_KEY), ["gw", "opponent"]
            )
            for name in ("team_points", "opponent_points", "result_points")
        }
    )


def league_position() -> dict[str, Rank]:
    """Return the rank spec for a unique position by league points, points scored, then name."""
    points_order = [
        F.desc("cumulative_result_points"),
        F.desc("cumulative_team_points"),
    ]
    return {
        "league_position": RowNumber([*points_order, "team_name", "team", "opponent"])
    }


def weekly_score_ranks() -> dict[str, Rank]:
    """Return rank specs for team and opponent scores within a gameweek, averaging ties."""
    score_cols = ("team_points", "opponent_points")
    return {
        f"gw_{score_col}_rank": TiedRank(score_col, average=True)
        for score_col in score_cols
    }


def league_week_sizes(matches: DataFrame) -> GroupSizes:
    """Return group sizes per league and gameweek, based on match counts."""
    return GroupSizes(
        inherit_row_bounds(matches.withColumnRenamed("event", "gw"), matches),
        LEAGUE_WEEK_KEY,
    )


def standings(matches: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each match side with running totals, league position and weekly score ranks."""
    sides = running_totals(attach_both_sides(get_scored_sides(matches), entries))
    rank_specs = league_position() | weekly_score_ranks()
    ranked = with_ranks(
        sides, to_sort_key(LEAGUE_WEEK_KEY), rank_specs, league_week_sizes(matches)
    )
    return cast_columns(ranked, "int", "league_position").select(
        *LEAGUE_KEY, *STANDINGS_COLUMNS
    )


def order_standings(standings_df: DataFrame) -> DataFrame:
    """Sort standings by league, gameweek and league position."""
    return standings_df.orderBy(*LEAGUE_KEY, *STANDINGS_ORDER)


def summarize_position_history(standings_df: DataFrame) -> DataFrame:
    """Summarize each team's league positions and position changes over its finished gameweeks."""
    previous_position = F.lag("league_position").over(
        Window.partitionBy(TEAM_KEY).orderBy(STANDINGS_ORDER)
    )
    changes = standings_df.filter("finished").withColumn(
        "climb", previous_position - F.col("league_position")
    )
    return changes.groupBy(TEAM_KEY).agg(
        F.count("*").alias("weeks"),
        F.expr("count_if(league_position = 1) AS weeks_top"),
        F.min("league_position").alias("best_position"),
        F.max("league_position").alias("worst_position"),
        F.max_by("league_position", F.struct(STANDINGS_ORDER)).alias("last_position"),
        F.expr("greatest(max(climb), 0) AS biggest_climb"),
        F.expr("greatest(max(-climb), 0) AS biggest_fall"),
    )
