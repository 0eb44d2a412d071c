"""League standings, records and form, computed from settled matches only."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.game import team_name
from dugout.operators.columns import cast_columns
from dugout.operators.lookups import with_join_hint
from dugout.operators.ranking import RowNumber, with_ranks
from dugout.operators.series import number_runs
from dugout.operators.skew import GroupSizes
from dugout.plans.league.members import managed_entries
from dugout.plans.league.sides import record_aggregates, get_scored_sides, settled_sides
from dugout.plans.league.standings import league_week_sizes
from dugout.rules import (
    DRAW,
    LEAGUE_KEY,
    LEAGUE_WEEK_KEY,
    LOSE,
    RESULT_POINTS,
    TEAM_KEY,
    WIN,
)
from dugout.storage import materialize

_MATCH_ORDER = ["gw", "opponent"]
_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing

# Record name -> (filter condition, sort expression). The lowest sort value holds the record.
_RECORDS = {
    "highest_score": ("true", "-team_points"),
    "lowest_score": ("true", "team_points"),
    "biggest_win": (f"team_result = '{WIN}'", "-points_difference"),
    "highest_losing_score": (f"team_result = '{LOSE}'", "-team_points"),
}

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def filter_member_sides(sides: DataFrame, entries: DataFrame) -> DataFrame:
    """Keep match sides where both the team and the opponent are league members."""
    for side in ("opponent", "team"):
        members = entries.selectExpr(*LEAGUE_KEY, f"id AS {side}")
        sides = sides.join(members, members.columns, "left_semi")
    return sides


def get_remaining_sides(matches: DataFrame, entries: DataFrame) -> DataFrame:
    """Return both sides of matches between members where ``finished`` is false or null."""
    return filter_member_sides(
        get_scored_sides(matches.filter("finished IS NOT TRUE")), entries
    )


def compute_current_standings(matches: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each member's record and league position, excluding matches against non-members."""
    aggregates = record_aggregates()
    records = (
        filter_member_sides(settled_sides(matches), entries)
        .groupBy(TEAM_KEY)
        .agg(*aggregates.values())
    )
    members = entries.select(
        *LEAGUE_KEY, F.col("id").alias("team"), team_name().alias("team_name")
    )
    standings = members.join(records, TEAM_KEY, "left").fillna(0, list(aggregates))
    position = RowNumber(
        [F.desc("league_points"), F.desc("points_for"), "team_name", "team"]
    )
    ranked = with_ranks(
        standings,
        LEAGUE_KEY,
        {"league_position": position},
        GroupSizes(entries, LEAGUE_KEY),
    )
    return cast_columns(ranked, "int", "league_position")


def compute_title_status(matches: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify each member's title status as 'clinched', 'eliminated' or 'open'.

    Points come from ``compute_current_standings``; ``max_points`` assumes a win in every remaining
    match. Tie-breakers are ignored until a league has no matches left, when its standings decide.
    """
    remaining_counts = (
        get_remaining_sides(matches, entries)
        .groupBy(TEAM_KEY)
        .agg(F.count("*").alias("remaining"))
    )
    teams = materialize(
        compute_current_standings(matches, entries)
        .select(*TEAM_KEY, "league_points", "league_position")
        .join(remaining_counts, TEAM_KEY, "left")
        .fillna(0, ["remaining"])
        .withColumn(
            "max_points", F.expr(f"league_points + {RESULT_POINTS[WIN]} * remaining")
        )
    )
    league_stats = teams.groupBy(LEAGUE_KEY).agg(
        F.max("league_points").alias("lead"),
        F.expr("max(if(league_position > 1, max_points, NULL)) AS best_chase"),
        F.expr("max(remaining) = 0 AS is_over"),
    )
    outlook_expr = """CASE WHEN is_over OR best_chase < lead
            THEN if(league_position = 1, 'clinched', 'eliminated')
        WHEN max_points < lead THEN 'eliminated' ELSE 'open' END AS outlook"""
    output_cols = teams.drop("league_position").columns
    joined = GroupSizes(teams, LEAGUE_KEY).join(teams, league_stats)
    return joined.selectExpr(
        *output_cols, "lead - league_points AS points_behind", outlook_expr
    )


def compute_head_to_head(matches: DataFrame) -> DataFrame:
    """Return each team's record against every opponent it has played."""
    return (
        settled_sides(matches)
        .groupBy(*TEAM_KEY, "opponent")
        .agg(
            *record_aggregates().values(),
            F.max("points_difference").alias("best_margin"),
            F.max("gw").alias("last_gw"),
        )
        .drop("league_points")
    )


def compute_all_play_records(matches: DataFrame) -> DataFrame:
    """Return each team's record and expected league points had it played every team each week.

    Avoids a pairwise self-join by using a histogram of the week's scores to count the lower, equal
    and higher scores for each team.
    """
    sides = settled_sides(matches)
    score_key = [*LEAGUE_WEEK_KEY, "team_points"]
    score_window = Window.partitionBy(LEAGUE_WEEK_KEY).orderBy("team_points")

    def with_all_play_counts(weighted_scores: DataFrame) -> DataFrame:
        lower_count = F.sum("teams").over(score_window.rangeBetween(_FIRST, -1))
        tied_count = F.sum("teams").over(score_window.rangeBetween(0, 0))
        total_count = F.sum("teams").over(score_window.rangeBetween(_FIRST, _LAST))
        counts = {
            "wins": F.zeroifnull(lower_count),
            "draws": tied_count - 1,
            "rivals": total_count - 1,
        }
        return weighted_scores.withColumns(counts).drop("teams")

    def with_counts_from_histogram(large_groups: DataFrame) -> DataFrame:
        histogram = large_groups.groupBy(score_key).agg(F.count("*").alias("teams"))
        return GroupSizes(large_groups, score_key).join(
            large_groups, with_all_play_counts(histogram)
        )

    weekly_records = league_week_sizes(matches).route(
        sides.select(*score_key, "team", "result_points"),
        lambda small_groups: with_all_play_counts(
            small_groups.withColumn("teams", F.lit(1))
        ),
        with_counts_from_histogram,
    )
    expected_points_expr = (
        f"({RESULT_POINTS[WIN]} * wins + {RESULT_POINTS[DRAW]} * draws) / rivals"
    )
    return weekly_records.groupBy(TEAM_KEY).agg(
        F.count("*").alias("played"),
        F.sum("result_points").alias("league_points"),
        F.sum("wins").alias("all_play_wins"),
        F.sum("draws").alias("all_play_draws"),
        F.expr("sum(rivals - wins - draws) AS all_play_losses"),
        F.expr(f"sum({expected_points_expr}) AS expected_points"),
    )


def compute_recent_form(matches: DataFrame, num_matches: int = 5) -> DataFrame:
    """Return each team's rolling results and mean score over its last ``num_matches`` matches."""
    team_window = Window.partitionBy(TEAM_KEY).orderBy(_MATCH_ORDER)
    recent_window = team_window.rowsBetween(1 - num_matches, 0)
    initials = F.collect_list(F.substring("team_result", 1, 1)).over(recent_window)
    return settled_sides(matches).select(
        *TEAM_KEY,
        F.row_number().over(team_window).alias("match_no"),
        "gw",
        F.array_join(initials, "").alias("form"),
        F.sum("result_points").over(recent_window).alias("form_points"),
        F.avg("team_points").over(recent_window).alias("mean_score"),
    )


def find_streaks(matches: DataFrame) -> DataFrame:
    """Return each team's streaks of consecutive matches with the same result."""
    numbered = number_runs(
        settled_sides(matches), "team_result", TEAM_KEY, _MATCH_ORDER, "streak_no"
    )
    streaks = numbered.groupBy(
        *TEAM_KEY, "streak_no", F.col("team_result").alias("result")
    ).agg(
        F.min("gw").alias("first_gw"),
        F.max("gw").alias("last_gw"),
        F.count("*").alias("match_count"),
    )
    latest_streak_no = F.max("streak_no").over(Window.partitionBy(TEAM_KEY))
    return streaks.withColumn("is_current", F.col("streak_no") == latest_streak_no)


def find_league_records(matches: DataFrame) -> DataFrame:
    """Return the match side that holds each league record, breaking ties by earliest gameweek."""
    side_fields = "gw, team, opponent, team_points, opponent_points"
    holder_aggregates = (
        F.expr(
            f"min(struct({sort_expr} AS measure, {side_fields})) FILTER (WHERE {condition}) AS {name}"
        )
        for name, (condition, sort_expr) in _RECORDS.items()
    )
    return (
        settled_sides(matches)
        .groupBy(LEAGUE_KEY)
        .agg(*holder_aggregates)
        .unpivot(LEAGUE_KEY, list(_RECORDS), "record", "holder")
        .filter("holder IS NOT NULL")
        .select(*LEAGUE_KEY, "record", "holder.*")
        .drop("measure")
    )


def build_leaderboard(matches: DataFrame, entries: DataFrame) -> DataFrame:
    """Rank each season's managers by points scored, overall and within leagues of the same size.

    Ranks are computed on a histogram of (league size, points), which stays small regardless of
    the number of managers, and then joined back.
    """
    managers = managed_entries(entries).selectExpr(*LEAGUE_KEY, "id AS team")
    league_sizes = managers.groupBy(LEAGUE_KEY).agg(F.count("*").alias("league_size"))
    team_points = (
        settled_sides(matches)
        .groupBy(TEAM_KEY)
        .agg(F.sum("team_points").alias("points_for"))
    )
    managers_with_size = GroupSizes(managers, LEAGUE_KEY).join(managers, league_sizes)
    totals = materialize(managers_with_size.join(team_points, TEAM_KEY))

    histogram_key = ["season", "league_size", "points_for"]
    season_window = Window.partitionBy("season").orderBy(F.desc("points_for"))
    size_window = Window.partitionBy("season", "league_size").orderBy(
        F.desc("points_for")
    )
    manager_count = F.sum("count")
    total_count = manager_count.over(season_window.rangeBetween(_FIRST, _LAST))
    season_rank, size_rank = (
        F.zeroifnull(manager_count.over(window.rangeBetween(_FIRST, -1))) + 1
        for window in (season_window, size_window)
    )
    histogram = totals.groupBy(histogram_key).count()
    ranks = histogram.select(
        *histogram_key,
        season_rank.alias("season_rank"),
        size_rank.alias("size_rank"),
        ((total_count - manager_count.over(season_window)) / total_count).alias(
            "share_beaten"
        ),
    )
    return totals.join(with_join_hint(materialize(ranks)), histogram_key).select(
        *TEAM_KEY,
        "points_for",
        "league_size",
        "season_rank",
        "size_rank",
        "share_beaten",
    )


def estimate_score_quantiles(matches: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate team score quantiles per gameweek using mergeable sketches.

    Each quantile is an observed score, with a relative rank error of at most 1/``accuracy``.
    """
    quantiles = F.percentile_approx("team_points", list(_QUANTILES.values()), accuracy)
    return (
        settled_sides(matches)
        .groupBy("season", "gw")
        .agg(
            F.count("*").alias("score_count"),
            F.min("team_points").alias("lowest"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max("team_points").alias("highest"),
        )
    )
