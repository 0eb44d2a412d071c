"""Lineup points aggregation, attribution and reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.game import is_accepted
from dugout.functions.totals import total
from dugout.operators.lookups import with_join_hint
from dugout.plans.league.members import managed_entries
from dugout.plans.league.sides import deduplicate_matches, stack_sides
from dugout.plans.players.catalogue import with_player_fields, with_web_name
from dugout.plans.players.scoring import with_week_points
from dugout.plans.squads.lineups import (
    get_distinct_starts,
    repartition_by_team,
    build_lineups,
    unfold,
)
from dugout.rules import (
    ENTRY_KEY,
    FREE_AGENT,
    LEAGUE_KEY,
    LEAGUE_WEEK_KEY,
    LINEUP_KEY,
    PLAYING_POSITIONS,
    TEAM_KEY,
    WAIVER,
)


def _scored_picks(picks: DataFrame, score_lines: DataFrame) -> DataFrame:
    return with_week_points(unfold(build_lineups(picks)), score_lines)


def compute_weekly_points(
    picks: DataFrame, score_lines: DataFrame, players: DataFrame
) -> DataFrame:
    """Sum each lineup's starter and bench points, and its starter points by playing position."""
    scored_picks = with_player_fields(
        _scored_picks(picks, score_lines), players, "element_type"
    )
    started = F.col("started")
    playing_position = F.col("element_type")
    is_unknown_position = playing_position.isNull() | ~playing_position.isin(
        *PLAYING_POSITIONS
    )
    return scored_picks.groupBy(LINEUP_KEY).agg(
        F.count_if(started).alias("starters"),
        total("points", started).alias("starter_points"),
        total("points", ~started).alias("bench_points"),
        *(
            total("points", started & (playing_position == code)).alias(
                f"{name}_points"
            )
            for code, name in PLAYING_POSITIONS.items()
        ),
        total("points", started & is_unknown_position).alias("other_points"),
    )


def compute_lineup_regret(
    picks: DataFrame, score_lines: DataFrame, players: DataFrame
) -> DataFrame:
    """Compute the points each team lost relative to the optimal lineups in the same formations."""
    scored_picks = _scored_picks(repartition_by_team(picks), score_lines)
    scored_picks = with_player_fields(
        scored_picks, with_join_hint(players), "element_type"
    )
    position_window = Window.partitionBy(*LINEUP_KEY, "element_type").orderBy(
        F.desc("points")
    )
    starter_count = F.count_if("started").over(
        position_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    weekly_points = (
        scored_picks.withColumn(
            "deserved", F.row_number().over(position_window) <= starter_count
        )
        .groupBy(LINEUP_KEY)
        .agg(
            total("points", F.col("started")).alias("actual"),
            total("points", F.col("deserved")).alias("best"),
        )
    )
    return weekly_points.groupBy(ENTRY_KEY).agg(
        F.count("*").alias("weeks"),
        F.sum("actual").alias("actual_points"),
        F.sum("best").alias("best_points"),
        F.expr("sum(best - actual) AS regret"),
        F.expr("count_if(best = actual) AS perfect_weeks"),
        F.expr("min_by(gw, struct(actual - best, gw)) AS worst_gw"),
    )


def find_top_scorers(
    picks: DataFrame, score_lines: DataFrame, players: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each team's ``top_n`` players by points scored as starters."""
    player_totals = (
        with_week_points(get_distinct_starts(picks), score_lines)
        .groupBy(*ENTRY_KEY, "element")
        .agg(F.count("*").alias("starts"), F.sum("points").alias("points"))
    )
    team_window = Window.partitionBy(ENTRY_KEY)
    ranked = player_totals.withColumns(
        {
            "place": F.row_number().over(
                team_window.orderBy(F.desc("points"), "element")
            ),
            "team_points": F.sum("points").over(team_window),
        }
    )
    return with_web_name(ranked.filter(F.col("place") <= top_n), players).select(
        *ENTRY_KEY, "place", "element", "web_name", "starts", "points", "team_points"
    )


def _build_acquisition_intervals(choices: DataFrame, requests: DataFrame) -> DataFrame:
    """Build [``since``, ``until``) intervals with the acquisition source per team and player.

    ``since`` is null for the draft.
    """
    ownership_key = [*ENTRY_KEY, "element"]
    transfers = (
        requests.filter(is_accepted() & F.isnotnull("event"))
        .withColumnsRenamed(
            {"entry": "entry_id", "element_in": "element", "event": "since"}
        )
        .withColumn(
            "source",
            F.when(F.col("kind") == WAIVER, "waiver")
            .when(F.col("kind") == FREE_AGENT, "free_agent")
            .otherwise("other"),
        )
        .select(*ownership_key, "since", "src_pos", "source")
    )
    drafted = choices.withColumnRenamed("entry", "entry_id")
    drafted = drafted.select(*ownership_key, "src_pos", F.lit("draft").alias("source"))
    return (
        transfers.unionByName(drafted, allowMissingColumns=True)
        .filter("entry_id IS NOT NULL")
        .groupBy(*ownership_key, "since")
        .agg(F.max_by("source", "src_pos").alias("source"))
        .withColumn(
            "until",
            F.lead("since").over(Window.partitionBy(ownership_key).orderBy("since")),
        )
    )


def split_points_by_acquisition(
    picks: DataFrame, choices: DataFrame, requests: DataFrame, score_lines: DataFrame
) -> DataFrame:
    """Aggregate each team's starter points by the player's acquisition source as of that week."""
    starts = with_week_points(get_distinct_starts(picks), score_lines).alias("pick")
    key_condition = " AND ".join(
        f"pick.{name} = got.{name}" for name in [*ENTRY_KEY, "element"]
    )
    range_condition = "(since IS NULL OR gw >= since) AND (until IS NULL OR gw < until)"
    return (
        starts.join(
            _build_acquisition_intervals(choices, requests).alias("got"),
            F.expr(f"{key_condition} AND {range_condition}"),
            "left",
        )
        .selectExpr("pick.*", "coalesce(source, 'other') AS source")
        .groupBy(*ENTRY_KEY, "source")
        .agg(
            F.count("*").alias("starts"),
            F.count_distinct("element").alias("player_count"),
            F.sum("points").alias("points"),
        )
    )


def reconcile_scores(
    matches: DataFrame, entries: DataFrame, picks: DataFrame, score_lines: DataFrame
) -> DataFrame:
    """Compare each reported score of a finished match with the team's starter points."""
    reported_scores = (
        stack_sides(deduplicate_matches(matches.filter("finished")))
        .filter("team_points IS NOT NULL")
        .join(
            managed_entries(entries).selectExpr(*LEAGUE_KEY, "id AS team", "entry_id"),
            TEAM_KEY,
        )
    )
    lineup_scores = (
        _scored_picks(picks, score_lines)
        .groupBy(LINEUP_KEY)
        .agg(total("points", F.col("started")).alias("lineup_points"))
    )
    return reported_scores.join(lineup_scores, LINEUP_KEY, "left").selectExpr(
        *LEAGUE_WEEK_KEY,
        "team",
        "team_points AS match_points",
        "lineup_points",
        "team_points - lineup_points AS difference",
        """CASE WHEN lineup_points IS NULL THEN 'no_lineup'
            WHEN lineup_points = team_points THEN 'equal' ELSE 'differs' END AS verdict""",
    )
