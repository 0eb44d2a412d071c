"""Post-draft analysis: draft positions, best available players and retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.game import overall_pick
from dugout.functions.totals import total
from dugout.operators.isotonic import fit_non_increasing
from dugout.operators.ranking import medians_from_histogram
from dugout.operators.skew import GroupSizes
from dugout.plans.league.results import compute_current_standings
from dugout.plans.players.catalogue import with_player_fields
from dugout.plans.squads.lineups import build_squads
from dugout.rules import ENTRY_KEY, LEAGUE_KEY, PLAYER_KEY, TEAM_KEY
from dugout.sources.tables import CHOICES
from dugout.storage import materialize


def _filter_valid_choices(choices: DataFrame) -> DataFrame:
    return choices.filter("round IS NOT NULL AND pick IS NOT NULL")


def with_overall_pick(choices: DataFrame) -> DataFrame:
    """Return distinct valid choices with ``overall_pick``, based on the actual league size."""
    valid_choices = _filter_valid_choices(choices)
    league_sizes = valid_choices.groupBy(LEAGUE_KEY).agg(
        F.max("pick").alias("league_size")
    )
    deduplicated = CHOICES.distinct(valid_choices, "element", "round", "pick")
    joined = GroupSizes(choices, LEAGUE_KEY).join(deduplicated, league_sizes)
    return joined.withColumn("overall_pick", overall_pick(F.col("league_size")))


def compute_average_draft_positions(choices: DataFrame) -> DataFrame:
    """Compute each player's draft frequency and pick statistics across a season's leagues."""
    drafts = (
        _filter_valid_choices(choices)
        .groupBy("season")
        .agg(F.count_distinct("league_id").alias("drafts"))
    )
    histogram = materialize(
        with_overall_pick(choices).groupBy(*PLAYER_KEY, "overall_pick").count()
    )
    leagues = (
        _filter_valid_choices(choices)
        .groupBy(PLAYER_KEY)
        .agg(F.count_distinct("league_id").alias("leagues"))
    )
    pick_stats = (
        histogram.groupBy(PLAYER_KEY)
        .agg(
            F.sum("count").alias("times_drafted"),
            F.min("overall_pick").alias("earliest"),
            F.max("overall_pick").alias("latest"),
            F.expr("sum(double(overall_pick) * count) / sum(count) AS mean_pick"),
        )
        .join(leagues, PLAYER_KEY)
        .join(
            medians_from_histogram(
                histogram, PLAYER_KEY, "overall_pick", "median_pick"
            ),
            PLAYER_KEY,
        )
    )
    adp_window = Window.partitionBy("season").orderBy("mean_pick", "element")
    return pick_stats.join(drafts, "season").select(
        *PLAYER_KEY,
        "times_drafted",
        F.expr("leagues / drafts AS drafted_share"),
        "earliest",
        "latest",
        "mean_pick",
        "median_pick",
        F.row_number().over(adp_window).alias("adp_rank"),
    )


def fit_slot_curve(choices: DataFrame, players: DataFrame) -> DataFrame:
    """Compute mean season points per overall pick and fit a non-increasing curve to them."""
    slot_stats = (
        with_player_fields(with_overall_pick(choices), players, "total_points")
        .filter("total_points IS NOT NULL")
        .groupBy("season", "overall_pick")
        .agg(
            F.count("*").alias("choice_count"),
            F.avg("total_points").alias("mean_points"),
        )
    )
    return fit_non_increasing(
        slot_stats,
        ["season"],
        "overall_pick",
        "mean_points",
        "choice_count",
        "expected_points",
    )


def find_best_available_players(choices: DataFrame, players: DataFrame) -> DataFrame:
    """For each pick, find the best player still available in the same playing position.

    ``merit`` ranks players by points within their position. Each league is aggregated to when each
    player was first drafted, so the best available player is the lowest ``merit`` not yet taken.
    """
    position_key = ["season", "element_type"]
    points_window = Window.partitionBy(position_key).orderBy(
        F.desc("points"), "element"
    )
    eligible = (
        players.dropna(subset=["element_type", "total_points"])
        .selectExpr(*position_key, "id AS element", "total_points AS points")
        .withColumn("merit", F.row_number().over(points_window))
    )
    picks = materialize(
        CHOICES.distinct(choices, "entry", "element").join(eligible, PLAYER_KEY)
    )
    league_position_key = [*LEAGUE_KEY, "element_type"]
    first_picks = (
        picks.groupBy(*league_position_key, "merit")
        .agg(F.min("src_pos").alias("went_at"))
        .groupBy(league_position_key)
        .agg(F.collect_list(F.struct("merit", "went_at")).alias("departures"))
    )
    rank_lookup = eligible.selectExpr(
        *position_key,
        "merit AS best_merit",
        "element AS best_element",
        "points AS best_points",
    )
    return (
        GroupSizes(picks, league_position_key)
        .join(picks, first_picks)
        .withColumn(
            "gone", F.expr("filter(departures, d -> d.went_at < src_pos).merit")
        )
        .withColumn(
            "best_merit", F.expr("array_except(sequence(1, size(gone) + 1), gone)[0]")
        )
        .join(rank_lookup, [*position_key, "best_merit"], "left")
        # In an open league a player can be drafted again and may outrank all undrafted players.
        .withColumn("passed_up", F.expr("best_merit < merit"))
        .selectExpr(
            *LEAGUE_KEY,
            "src_pos",
            "entry",
            "element",
            "points",
            "if(passed_up, best_element, element) AS best_element",
            "if(passed_up, best_points, points) AS best_points",
            "if(passed_up, best_points - points, 0) AS points_missed",
        )
    )


def compute_retention(choices: DataFrame, picks: DataFrame) -> DataFrame:
    """Compute the share of choices still in their team's line-up, per draft round and gameweek."""
    valid_choices = choices.dropna(subset=["entry", "round"])
    drafted = CHOICES.distinct(valid_choices, "entry", "round", "element")
    return (
        drafted.groupBy(
            *LEAGUE_KEY, F.col("entry").alias("entry_id"), "round", "element"
        )
        .count()
        .join(build_squads(picks), ENTRY_KEY)
        .groupBy("season", "round", "gw")
        .agg(
            F.sum("count").alias("observed"),
            total("count", F.expr("array_contains(squad, element)")).alias("held"),
        )
        .withColumn("held_share", F.expr("held / observed"))
    )


def aggregate_results_by_seat(
    choices: DataFrame, matches: DataFrame, entries: DataFrame
) -> DataFrame:
    """Aggregate team results by first-round pick across all leagues in a season."""
    seats = (
        _filter_valid_choices(choices)
        .filter("round = 1")
        .groupBy(*LEAGUE_KEY, F.col("entry").alias("entry_id"))
        .agg(F.min("pick").alias("seat"))
    )
    standings = materialize(
        compute_current_standings(matches, entries).filter("played > 0")
    )
    team_counts = standings.groupBy(LEAGUE_KEY).agg(F.count("*").alias("field"))
    return (
        GroupSizes(standings, LEAGUE_KEY)
        .join(standings, team_counts)
        .join(entries.selectExpr(*ENTRY_KEY, "id AS team"), TEAM_KEY)
        .join(seats, ENTRY_KEY)
        .groupBy("season", "seat")
        .agg(
            F.count("*").alias("teams"),
            F.expr("count_if(league_position = 1) AS leaders"),
            F.expr("sum(1 / field) AS expected_leaders"),
            F.expr("sum(won) / sum(played) AS win_share"),
            F.expr("sum(points_for) / sum(played) AS mean_score"),
        )
    )
