"""Jobs that analyse matches and league tables."""

from pyspark.sql import DataFrame, SparkSession

from dugout.plans.league import projection, ratings, results
from dugout.plans.league.standings import summarize_position_history, standings
from dugout.sources.tables import ENTRIES, MATCHES, read_tables


def weekly_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's standings after every gameweek, as published, without writing files."""
    return standings(*read_tables(spark, data_dir, MATCHES, ENTRIES))


def position_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's weeks in first place, best and worst position, and largest rise and drop.

    Positions come from the published standings, using only gameweeks whose match is finished.
    """
    return summarize_position_history(weekly_standings(spark, data_dir))


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's current table. Unlike the weekly standings, it excludes unplayed matches.

    Every member has a row, with zeros until it has played. Teams are ranked by league points,
    points scored, name and id, so there are no ties.
    """
    return results.compute_current_standings(
        *read_tables(spark, data_dir, MATCHES, ENTRIES)
    )


def title_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which teams can still win their league and which have already won it.

    Returns one row per member. ``max_points`` assumes the team wins all its unfinished matches. A
    team is 'eliminated' if that is below the leader's points, and the leader has 'clinched' once
    all other teams are eliminated. When no matches remain, the table's tie-breakers apply.
    """
    return results.compute_title_status(*read_tables(spark, data_dir, MATCHES, ENTRIES))


def season_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each team's title probability, expected league points and expected final position.

    Runs a deterministic Monte Carlo simulation of the remaining matches, sampling each team's
    score from its past scores. Leagues without a settled match are excluded.
    """
    return projection.project_season(*read_tables(spark, data_dir, MATCHES, ENTRIES))


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's record against each of its opponents.

    Only settled matches count. Every pair that has played appears twice, once per team.
    ``best_margin`` is negative for a team that lost every match against that opponent.
    """
    return results.compute_head_to_head(MATCHES.read(spark, data_dir))


def all_play_luck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's league points with its expected points under an all-play schedule.

    Each settled score is compared with all others in the same league and gameweek. A team with more
    ``league_points`` than ``expected_points`` has been lucky with its schedule.
    """
    return results.compute_all_play_records(MATCHES.read(spark, data_dir))


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's rolling five-match form after every match.

    ``form`` concatenates the settled results, oldest first, as in 'WWDLW'. It is shorter until the
    team has played five matches.
    """
    return results.compute_recent_form(MATCHES.read(spark, data_dir))


def result_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's winning, drawing and losing streaks.

    Returns one row per streak, including streaks of one match. A gameweek without a settled match
    does not end a streak. ``is_current`` marks each team's latest streak.
    """
    return results.find_streaks(MATCHES.read(spark, data_dir))


def league_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each league's highest and lowest score, biggest win and highest losing score.

    Returns one row per league and record, with the match that set it. Ties go to the earliest.
    """
    return results.find_league_records(MATCHES.read(spark, data_dir))


def season_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each season's managers by points, overall and among leagues of the same size.

    Only managed teams with a settled match are included, and ties share a rank. ``share_beaten`` is
    the fraction of those teams that scored fewer points.
    """
    return results.build_leaderboard(*read_tables(spark, data_dir, MATCHES, ENTRIES))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score percentiles for each gameweek across all leagues.

    The count, minimum and maximum are exact. The percentiles come from a quantile sketch with a
    rank error of at most 0.01%.
    """
    return results.estimate_score_quantiles(MATCHES.read(spark, data_dir))


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly Elo ratings, which reward beating strong teams.

    Teams start at 1500, and the update for each settled match is zero-sum. Returns one row per
    team and gameweek played, with the rating before and after.
    """
    return ratings.compute_elo_ratings(MATCHES.read(spark, data_dir))


def schedule_adjusted_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate teams on match results alone, adjusted for strength of schedule.

    These are Colley ratings, which average 0.5 in every league. ``schedule_strength`` is the mean
    rating of a team's opponents over its settled matches.
    """
    return ratings.compute_colley_ratings(MATCHES.read(spark, data_dir))
