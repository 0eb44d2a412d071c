"""Lineup and squad analytics jobs."""

from pyspark.sql import DataFrame, SparkSession

from dugout.plans.squads import gaps, makeup, ownership, points, trades
from dugout.sources.tables import (
    CHOICES,
    CLUBS,
    ENTRIES,
    MATCHES,
    PICKS,
    PLAYERS,
    PRICE_HISTORY,
    REQUESTS,
    SCORE_LINES,
    read_tables,
)


def team_week_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's weekly starter and bench points, with a breakdown by playing position.

    The breakdown covers starters only. Players with an unknown position count towards
    ``other_points``, so the position columns sum to the starter total.
    """
    return points.compute_weekly_points(
        *read_tables(spark, data_dir, PICKS, SCORE_LINES, PLAYERS)
    )


def bench_regret(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the points gap between each manager's actual and optimal lineups.

    The optimal lineup keeps the actual formation and starts the highest scorers in each playing
    position. ``perfect_weeks`` counts the weeks with no gap.
    """
    return points.compute_lineup_regret(
        *read_tables(spark, data_dir, PICKS, SCORE_LINES, PLAYERS)
    )


def team_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's top three players by points scored as starters.

    Ties go to the lower player id. ``team_points`` is the total over all the team's starters and
    can be used to calculate a player's share.
    """
    return points.find_top_scorers(
        *read_tables(spark, data_dir, PICKS, SCORE_LINES, PLAYERS)
    )


def points_by_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's points by acquisition source: draft, waiver, free agent or other.

    Each start is attributed to the player's latest accepted incoming transfer as of that week,
    falling back to the draft and then to 'other'.
    """
    tables = read_tables(spark, data_dir, PICKS, CHOICES, REQUESTS, SCORE_LINES)
    return points.split_points_by_acquisition(*tables)


def match_score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each reported match score with the points of the team's starting eleven.

    Returns one row per managed side of a finished match. The verdict is 'equal', 'differs', or
    'no_lineup' if the team's picks for that week are missing.
    """
    tables = read_tables(spark, data_dir, MATCHES, ENTRIES, PICKS, SCORE_LINES)
    return points.reconcile_scores(*tables)


def ownership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous spell in which a team owned a player, with the points earned.

    A spell ends at a lineup without the player, but not at a missing lineup. ``points`` counts
    starts only, and ``is_open`` marks spells that include the team's latest lineup.
    """
    return ownership.find_ownership_spells(
        *read_tables(spark, data_dir, PICKS, SCORE_LINES)
    )


def squad_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect weekly squad additions and removals, flagging those with no accepted transfer.

    Each lineup is compared with the team's previous one. A change is ``explained`` if an accepted
    request for that player took effect between the two.
    """
    return ownership.detect_squad_changes(
        *read_tables(spark, data_dir, PICKS, REQUESTS)
    )


def manager_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer trades between managers from lineup changes and compute each side's net points.

    A trade occurs when players move both ways between two teams in one gameweek with no matching
    transfer. Returns one row per side, with the players' points from that week onward.
    """
    return trades.detect_trades(
        *read_tables(spark, data_dir, PICKS, REQUESTS, SCORE_LINES)
    )


def abandoned_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each team has been inactive and flag those that appear abandoned.

    Any change to the starters or bench counts as activity, as does any transfer request. A team is
    ``abandoned`` after six gameweeks without either.
    """
    return ownership.compute_manager_inactivity(
        *read_tables(spark, data_dir, PICKS, REQUESTS)
    )


def player_ownership_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's weekly ownership and start rates across all leagues.

    ``owned_share`` is a fraction of leagues, so an open league counts once; ``start_share`` is a
    fraction of owners. ``owners_change`` is null if the previous week has no lineups at all.
    """
    return ownership.compute_ownership_rates(PICKS.read(spark, data_dir))


def best_free_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three unowned players per league, gameweek and playing position.

    Players are ranked by that week's points and must have at least one score line for the week.
    Benched players count as owned.
    """
    return ownership.free_agents(
        *read_tables(spark, data_dir, PICKS, SCORE_LINES, PLAYERS)
    )


def restore_missing_squads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each team's squad for the weeks whose lineup was never fetched.

    Starts from the team's latest earlier lineup (``base_gw``), falling back to its draft, and
    applies the transfers accepted since. Returns one row per missing week and player, with
    ``origin`` set to 'request', 'draft' or 'lineup'.
    """
    return gaps.reconstruct_squads(
        *read_tables(spark, data_dir, PICKS, ENTRIES, CHOICES, REQUESTS)
    )


def squad_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each squad's value per gameweek and rank it within its league.

    Each player, including the bench, is valued at their latest price as of that week. ``unpriced``
    counts players with no price yet. Equal values share a rank.
    """
    return makeup.compute_squad_costs(
        *read_tables(spark, data_dir, PICKS, PRICE_HISTORY)
    )


def club_reliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's most-used club and the concentration of its starts across clubs.

    ``concentration`` is the sum of the clubs' squared shares of a team's starts: 1 if all come from
    one club.
    """
    return makeup.compute_club_concentration(
        *read_tables(spark, data_dir, PICKS, PLAYERS, CLUBS)
    )


def approx_distinct_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct managers and leagues that owned each player in a season.

    The counts come from HyperLogLog sketches and are typically accurate to about 1%. The first and
    last gameweeks are exact.
    """
    return ownership.estimate_distinct_owners(PICKS.read(spark, data_dir))
