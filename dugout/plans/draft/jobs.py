"""Entry points for the draft analytics jobs."""

from pyspark.sql import DataFrame, SparkSession

from dugout.plans.draft import board, review, similarity
from dugout.sources.tables import CHOICES, ENTRIES, MATCHES, PICKS, PLAYERS, read_tables


def average_draft_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's average draft position across leagues, using actual league sizes.

    A league's size is inferred from its highest pick within a round. ``drafted_share`` is the
    fraction of the season's drafts in which the player was picked. The median is exact.
    """
    return review.compute_average_draft_positions(CHOICES.read(spark, data_dir))


def draft_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each manager's draft within their league, and find their best and worst pick.

    A pick's gain is how many places higher the player ranks by points than by draft order, among
    all players of that position. Managers are ranked by the sum of their gains.
    """
    return board.compute_draft_grades(*read_tables(spark, data_dir, CHOICES, PLAYERS))


def draft_hindsight(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pick, find the best available player in that position and the points missed.

    Players are compared by season points. The chosen player counts as available, so
    ``points_missed`` is 0 for an optimal pick.
    """
    return review.find_best_available_players(
        *read_tables(spark, data_dir, CHOICES, PLAYERS)
    )


def draft_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of picks retained by the drafting team, per draft round and gameweek.

    A pick is ``observed`` in the weeks for which its team has a line-up, and ``held`` if the player
    is in it, even if they left and later returned.
    """
    return review.compute_retention(*read_tables(spark, data_dir, CHOICES, PICKS))


def draft_slot_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the season points of each overall pick as a non-increasing curve.

    ``mean_points`` is the raw average per season and pick. ``expected_points`` smooths it by
    isotonic regression, so that an earlier pick is never worth less.
    """
    return review.fit_slot_curve(*read_tables(spark, data_dir, CHOICES, PLAYERS))


def draft_seat_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results by first-round pick to measure the fairness of the draft order.

    Returns one row per season and ``seat``. ``leaders`` counts the teams from that seat that rank
    first in their league. Low seats also occur in small leagues, which are easier to lead, so
    compare it with ``expected_leaders``, the count expected by chance.
    """
    return review.aggregate_results_by_seat(
        *read_tables(spark, data_dir, CHOICES, MATCHES, ENTRIES)
    )


def co_drafted_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of players that are frequently drafted together, with their lift.

    The minimum support is two squads and 0.5% of the season's squads. A ``lift`` above 1 means
    that the players co-occur more often than their individual popularity would predict.
    """
    return similarity.find_frequent_pairs(CHOICES.read(spark, data_dir))


def similar_squads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each drafted squad's nearest neighbour in another league, for comparing results.

    The Jaccard similarity is exact, but the search is approximate and may miss the best match.
    The match is null if no candidate has a similarity of at least 0.4.
    """
    return similarity.find_similar_squads(CHOICES.read(spark, data_dir))
