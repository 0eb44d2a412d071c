"""Jobs that analyse transfer requests."""

from pyspark.sql import DataFrame, SparkSession

from dugout.plans.publish.tables import TableBuilder
from dugout.plans.transfers import chains, market, values
from dugout.sources.tables import PLAYERS, REQUESTS, SCORE_LINES, read_tables


def valued_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published transfers with both players' subsequent points, without exporting files."""
    return TableBuilder.of_folder(spark, data_dir).transfers().rows


def manager_transfer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each league's managers by net transfer points, with their best and worst transfers.

    Only accepted transfers are included, at their published values. ``best_id`` and ``worst_id``
    reference ids in the published transfers. Ties share a rank.
    """
    return values.rank_managers_by_net_points(
        valued_transfers(spark, data_dir), REQUESTS.read(spark, data_dir)
    )


def transfer_values_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value every request by its players' scores, without dropping rows or double-counting weeks.

    Points are summed from the request's gameweek to the end of the season, regardless of ownership.
    They are null for a request without a gameweek.
    """
    return values.value_rest_of_season(
        *read_tables(spark, data_dir, REQUESTS, SCORE_LINES, PLAYERS)
    )


def transfer_points_while_held(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each accepted transfer over the gameweeks the manager owned the incoming player.

    Both players' points are summed from the transfer's gameweek (inclusive) to ``released_gw``
    (exclusive). ``released_gw`` is null if the incoming player was never released.
    """
    return values.value_while_held(*read_tables(spark, data_dir, REQUESTS, SCORE_LINES))


def contested_waivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players claimed by multiple managers in a gameweek, with the winner and later points.

    ``winner`` is null if every claim failed. ``next_points`` covers the claim's gameweek and the
    three after it.
    """
    return market.find_contested_waivers(
        *read_tables(spark, data_dir, REQUESTS, SCORE_LINES)
    )


def transfer_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most signed and ten most dropped players per gameweek, across all leagues.

    Only accepted requests are counted. ``chart`` identifies the ranking, 'added' or 'dropped', and
    each row includes both counts.
    """
    return market.rank_most_transferred_players(
        *read_tables(spark, data_dir, REQUESTS, PLAYERS)
    )


def transfer_outcome_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up request volume and acceptance by season, kind and playing position, with subtotals.

    ``depth`` is the number of active grouping columns; rolled-up columns are set to 'all'. The
    position is the incoming player's, and ``managers`` is an exact distinct count at every depth.
    """
    return market.outcome_rollup(*read_tables(spark, data_dir, REQUESTS, PLAYERS))


def frequent_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the player swaps that account for at least one in 2,000 of a season's requests.

    Requests of every kind and result are included, and the counts are exact.
    """
    return market.find_frequent_swaps(REQUESTS.read(spark, data_dir))


def player_swap_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score players by PageRank, favouring those signed to replace other in-demand players.

    ``score`` is computed over a season's accepted swaps and sums to 1 per season.
    """
    return market.compute_swap_pagerank(REQUESTS.read(spark, data_dir))


def transfer_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each signing through earlier swaps to the player who first occupied that squad slot.

    Returns one row per accepted transfer. ``depth`` is its 1-based position in the chain, and
    ``is_last`` is true if the incoming player was not later swapped out.
    """
    return chains.trace_chains(REQUESTS.read(spark, data_dir))
