"""Jobs that expose the intermediate stages of the published tables, for debugging unexpected values.

Each job runs the same functions as the publishing pipeline up to one stage and returns its output.
"""

from pyspark.sql import DataFrame, SparkSession

from dugout.functions import game
from dugout.operators import columns
from dugout.operators.ranking import Rank, with_ranks
from dugout.plans.draft import board
from dugout.plans.league import members, sides, standings
from dugout.plans.players import catalogue, prices, scoring
from dugout.plans.publish.tables import TableBuilder
from dugout.plans.squads import scores
from dugout.plans.transfers import values
from dugout.rules import LEAGUE_KEY, LEAGUE_WEEK_KEY, PLAYER_WEEK_KEY
from dugout.sinks.bootstrap import PLAYER_FIELDS
from dugout.sources import feeds
from dugout.sources.fetches import get_latest_valid_fetches, read_all_fetches
from dugout.sources.tables import (
    CHOICES,
    CLASSIC_PLAYERS,
    ENTRIES,
    MATCHES,
    PICKS,
    PLAYERS,
    PRICE_HISTORY,
    REQUESTS,
    SCORE_LINES,
    read_tables,
)

_SIDE_KEY = [*LEAGUE_WEEK_KEY, "team", "opponent"]
_BOARD_KEY = [*LEAGUE_KEY, "element_type", "player", "choice_pos"]

# Feeds


def read_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players in each gameweek's latest scoring document, with their fixture counts."""
    players = feeds.parse_live_players(
        get_latest_valid_fetches(read_all_fetches(spark, data_dir)), "fetch_id"
    )
    fixture_count = "coalesce(array_size(fixtures), 0) AS fixtures"
    return players.selectExpr("season", "gw", "fetch_id", "element_id", fixture_count)


def flatten_score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the latest scoring documents into score lines, with the source fetch id."""
    return feeds.score_lines(
        get_latest_valid_fetches(read_all_fetches(spark, data_dir)), "fetch_id"
    )


def flatten_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the latest line-ups into picks, with the source fetch id."""
    return feeds.picks(
        get_latest_valid_fetches(read_all_fetches(spark, data_dir)), "fetch_id"
    )


# Calendar


def name_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's team name, using the default name for the placeholder entry."""
    return members.name_entries(ENTRIES.read(spark, data_dir)).select(
        *ENTRIES.key, "entry_name"
    )


def managed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members whose line-ups are included in scoring."""
    return members.managed_entries(ENTRIES.read(spark, data_dir)).select(
        *ENTRIES.key, "entry_id"
    )


def ids_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's entry id cast to a string, as in the published tables."""
    entries = ENTRIES.read(spark, data_dir).select(*ENTRIES.key, "entry_id")
    return columns.cast_ids_to_string(entries, "entry_id")


def alphabetic_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's alphabetical position within its league."""
    ordered = members.alphabetic_order(
        members.name_entries(ENTRIES.read(spark, data_dir))
    )
    return ordered.select(*ENTRIES.key, "entry_name", "alphabetic_order")


def team_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per member and gameweek."""
    return members.team_spine(ENTRIES.read(spark, data_dir).select(*ENTRIES.key))


# Standings


def stack_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each match into two rows, one per side."""
    return sides.stack_sides(sides.deduplicate_matches(MATCHES.read(spark, data_dir)))


def match_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match side with its result."""
    return sides.match_outcomes(stack_sides(spark, data_dir))


def match_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match side with its margin and league points."""
    return sides.with_match_points(match_outcomes(spark, data_dir))


def attach_both_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sides of matches between members, with both teams' and managers' names."""
    return standings.attach_both_sides(
        match_points(spark, data_dir), ENTRIES.read(spark, data_dir)
    )


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match side with cumulative points for, points against and league points."""
    return standings.running_totals(attach_both_sides(spark, data_dir))


def _ranked_sides(
    spark: SparkSession, data_dir: str, ranks: dict[str, Rank]
) -> DataFrame:
    group_sizes = standings.league_week_sizes(MATCHES.read(spark, data_dir))
    ranked = with_ranks(
        running_totals(spark, data_dir), LEAGUE_WEEK_KEY, ranks, group_sizes
    )
    return ranked.select(*_SIDE_KEY, *ranks)


def league_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's league position after each gameweek."""
    return _ranked_sides(spark, data_dir, standings.league_position())


def weekly_score_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each team's score and its opponent's score within the league and gameweek."""
    return _ranked_sides(spark, data_dir, standings.weekly_score_ranks())


def order_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings in their published sort order."""
    league_table = standings.standings(*read_tables(spark, data_dir, MATCHES, ENTRIES))
    return standings.order_standings(
        league_table.select(*LEAGUE_WEEK_KEY, "league_position", "team_name")
    )


# Player scores


def player_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the catalogue columns that identify a player."""
    return catalogue.build_player_dimension(PLAYERS.read(spark, data_dir))


def select_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the bootstrap fields that exist in the catalogue's Parquet schema."""
    raw_players = spark.read.parquet(PLAYERS.location(spark, data_dir))
    return columns.select_available(raw_players, ["season", *PLAYER_FIELDS])


def player_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per catalogue player and gameweek."""
    return scoring.player_spine(PLAYERS.read(spark, data_dir)).select(PLAYER_WEEK_KEY)


def require_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated score lines. Raise ValueError if there are none."""
    score_lines = columns.require_rows(SCORE_LINES.read(spark, data_dir), "score lines")
    return scoring.deduplicate_score_lines(score_lines)


def known_score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter score lines to players who are still in the catalogue."""
    score_lines, players = read_tables(spark, data_dir, SCORE_LINES, PLAYERS)
    return scoring.known_score_lines(
        scoring.deduplicate_score_lines(score_lines), players
    )


def played_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalogue players' score lines, flagging those that record minutes played."""
    return scoring.played_flag(known_score_lines(spark, data_dir))


def player_week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate catalogue players' score lines by player and gameweek."""
    return scoring.player_week_totals(known_score_lines(spark, data_dir))


def played_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players' weekly totals, with the played flag as 'yes' or 'no'."""
    return scoring.played_label(player_week_totals(spark, data_dir))


def densify_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players' weekly totals, with a null-filled row for each week without score lines."""
    return scoring.densify_scores(
        player_spine(spark, data_dir), played_label(spark, data_dir)
    )


def score_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players' weekly totals, defaulting missing weeks to zero points and not played."""
    return scores.score_defaults(densify_scores(spark, data_dir))


def full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published full name of each priced player."""
    players = CLASSIC_PLAYERS.read(spark, data_dir)
    return players.select(*CLASSIC_PLAYERS.key, game.full_name().alias("player_name"))


def price_in_millions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price record with its display price in millions."""
    return PRICE_HISTORY.read(spark, data_dir).withColumn(
        "price", game.price_in_millions()
    )


def flatten_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price records of listed players, with names and display prices."""
    return prices.price_records(
        *read_tables(spark, data_dir, PRICE_HISTORY, CLASSIC_PLAYERS)
    )


def attach_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join player-weeks to price records. Each player-week has zero, one or two matches."""
    return prices.attach_price(
        player_spine(spark, data_dir), flatten_prices(spark, data_dir)
    )


def carry_price_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every player-week with its price records, forward-filling missing prices."""
    return prices.carry_price_forward(attach_price(spark, data_dir))


def attach_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return league members' picks with team and manager names."""
    return scores.attach_manager(*read_tables(spark, data_dir, PICKS, ENTRIES))


def _read_member_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    return attach_manager(spark, data_dir).select(*PICKS.key, "position")


def lineup_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label league members' picks as starting or benched."""
    return scores.lineup_status(_read_member_picks(spark, data_dir))


def attach_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members' picks of catalogue players, with each player's names, position and club."""
    return scores.attach_player(
        _read_member_picks(spark, data_dir), PLAYERS.read(spark, data_dir)
    )


def attach_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every player-week in every league, with its owner and squad slot, if any."""
    player_weeks = player_spine(spark, data_dir)
    picks = _read_member_picks(spark, data_dir)
    return scores.attach_owner(
        player_weeks, picks, leagues=ENTRIES.read(spark, data_dir)
    )


def owned_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player-weeks that have an owner, with their totals."""
    return scores.owned_only(
        densify_scores(spark, data_dir), _read_member_picks(spark, data_dir)
    )


# Draft board


def draft_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every catalogue player in every league that drafted, with the draft choice, if any."""
    return board.draft_board(*read_tables(spark, data_dir, CHOICES, PLAYERS))


def _select_board_measures(
    spark: SparkSession, data_dir: str, *shown: str
) -> DataFrame:
    ranked = board.build_ranked_board(*read_tables(spark, data_dir, CHOICES, PLAYERS))
    return ranked.select(*_BOARD_KEY, *shown)


def pick_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each choice's overall pick number, using the board's fixed picks per round."""
    return _select_board_measures(spark, data_dir, "round", "pick", "pick_order")


def position_pick_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's pick order within their playing position."""
    return _select_board_measures(spark, data_dir, "pick_order", "position_pick_order")


def drafted_points_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drafted players by points within each playing position."""
    return _select_board_measures(
        spark, data_dir, "total_points", "position_points_rank"
    )


def overall_points_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all players by points within each playing position."""
    return _select_board_measures(
        spark, data_dir, "total_points", "all_players_position_points_rank"
    )


def draft_rank_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how far each player's points rank beat their pick order, among drafted and all players."""
    gap_columns = ("points_vs_position_pick", "all_players_points_vs_position_pick")
    return _select_board_measures(spark, data_dir, *gap_columns)


def drafted_value_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each playing position's picks from best to worst value, relative to drafted players."""
    return _select_board_measures(spark, data_dir, "points_vs_position_pick_rank")


def overall_value_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each playing position's picks from best to worst value, relative to all players."""
    return _select_board_measures(
        spark, data_dir, "all_players_points_vs_position_pick_rank"
    )


# Transfers


def number_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every request, published or not, with the id assigned to it for publishing."""
    return values.number_transfers(REQUESTS.read(spark, data_dir))


def transfer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every request with the incoming and outgoing players' names."""
    transfers = number_transfers(spark, data_dir)
    players = PLAYERS.read(spark, data_dir)
    return values.transfer_names(transfers, players, "name_in", "name_out")


def _read_requests_and_earnings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        REQUESTS.read(spark, data_dir),
        TableBuilder.of_folder(spark, data_dir).earnings(),
    )


def points_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming player's points for complete requests where that player has not lapsed."""
    valued = values.with_points_in(*_read_requests_and_earnings(spark, data_dir))
    return valued.select(*LEAGUE_KEY, "id", "element_in", "total_points_in")


def points_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outgoing player's points for each published request."""
    valued = values.with_points_out(*_read_requests_and_earnings(spark, data_dir))
    return valued.select(*LEAGUE_KEY, "id", "element_out", "total_points_out")


def scores_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every request with both point totals and the lapsed flags that publishing filters on."""
    requests, earnings = _read_requests_and_earnings(spark, data_dir)
    return values.scores_since(values.number_transfers(requests), earnings, requests)
