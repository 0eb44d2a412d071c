"""Check the published tables against hand-computed results on small inputs."""

import pytest

from dugout.plans.draft.board import MEASURES, build_published_board
from dugout.plans.league.members import build_member_calendar
from dugout.plans.league.standings import order_standings, standings
from dugout.plans.players.jobs import player_week_stats
from dugout.plans.publish.tables import TableBuilder, Options
from dugout.plans.transfers.values import with_points_in, with_points_out
from dugout.sources import tables
from tests.support import dicts, make_df, write_test_table, collect_sorted_tuples

MATCH_COLUMNS = "event finished league_entry_1 league_entry_1_points league_entry_2 league_entry_2_points"


@pytest.fixture(scope="module")
def league(spark):
    """Build source tables for a sample league.

    Player 99 is no longer in the catalogue, and player 10 has two fixtures and prices in week 3.
    """
    table_data = {
        tables.ENTRIES: (
            "id entry_id entry_name",
            (1, 101, "Zebras"),
            (2, 102, "ants"),
            (3, 103, "Bees"),
            (4, None, None),
        ),
        tables.MATCHES: (
            MATCH_COLUMNS,
            (1, True, 1, 50, 2, 40),
            (1, True, 3, 40, 4, 40),
            (2, True, 1, 30, 3, 45),
            (2, False, 2, None, 4, None),
            (3, False, 1, 0, 4, 0),
            (3, False, 2, 0, 3, 0),
        ),
        tables.PLAYERS: ("id web_name", (10, "Ten"), (20, "Twenty"), (30, "Thirty")),
        tables.CLASSIC_PLAYERS: (
            "id first_name second_name",
            (10, "A", "B"),
            (20, "C", "D"),
        ),
        tables.SCORE_LINES: (
            "gw element_id fixture_seq stat value points",
            (1, 10, 0, "minutes", 90, 2),
            (1, 10, 0, "goals_scored", 1, 4),
            (3, 10, 0, "minutes", 90, 2),
            (3, 10, 1, "minutes", 30, 1),
            (1, 20, 0, "minutes", 0, 0),
            (2, 30, 0, "minutes", 90, 2),
        ),
        tables.PICKS: (
            "entry_id gw element position",
            (101, 1, 10, 11),
            (101, 1, 99, 3),
            (101, 2, 20, 2),
            (102, 3, 10, 12),
            (102, 4, 10, 1),
        ),
        tables.PRICE_HISTORY: (
            "element_id round value",
            (10, 3, 55),
            (10, 3, 56),
            (20, 1, 45),
        ),
        tables.REQUESTS: (
            "element_in element_out event kind entry result",
            (10, 20, 2, "w", 101, "a"),
            (10, 20, 3, "w", 101, "a"),
            (30, 10, 1, "f", 101, "di"),
            (99, 10, 4, "w", 101, "a"),
            (10, 30, 1, None, 101, "a"),
        ),
    }
    return {table: make_df(spark, table, *data) for table, data in table_data.items()}


def test_calendar_orders_names_by_code_point_in_every_week(league):
    calendar = build_member_calendar(league[tables.ENTRIES]).rows
    expected_order = [
        (1, "Average", None),
        (2, "Bees", "103"),
        (3, "Zebras", "101"),
        (4, "ants", "102"),
    ]
    assert collect_sorted_tuples(
        calendar, "gw alphabetic_order team_name entry_id"
    ) == [(gw, *member) for gw in range(1, 39) for member in expected_order]


def test_standings_are_null_for_missing_scores_and_count_unplayed_matches_as_draws(
    league,
):
    standings_df = order_standings(
        standings(league[tables.MATCHES], league[tables.ENTRIES])
    )
    columns = """team_name team_result cumulative_result_points cumulative_team_points
        gw_team_points_rank"""
    assert [
        tuple(row.values()) for row in dicts(standings_df.select(columns.split()))
    ] == [
        ("Zebras", "Win", 3, 50, 1.0),
        ("Average", "Draw", 1, 40, 3.0),
        ("Bees", "Draw", 1, 40, 3.0),
        ("ants", "Lose", 0, 40, 3.0),
        ("Bees", "Win", 4, 85, 1.0),
        ("Zebras", "Lose", 3, 80, 2.0),
        ("Average", "Unknown", None, None, None),
        ("ants", "Unknown", None, None, None),
        ("Bees", "Draw", 5, 85, 2.5),
        ("Zebras", "Draw", 4, 80, 2.5),
        ("Average", "Draw", 2, 40, 2.5),
        ("ants", "Draw", 1, 40, 2.5),
    ]


def test_player_scores_forward_fill_prices_and_emit_one_row_per_price_record(league):
    scores = TableBuilder(league.get).player_scores().rows
    assert collect_sorted_tuples(
        scores, "gw number team_id status total_points minutes_played price"
    ) == [
        (1, "10", "101", "played", 6.0, "yes", None),
        (2, "20", "101", "played", 0.0, "no", 4.5),
        (3, "10", "102", "benched", 3.0, "yes", 5.5),
        (3, "10", "102", "benched", 3.0, "yes", 5.6),
        (4, "10", "102", "played", 0.0, "no", 5.6),
    ]


def test_transfers_count_owned_weeks_and_exclude_lapsed_and_incomplete_requests(league):
    transfers = TableBuilder(league.get).transfers().rows
    assert collect_sorted_tuples(
        transfers, "id web_name_x total_points_in total_points_out"
    ) == [
        (1, "Ten", 6.0, 0.0),
        (3, "Thirty", 0.0, 12.0),
        (4, "Unknown", 0.0, 0.0),
    ]


def test_points_in_and_points_out_exclude_lapsed_players_independently(spark, league):
    swaps = [(101, 3, 10, 30), (101, 3, 20, 30), (101, 3, 10, 20), (101, None, 10, 30)]
    swaps += [(None, 1, 10, 30)]
    columns = "entry event element_in element_out kind result"
    requests = make_df(
        spark, tables.REQUESTS, columns, *((*swap, "w", "a") for swap in swaps)
    )
    player_points = TableBuilder(league.get).earnings()
    assert collect_sorted_tuples(
        with_points_in(requests, player_points), "id total_points_in"
    ) == [(1, 6.0), (3, 6.0)]
    assert collect_sorted_tuples(
        with_points_out(requests, player_points), "id total_points_out"
    ) == [(1, 0.0)]


def test_options_deduplicate_weekly_prices_and_keep_lapsed_transfers(league):
    options = Options(
        gameweeks=3, starters=12, one_price_per_week=True, keep_lapsed_transfers=True
    )
    builder = TableBuilder(league.get, options)
    assert collect_sorted_tuples(builder.player_scores().rows, "gw status price") == [
        (1, "played", None),
        (2, "played", 4.5),
        (3, "played", 5.6),
    ]
    assert collect_sorted_tuples(
        builder.transfers().rows, "id total_points_in total_points_out"
    ) == [
        (1, 3.0, 0.0),
        (2, 3.0, 0.0),
        (3, 0.0, 9.0),
        (4, 0.0, 0.0),
    ]


def test_prices_can_be_joined_by_name_instead_of_id(spark, league):
    names = [(10, "c", "d"), (20, "E", "F")]
    renamed_players = make_df(
        spark, tables.PLAYERS, "id first_name second_name", *names
    )
    builder = TableBuilder(
        (league | {tables.PLAYERS: renamed_players}).get,
        Options(link_prices_by_name=True),
    )
    assert set(
        collect_sorted_tuples(builder.player_scores().rows, "number player_name price")
    ) == {
        ("10", "C D", 4.5),
        ("20", None, None),
    }


def test_draft_board_breaks_ties_by_catalogue_order_and_averages_tied_picks(spark):
    catalogue = [(4, 100, 1), (3, 80, 1), (2, 80, 1), (1, 50, 1)]
    players = make_df(spark, tables.PLAYERS, "id total_points element_type", *catalogue)
    picks = [(3, 1, 10, "x"), (2, 2, 1, "x"), (1, 1, 1, "x")]
    choices = make_df(spark, tables.CHOICES, "element round pick entry_name", *picks)
    assert collect_sorted_tuples(
        build_published_board(choices, players).rows, " ".join(["id", *MEASURES])
    ) == [
        ("1", 3, 1, 1, -2, 3, 4, -3, 3),
        ("2", 2, 10, 2.5, 0.5, 2, 3, -0.5, 2),
        ("3", 1, 10, 2.5, 1.5, 1, 2, 0.5, 1),
        ("4", None, None, None, None, None, 1, None, None),
    ]
    ten_team_board = build_published_board(choices, players, picks_per_round=10).rows
    assert collect_sorted_tuples(ten_team_board, "pick_order") == [
        (None,),
        (1,),
        (10,),
        (11,),
    ]


def test_week_stats_raise_on_empty_score_lines(spark, tmp_path):
    write_test_table(tmp_path, tables.PLAYERS, [{"id": 1}])
    write_test_table(tmp_path, tables.SCORE_LINES, [])
    with pytest.raises(ValueError, match="no score lines"):
        player_week_stats(spark, str(tmp_path))
