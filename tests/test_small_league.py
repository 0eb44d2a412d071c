"""Run jobs on a small synthetic league and compare their output with hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from dugout.jobs import JOBS
from dugout.sources import tables
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    dicts,
    make_fetch,
    records,
    write_test_table,
)


def make_score_lines(*values):
    return {"explain": [[records("stat points value", *values), 1]]}


LEAGUE_TABLES = {
    # Team 103 is no longer a league member.
    tables.ENTRIES: records("id entry_id entry_name", (1, 101, "A"), (2, 102, "B")),
    tables.MATCHES: records(
        "event finished league_entry_1 league_entry_1_points league_entry_2 league_entry_2_points",
        *((1, True, 1, 1, 2, 5), (2, True, 2, 0, 1, 3), *[(3, True, 1, 4, 2, 1)] * 2),
        *((4, True, 1, 8, 2, 8), (5, False, 1, 0, 2, 0)),
    ),
    tables.PICKS: records(
        "entry_id gw element position",
        *((101, 1, 10, 1), (101, 1, 10, 1), (101, 1, 20, 12), (101, 1, 30, 2)),
        *((101, 2, 10, None), (101, 2, 20, 1), (101, 2, 40, 2)),
        *((101, 4, 10, 1), (101, 4, 30, 2), (101, 4, 50, 3)),
        *((102, 2, 50, 1), (102, 4, 20, 1), (103, 1, 10, 1), (103, 8, 10, 1)),
    ),
    tables.SCORE_LINES: records(
        "element_id gw stat points value",
        *(
            (10, 1, "minutes", 2, 90),
            (10, 2, "minutes", 1, 30),
            (10, 4, "minutes", 2, 60),
        ),
        *((20, 1, "minutes", 2, 90), (20, 1, "bonus", 3, 3), (20, 2, "minutes", 2, 60)),
        *((20, 4, "minutes", 1, 0), (20, 9, "goals", 4, 1), (30, 1, "cards", -1, 1)),
        *((40, 2, "bonus", None, None), (50, 4, "goals", 6, 1)),
    ),
    # Player 40 has been removed from the player catalogue.
    tables.PLAYERS: records(
        "id first_name second_name web_name element_type team total_points",
        *((10, "Ann", "Ash", "Ash", 2, 1, 40), (20, "Bo", "Birch", "Birch", 2, 2, 12)),
        *(
            (30, "Cy", "Cedar", None, 3, 1, None),
            (50, "Di", "Dune", "Dune", None, None, 5),
        ),
    ),
    tables.CLUBS: records("id short_name", (1, "ONE")),
    tables.CLASSIC_PLAYERS: records(
        "id first_name second_name",
        *(
            (10, " ann", "ASH"),
            (21, "Bo", "Birch"),
            (31, "Cy", "Cedar"),
            (32, "Cy", "Cedar"),
        ),
    ),
    tables.PRICE_HISTORY: records(
        "element_id round value", (10, 2, 50), (10, 2, 52), (10, 4, 40)
    ),
    tables.CHOICES: records(
        "entry element round",
        (101, 10, 1),
        (102, 50, 1),
        (103, 10, 1),
        (103, 20, 2),
        (101, 20, 2),
    ),
    tables.REQUESTS: records(
        "entry event kind result element_in element_out added",
        *(
            (101, 2, "w", "a", 40, 30, timestamp_at(5)),
            (102, 2, "w", "di", 40, 50, timestamp_at(1)),
        ),
        *(
            (101, 3, "f", "a", 30, 40, timestamp_at(6)),
            (101, 4, None, "di", 50, 20, timestamp_at(7)),
        ),
        *(
            (102, 4, "f", "a", 20, 50, timestamp_at(8)),
            (None, None, "w", None, 40, 30, timestamp_at(0)),
        ),
    ),
    tables.SEASON_PAYLOADS: [
        make_fetch(
            "live",
            {
                "elements": {
                    10: make_score_lines(("minutes", 2, 90), ("bonus", None, 1))
                }
            },
            9,
            gw=1,
        ),
        make_fetch(
            "live", {"elements": {30: make_score_lines(("goals", 6, 1))}}, 0, gw=1
        ),
        make_fetch("live", "", 20, status=503, gw=1),
        make_fetch(
            "live",
            {
                "elements": {
                    20: make_score_lines(("minutes", 0, 0)),
                    30: make_score_lines(),
                }
            },
            gw=2,
        ),
        make_fetch(
            "catalogue",
            {"elements": [{"id": 1, "form": "superseded"}], "teams": [{"id": 1}]},
        ),
        make_fetch(
            "catalogue",
            {"elements": [{"id": 10, "bonus": None}, {"id": 9, "web_name": ""}]},
            1,
        ),
    ],
    tables.LEAGUE_PAYLOADS: [
        *(
            make_fetch("details", "", minute, status)
            for minute, status in enumerate((200, 403, 403))
        ),
        make_fetch("details", "", 59, 403, league_id=2),
        make_fetch("details", None, 60, None),
        *(
            make_fetch("lineups", "", 0, status, entry_id=101, gw=1)
            for status in (404, 429)
        ),
    ],
}

UNKNOWN_NAME = "Unknown"

# Expected rows for each job, excluding the season and league_id columns.
EXPECTED = {
    "position_summary": [(1, 4, 2, 1, 2, 1, 1, 0), (2, 4, 2, 1, 2, 2, 0, 1)],
    "head_to_head_records": [
        (1, 2, 4, 2, 1, 1, 16, 14, 3, 4),
        (2, 1, 4, 1, 1, 2, 14, 16, 4, 4),
    ],
    "result_streaks": [
        *((1, 1, "Lose", 1, 1, 1, False), (2, 1, "Win", 1, 1, 1, False)),
        *((1, 2, "Win", 2, 3, 2, False), (2, 2, "Lose", 2, 3, 2, False)),
        *((1, 3, "Draw", 4, 4, 1, True), (2, 3, "Draw", 4, 4, 1, True)),
    ],
    "team_top_scorers": [
        *((101, 1, 50, "Dune", 1, 6, 11), (101, 2, 10, "Ash", 2, 4, 11)),
        *((101, 3, 20, "Birch", 1, 2, 11), (103, 1, 10, "Ash", 2, 2, 2)),
        *((102, 1, 20, "Birch", 1, 1, 1), (102, 2, 50, "Dune", 1, 0, 1)),
    ],
    "match_score_reconciliation": [
        *((1, 1, 1, 1, 0, "equal"), (1, 2, 5, None, None, "no_lineup")),
        *((2, 1, 3, 2, 1, "differs"), (2, 2, 0, 0, 0, "equal")),
        *((3, 1, 4, None, None, "no_lineup"), (3, 2, 1, None, None, "no_lineup")),
        *((4, 1, 8, 8, 0, "equal"), (4, 2, 8, 1, 7, "differs")),
    ],
    "squad_changes": [
        *((101, 2, 30, 1, "out", True), (101, 2, 40, 1, "in", True)),
        *((101, 4, 40, 2, "out", True), (101, 4, 30, 2, "in", True)),
        *((101, 4, 20, 2, "out", False), (101, 4, 50, 2, "in", False)),
        *((102, 4, 50, 2, "out", True), (102, 4, 20, 2, "in", True)),
    ],
    "abandoned_teams": [
        *(
            (101, 4, 4, 4, 0, False),
            (102, 4, 4, 4, 0, False),
            (103, 8, 1, None, 7, True),
        ),
    ],
    "player_ownership_rates": [
        *(
            (1, 10, 2, 2, 1, 1, 1, None),
            (1, 20, 1, 0, 1, 1, 0, None),
            (1, 30, 1, 1, 1, 1, 1, None),
        ),
        *((2, 10, 1, 0, 1, 1, 0, -1), (2, 20, 1, 1, 1, 1, 1, 0)),
        *(
            (2, 40, 1, 1, 1, 1, 1, 1),
            (2, 50, 1, 1, 1, 1, 1, 1),
            (8, 10, 1, 1, 1, 1, 1, None),
        ),
        *((4, player_id, 1, 1, 1, 1, 1, None) for player_id in (10, 20, 30, 50)),
    ],
    "club_reliance": [
        (101, 5, 2, 1, "ONE", 0.8, 0.68),
        (102, 1, 1, 2, None, 1, 1),
        (103, 2, 1, 1, "ONE", 1, 1),
    ],
    "weekly_prices": [
        *((10, 1, " ann ASH", None, None, None), (10, 2, " ann ASH", 5.2, 2, None)),
        *((10, 3, " ann ASH", 5.2, 2, 0), (10, 4, " ann ASH", 4.0, 4, -12)),
        *((10, gw, " ann ASH", 4.0, 4, 0) for gw in range(5, 39)),
        *((21, gw, "Bo Birch", None, None, None) for gw in range(1, 39)),
        *(
            (player_id, gw, "Cy Cedar", None, None, None)
            for player_id in (31, 32)
            for gw in range(1, 39)
        ),
    ],
    "player_season_value": [
        *((10, 5, 180, 3, 2.5, 4.0, 1.25, 35), (20, 12, 150, 2, 7.2, None, None, 0)),
        *((30, -1, 0, 0, None, None, None, None), (50, 6, 0, 0, None, None, None, -1)),
    ],
    "player_id_crosswalk": [
        *((10, 10, "same_id", 1), (20, 21, "other_id", 1)),
        *((30, None, "ambiguous", 2), (50, None, "unmatched", 0)),
    ],
    "draft_retention": [
        *((1, 1, 2, 2, 1), (1, 2, 2, 2, 1), (1, 4, 2, 1, 0.5), (1, 8, 1, 1, 1)),
        *((2, 1, 2, 1, 0.5), (2, 2, 1, 1, 1), (2, 4, 1, 0, 0), (2, 8, 1, 0, 0)),
    ],
    "co_drafted_pairs": [(10, 20, 2, 2, 2, 1.5)],
    "manager_transfer_summary": [
        (101, 2, 1, 0, 0, 1, 1, 1),
        (102, 1, 0, 0, -5, 5, 5, 2),
    ],
    "transfer_values_complete": [
        (1, 101, 2, "w", "a", 40, 30, UNKNOWN_NAME, UNKNOWN_NAME, 0, 0, 0),
        (2, 102, 2, "w", "di", 40, 50, UNKNOWN_NAME, "Dune", 0, 6, -6),
        (3, 101, 3, "f", "a", 30, 40, UNKNOWN_NAME, UNKNOWN_NAME, 0, 0, 0),
        (4, 101, 4, None, "di", 50, 20, "Dune", "Birch", 6, 5, 1),
        (5, 102, 4, "f", "a", 20, 50, "Birch", "Dune", 5, 6, -1),
        (
            6,
            None,
            None,
            "w",
            None,
            40,
            30,
            UNKNOWN_NAME,
            UNKNOWN_NAME,
            None,
            None,
            None,
        ),
    ],
    "contested_waivers": [(2, 40, 2, 2, 101, 102, 0)],
    "transfer_trends": [
        *(
            (2, "added", 1, 40, UNKNOWN_NAME, 1, 0),
            (2, "dropped", 1, 30, UNKNOWN_NAME, 0, 1),
        ),
        *(
            (3, "added", 1, 30, UNKNOWN_NAME, 1, 0),
            (3, "dropped", 1, 40, UNKNOWN_NAME, 0, 1),
        ),
        *((4, "added", 1, 20, "Birch", 1, 0), (4, "dropped", 1, 50, "Dune", 0, 1)),
    ],
    "transfer_outcome_rollup": [
        *((0, "all", "all", 6, 3, 0.5, 2), (1, "all", "all", 6, 3, 0.5, 2)),
        *(
            (2, "f", "all", 2, 2, 1, 2),
            (3, "f", "2", 1, 1, 1, 1),
            (3, "f", "3", 1, 1, 1, 1),
        ),
        *((2, "unknown", "all", 1, 0, 0, 1), (3, "unknown", "unknown", 1, 0, 0, 1)),
        *((2, "w", "all", 3, 1, 1 / 3, 2), (3, "w", "unknown", 3, 1, 1 / 3, 2)),
    ],
    "frequent_swaps": [
        *(
            (20, 50, 1, 6),
            (30, 40, 2, 6),
            (40, 30, 1, 6),
            (50, 20, 1, 6),
            (50, 40, 1, 6),
        ),
    ],
    "bootstrap_from_catalogue": [
        ("elements", 1, "10", None, None, "id,web_name,bonus", 2),
        ("elements", 2, "9", "", None, "id,web_name,bonus", 1),
    ],
    "stream_live_scores": [(1, 10, 2, "yes", 0), (2, 20, 0, "no", 3)],
    "stream_fetch_health": [
        (timestamp_at(0), "details", 4, 1, 3, 0, 0, 0, 2),
        (timestamp_at(0), "lineups", 2, 0, 0, 1, 1, 0, 0),
        (timestamp_at(60), "details", 1, 0, 0, 0, 0, 1, 0),
    ],
    "stream_signing_starts": [
        (0, 2, 101, 40, 2, 2),
        (2, 4, 101, 30, 3, 2),
        (4, 4, 102, 20, 4, 1),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("league")
    for table, rows in LEAGUE_TABLES.items():
        write_test_table(data_dir, table, rows)

    def run_job(name):
        return dicts(JOBS[name](spark, str(data_dir)).drop("season", "league_id"))

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_job, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    rows = results[name].result()
    assert_rows_equal(rows, records(" ".join(rows[0]), *EXPECTED[name]))
