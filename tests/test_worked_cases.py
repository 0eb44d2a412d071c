"""Tests for analytics jobs on small synthetic leagues with hand-calculated expected results."""

from itertools import product

import numpy as np
import pytest

from dugout.plans.draft.jobs import average_draft_position, draft_hindsight
from dugout.plans.ingest.jobs import integrity_audit
from dugout.plans.league import jobs as league
from dugout.plans.squads import jobs as squads
from dugout.sources.tables import (
    CHOICES,
    ENTRIES,
    MATCHES,
    PICKS,
    PLAYERS,
    REQUESTS,
    SCORE_LINES,
)
from dugout.versioned import read_current
from tests.support import (
    assert_rows_equal,
    dicts,
    limited_session,
    records,
    write_test_table,
    collect_sorted_tuples,
)

MATCH_COLUMNS = """league_id event finished league_entry_1 league_entry_1_points league_entry_2
    league_entry_2_points"""

# Team 101 has no lineup in week 3. In week 4 it trades player 20 for team 102's player 50.
SQUAD_TABLES = {
    PICKS: records(
        "entry_id gw element position",
        *((101, 1, 10, 1), (101, 1, 10, 1), (101, 1, 20, 12), (101, 1, 30, 2)),
        *((101, 2, 10, None), (101, 2, 20, 1), (101, 2, 40, 2)),
        *((101, 4, 10, 1), (101, 4, 30, 2), (101, 4, 50, 3)),
        *((102, 2, 50, 1), (102, 4, 20, 1)),
    ),
    SCORE_LINES: records(
        "element_id gw stat points",
        *(
            (10, 1, "minutes", 2),
            (20, 1, "minutes", 2),
            (20, 1, "bonus", 3),
            (30, 1, "cards", -1),
        ),
        *((10, 2, "minutes", 1), (20, 2, "minutes", 2), (40, 2, "bonus", None)),
        *(
            (10, 4, "minutes", 2),
            (50, 4, "goals", 6),
            (20, 4, "minutes", 1),
            (20, 9, "goals", 4),
        ),
    ),
    PLAYERS: records(
        "id element_type total_points",
        *((10, 2, 40), (20, 2, 90), (30, 3, 10), (50, 3, None), (60, 2, 90)),
    ),
    CHOICES: records(
        "entry element round pick", (101, 10, 1, 1), (101, 20, 2, 2), (102, 50, 1, 2)
    ),
    REQUESTS: records(
        "entry event kind result element_in element_out",
        *(
            (101, 2, "w", "a", 40, 30),
            (101, 3, "f", "a", 30, 40),
            (101, 4, None, "di", 50, 20),
        ),
    ),
    ENTRIES: records("id entry_id", (1, 101)),
    MATCHES: records(MATCH_COLUMNS, (1, 1, True, 1, None, 2, 5)),
}

# League 1 is in progress. League 2 is complete and tied on points, excluding a win against removed
# member 9 and a finished match with a null score. In league 3 the leader cannot be overtaken.
RESULT_TABLES = {
    ENTRIES: records(
        "league_id id entry_name",
        *((1, team, name) for team, name in enumerate("dcba", 1)),
        *((2, 5, "b"), (2, 6, "a"), (3, 7, "a"), (3, 8, "b"), (4, 10, "alone")),
    ),
    MATCHES: records(
        MATCH_COLUMNS,
        *((1, 1, True, 1, 50, 2, 40), (1, 1, True, 3, 40, 4, 30)),
        *((1, 2, True, 1, 30, 4, 40), (1, 2, True, 2, 30, 3, 30)),
        *((1, 3, False, 1, 0, 3, 0), (1, 3, None, 2, 0, 4, 0)),
        *((2, 1, True, 5, 10, 6, 20), (2, 2, True, 5, 20, 6, 10)),
        *(
            (2, 3, True, 5, 99, 9, 0),
            (2, 4, True, 5, None, 6, 0),
            (2, 5, False, 5, 0, 9, 0),
        ),
        *(
            (3, 1, True, 7, 2, 8, 1),
            (3, 2, True, 7, 9, 8, 8),
            (3, 3, False, 7, 0, 8, 0),
        ),
    ),
}


def stored(tmp_path_factory, tables):
    data_dir = tmp_path_factory.mktemp("case")
    for table, rows in tables.items():
        write_test_table(data_dir, table, rows)
    return str(data_dir)


@pytest.fixture(scope="module")
def squad_case(tmp_path_factory):
    return stored(tmp_path_factory, SQUAD_TABLES)


@pytest.fixture(scope="module")
def result_case(tmp_path_factory):
    return stored(tmp_path_factory, RESULT_TABLES)


def test_bench_regret_swaps_only_within_a_playing_position(spark, squad_case):
    columns = "entry_id weeks actual_points best_points regret perfect_weeks worst_gw"
    assert collect_sorted_tuples(squads.bench_regret(spark, squad_case), columns) == [
        (101, 3, 11, 14, 3, 2, 1),
        (102, 2, 1, 1, 0, 2, 2),
    ]


def test_ownership_spell_spans_missing_lineup_but_ends_when_player_is_absent(
    spark, squad_case
):
    spells_df = squads.ownership_spells(spark, squad_case).filter("entry_id = 101")
    assert collect_sorted_tuples(
        spells_df, "element first_gw last_gw weeks starts points is_open"
    ) == [
        (10, 1, 4, 3, 2, 4, True),
        (20, 1, 2, 2, 1, 2, False),
        (30, 1, 1, 1, 1, -1, False),
        (30, 4, 4, 1, 1, 0, True),
        (40, 2, 2, 1, 1, 0, False),
        (50, 4, 4, 1, 1, 6, True),
    ]


def test_starter_points_are_attributed_to_acquisition_source(spark, squad_case):
    points_df = squads.points_by_acquisition(spark, squad_case).filter("entry_id = 101")
    assert collect_sorted_tuples(points_df, "source starts player_count points") == [
        ("draft", 3, 2, 6),
        ("free_agent", 1, 1, 0),
        ("other", 2, 2, 5),
        ("waiver", 1, 1, 0),
    ]


def test_trade_produces_symmetric_rows_for_both_managers(spark, squad_case):
    columns = (
        "gw entry_id partner players_in players_out points_in points_out net_points"
    )
    assert collect_sorted_tuples(squads.manager_trades(spark, squad_case), columns) == [
        (4, 101, 102, "50", "20", 6, 5, 1),
        (4, 102, 101, "20", "50", 5, 6, -1),
    ]


def test_draft_hindsight_returns_best_available_player(spark, squad_case):
    columns = "element best_element points_missed"
    assert collect_sorted_tuples(draft_hindsight(spark, squad_case), columns) == [
        (10, 20, 50),
        (20, 20, 0),
    ]


def test_median_pick_handles_odd_and_even_counts(spark, tmp_path):
    picks_by_player = {1: [1, 1, 1, 9], 2: [1, 2, 5, 5], 3: [2, 7, 8], 4: [3]}
    rows = [
        (player, 1, pick) for player, picks in picks_by_player.items() for pick in picks
    ]
    write_test_table(tmp_path, CHOICES, records("element round pick", *rows))
    positions_df = average_draft_position(spark, str(tmp_path))
    assert collect_sorted_tuples(positions_df, "element median_pick") == [
        (1, 1.0),
        (2, 3.5),
        (3, 7.0),
        (4, 3.0),
    ]


def test_integrity_audit_counts_and_lists_violations(spark, squad_case, tmp_path):
    assert dict(
        collect_sorted_tuples(
            integrity_audit(spark, squad_case, str(tmp_path)), "rule violations"
        )
    ) == {
        "lineup_bad_slots": 5,
        "match_missing_score": 1,
        "match_unknown_member": 1,
        "pick_unknown_entry": 2,
        "pick_unknown_player": 1,
        "request_null_key": 1,
        "request_unknown_player": 2,
    }
    violations_df = read_current(spark, f"{tmp_path}/violations").filter(
        "rule = 'pick_unknown_player'"
    )
    assert collect_sorted_tuples(violations_df, "offender") == [
        ('{"entry_id":101,"gw":2,"element":40}',)
    ]


def test_all_play_luck_compares_all_scores_within_each_week(spark, result_case):
    luck_df = league.all_play_luck(spark, result_case).filter("league_id = 1")
    columns = "team league_points all_play_wins all_play_draws all_play_losses expected_points"
    assert collect_sorted_tuples(luck_df, columns) == [
        (1, 3, 3, 2, 1, pytest.approx(11 / 3)),
        (2, 1, 1, 3, 2, pytest.approx(2)),
        (3, 4, 1, 3, 2, pytest.approx(2)),
        (4, 3, 3, 0, 3, pytest.approx(3)),
    ]


def test_elo_rewards_beating_a_stronger_team(spark, result_case):
    expected_gain = 32 / (1 + 10 ** (-32 / 400))
    ratings_df = league.elo_ratings(spark, result_case).filter("team = 4")
    assert collect_sorted_tuples(ratings_df, "gw rating_before rating_after") == [
        (1, 1500, 1484),
        (2, 1484, pytest.approx(1484 + expected_gain)),
    ]


def test_title_race_excludes_non_members_and_applies_final_tiebreakers(
    spark, result_case
):
    race_df = league.title_race(spark, result_case)
    assert collect_sorted_tuples(race_df, "team league_points remaining outlook") == [
        *((1, 3, 1, "open"), (2, 1, 1, "open"), (3, 4, 1, "open"), (4, 3, 1, "open")),
        *((5, 3, 0, "eliminated"), (6, 3, 0, "clinched")),
        *((7, 6, 1, "clinched"), (8, 0, 1, "eliminated")),
        (10, 0, 0, "clinched"),
    ]


def test_only_leaders_have_clinched_and_no_leader_is_eliminated(spark, large_tables):
    standings_df = league.league_table(spark, large_tables)
    race_df = league.title_race(spark, large_tables)
    joined_df = standings_df.join(race_df, "team").selectExpr(
        "outlook", "league_position = 1 AS leads"
    )
    assert not {("clinched", False), ("eliminated", True)} & set(
        collect_sorted_tuples(joined_df, "outlook leads")
    )


def test_season_projection_approximates_full_enumeration_on_both_code_paths(
    spark, result_case
):
    scores = {1: (50, 30), 2: (40, 30), 3: (40, 30), 4: (30, 40)}
    current_points = {1: 3, 2: 1, 3: 4, 4: 3}
    opponents = {1: 3, 3: 1, 2: 4, 4: 2}
    outcomes = []
    for week_scores in (
        dict(zip(scores, combination)) for combination in product(*scores.values())
    ):
        margin_signs = {
            team: np.sign(week_scores[team] - week_scores[opponents[team]])
            for team in scores
        }
        final_points = {
            team: current_points[team] + (1, 3, 0)[margin_signs[team]]
            for team in scores
        }
        standings = sorted(
            scores,
            key=lambda t: (-final_points[t], -sum(scores[t]) - week_scores[t], -t),
        )
        outcomes.append(
            [
                (standings[0] == t, final_points[t], standings.index(t) + 1)
                for t in scores
            ]
        )

    projected_rows = dicts(league.season_projection(spark, result_case))
    metrics_by_team = {row["team"]: tuple(row.values())[4:] for row in projected_rows}
    for team, expected in zip(scores, np.mean(outcomes, axis=0)):
        assert metrics_by_team.pop(team) == pytest.approx(expected, abs=0.045)
    assert metrics_by_team == {
        5: (0, 3, 2),
        6: (1, 3, 1),
        7: (1, 8.25, 1),
        8: (0, 0.75, 2),
    }
    assert_rows_equal(
        dicts(league.season_projection(limited_session(spark, 3), result_case)),
        projected_rows,
    )
