"""End-to-end refresh tests, from raw API responses to published files."""

import csv
import io
import json
import shutil

import pytest

from dugout.cli import main
from dugout.plans.publish.jobs import league_refresh, refresh_changes
from dugout.sources import tables
from dugout.versioned import read_current
from tests.support import (
    timestamp_at,
    dicts,
    make_fetch,
    group_by_columns,
    read_league_files,
    read_pointer_paths,
    run_statement,
    write_test_table,
    collect_sorted_tuples,
)

READERS = {
    tables.ENTRIES: "read_entries",
    tables.MATCHES: "read_matches",
    tables.PICKS: "read_lineups",
    tables.CHOICES: "read_choices",
    tables.REQUESTS: "read_transactions",
    tables.PLAYERS: "read_players",
    tables.SCORE_LINES: "read_score_lines",
    tables.CLASSIC_PLAYERS: "read_classic_players",
    tables.PRICE_HISTORY: "read_price_history",
}
OUTPUT_FILES = {
    "gw_and_team": ("gw_and_team.csv", "gw_and_team.json", None),
    "match_standings": ("matches.csv", "matches.json", "team_points"),
    "player_scores": ("player_scores.csv", "player_scores.json", "total_points"),
    "transfer_values": ("transfers.csv", "transfers.json", "total_points_in"),
    "draft_picks": ("original_draft_picks.csv", "draft_picks.json", "total_points"),
}
COLUMN_ALIASES = {"player_name": "Player Name", "price": "Price"}
LEAGUE_KEY = "season league_id"


def expected_tables(payloads_dir, parsed_dir):
    """Compute the expected rows in SQL: parse the payloads into tables, then query those tables."""
    for table, reader in READERS.items():
        write_test_table(parsed_dir, table, run_statement(payloads_dir, reader))
    return {
        name: group_by_columns(run_statement(parsed_dir, name), LEAGUE_KEY)
        for name in OUTPUT_FILES
    }


def expected_report(payloads_dir, published_tables):
    optional_feeds = ("lineups", "history")
    missing_fetches = (
        row
        for row in run_statement(payloads_dir, "refetch_plan")
        if row["feed"] not in optional_feeds
    )
    missing_by_league = group_by_columns(missing_fetches, LEAGUE_KEY)
    players_by_season = group_by_columns(
        run_statement(payloads_dir, "read_players"), "season"
    )
    for season, league_id in group_by_columns(
        run_statement(payloads_dir, "judged_fetches"), LEAGUE_KEY
    ):
        if league_id is None:
            continue
        if (season, league_id) in missing_by_league or (
            season,
            None,
        ) in missing_by_league:
            yield season, league_id, "none", "failed", None, None
            continue
        contents = [("bootstrap.json", players_by_season[(season,)], "total_points")]
        for name, (*outputs, points_col) in OUTPUT_FILES.items():
            contents += [
                (output, published_tables[name][season, league_id], points_col)
                for output in outputs
            ]
        for output, rows, points_col in contents:
            points_sum = sum(row.get(points_col) or 0 for row in rows)
            yield season, league_id, output, "written", len(rows), points_sum


@pytest.fixture(scope="module")
def published(odd_tables, tmp_path_factory):
    return expected_tables(odd_tables, tmp_path_factory.mktemp("flat"))


@pytest.fixture(scope="module")
def refreshed(spark, odd_tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("site")
    return output_dir, dicts(league_refresh(spark, odd_tables, str(output_dir)))


def written_leagues(report):
    return sorted(
        group_by_columns(
            (row for row in report if row["status"] == "written"), LEAGUE_KEY
        )
    )


def test_published_records_are_sorted(refreshed, odd_tables):
    output_dir, report = refreshed
    players = run_statement(odd_tables, "read_players")
    catalogue_positions = {
        (row["season"], str(row["id"])): row["src_pos"] for row in players
    }
    sort_keys = {
        "gw_and_team.json": lambda _, r: (r["gw"], r["alphabetic_order"]),
        "matches.json": lambda _, r: (r["gw"], r["league_position"]),
        "player_scores.json": lambda season, r: (
            r["gw"],
            catalogue_positions[season, r["number"]],
        ),
        "transfers.json": lambda _, r: r["id"],
        "draft_picks.json": lambda season, r: catalogue_positions[season, r["id"]],
    }
    for season, league_id in written_leagues(report):
        for filename, sort_key in sort_keys.items():
            (json_text,) = read_league_files(output_dir, filename, league_id, season)
            sort_values = [sort_key(season, record) for record in json.loads(json_text)]
            assert sort_values == sorted(sort_values)


def test_pointers_resolve_all_league_files_without_spark(refreshed):
    output_dir, report = refreshed
    for season, league_id in written_leagues(report):
        files = read_pointer_paths(output_dir, None, season) | read_pointer_paths(
            output_dir, league_id, season
        )
        assert len(files) == 11 and all(path.is_file() for (path,) in files.values())


def test_bundle_exports_league_files_under_output_names(refreshed, tmp_path):
    output_dir, report = refreshed
    season, league_id = written_leagues(report)[0]
    assert (
        main(["bundle", str(output_dir), str(season), str(league_id), str(tmp_path)])
        == 0
    )
    filenames = {row["output"] for row in report} - {"none"}
    assert {file.name for file in tmp_path.glob("[!.]*")} == filenames and len(
        filenames
    ) == 11
    bundled_text = (tmp_path / "transfers.json").read_text(encoding="utf-8")
    assert [bundled_text] == read_league_files(
        output_dir, "transfers.json", league_id, season
    )
    with pytest.raises(ValueError, match="has 0 files"):
        main(["bundle", str(output_dir), str(season), "999", str(tmp_path)])


def test_refresh_changes_reports_multiset_difference(spark, tmp_path):
    def make_details_fetch(name, **fetch_kwargs):
        members = [
            {"id": 1, "entry_id": 5, "entry_name": name},
            {"id": 2, "entry_name": "Z"},
        ]
        return make_fetch("details", {"league_entries": members}, **fetch_kwargs)

    def make_history_fetch(count, minute):
        history = {"history": [{"round": 1, "value": 50}] * count}
        return make_fetch("history", history, minute, element_id=10)

    late_kwargs = {"league_id": 2, "minute": 10}
    league_fetches = [
        make_fetch(feed, {}, **kwargs)
        for feed in ("choices", "transactions")
        for kwargs in ({}, late_kwargs)
    ]
    league_fetches += [
        make_details_fetch("A"),
        make_details_fetch("A", **late_kwargs),
        make_details_fetch("A", league_id=3),
    ]
    league_fetches.append(
        make_fetch("lineups", {"picks": [{"element": 10}]}, entry_id=5, gw=1)
    )
    league_fetches += [
        make_fetch("choices", {"choices": [{"element": 10, "pick": n}]}, n)
        for n in (5, 15)
    ]
    scores = {
        "elements": {"10": {"explain": [[[{"stat": "minutes", "points": 2}], 1]]}}
    }
    season_fetches = [
        make_fetch(feed, {"elements": [{"id": 10}]})
        for feed in ("catalogue", "classic")
    ]
    season_fetches += [
        make_history_fetch(1, 0),
        make_history_fetch(3, 20),
        *(make_fetch("live", scores, gw=gw) for gw in range(1, 39)),
    ]
    write_test_table(tmp_path, tables.LEAGUE_PAYLOADS, league_fetches)
    write_test_table(tmp_path, tables.SEASON_PAYLOADS, season_fetches)

    changes_df = refresh_changes(
        spark, str(tmp_path), f"{tmp_path}/out", moment=timestamp_at(10)
    )
    rows = collect_sorted_tuples(
        changes_df, "league_id output was_published old_rows new_rows added removed"
    )
    assert len(rows) == 10 and [row for row in rows if row[4]] == [
        (1, "draft_picks", True, 1, 1, 1, 1),
        (1, "gw_and_team", True, 76, 76, 0, 0),
        (1, "player_scores", True, 1, 3, 2, 0),
        (2, "gw_and_team", False, 0, 76, 76, 0),
    ]
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["changes"]
    pick_changes_df = read_current(spark, f"{tmp_path}/out/changes/draft_picks")
    assert collect_sorted_tuples(pick_changes_df, "change pick") == [
        ("added", 15),
        ("removed", 5),
    ]
    assert read_current(spark, f"{tmp_path}/out/changes/player_scores").count() == 2


def test_nothing_is_published_for_a_season_without_score_lines(spark, tmp_path):
    league_fetches = [
        make_fetch(feed, {}) for feed in ("details", "choices", "transactions")
    ]
    live_fetches = [make_fetch("live", {"elements": []}, gw=gw) for gw in range(1, 39)]
    write_test_table(tmp_path, tables.LEAGUE_PAYLOADS, league_fetches)
    write_test_table(
        tmp_path,
        tables.SEASON_PAYLOADS,
        [make_fetch("catalogue", {}), make_fetch("classic", {}), *live_fetches],
    )
    (row,) = dicts(league_refresh(spark, str(tmp_path), f"{tmp_path}/site"))
    assert tuple(row.values()) == (2030, 1, "none", "failed", None, None)
    assert not list(tmp_path.glob("site/versions/*/*"))
