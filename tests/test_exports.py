"""Tests for exported files, read back with non-Spark parsers."""

import csv
import io
import json
import re

import pytest
from pyspark.sql import DataFrame
from dugout.operators.folding import CompactRows
from dugout.plans.publish import jobs
from dugout.plans.publish.tables import (
    CALENDAR,
    DRAFT_BOARD,
    PLAYER_SCORES,
    TableBuilder,
)
from dugout.sinks.formats import csv_format, json_format, with_fragments
from dugout.sources.tables import (
    CLUBS,
    ENTRIES,
    LEAGUE_PAYLOADS,
    MATCHES,
    PLAYERS,
    SEASON_PAYLOADS,
)
from tests.odd_tables import EDGE_CASE_NAMES
from tests.support import (
    make_fetch,
    make_df,
    read_league_files,
    limited_session,
    write_test_table,
    collect_sorted_tuples,
)

SCHEMA = "season int, league_id bigint, n int, name string"
NAMES = [*EDGE_CASE_NAMES, None, '"', '""', '"\0"', "long " * 5000]


def make_names_df(session, league_id, names):
    rows = [(2030, league_id, n, name) for n, name in enumerate(names)]
    return session.createDataFrame(rows[::-1], SCHEMA)


def parse_csv(text):
    return list(csv.reader(io.StringIO(text, newline="")))


@pytest.mark.parametrize(
    "table", [CALENDAR, PLAYER_SCORES, DRAFT_BOARD], ids=lambda t: t.name
)
def test_fragment_serialization_matches_full_record_serialization(
    spark, odd_tables, table
):
    compact_rows = table.build(TableBuilder.of_folder(spark, odd_tables))
    formats = table.formats(compact_rows) + table.formats(
        CompactRows(compact_rows.rows)
    )
    serialized = (
        compact_rows.unfold(compact_rows.compact)
        .select(*(fmt.record for fmt in formats))
        .collect()
    )
    assert (
        compact_rows.fragments
        and serialized
        and all(row[:2] == row[2:] for row in serialized)
    )


def test_fragment_serialization_handles_any_leading_characters(spark):
    df, fragments = make_names_df(spark, 1, [*NAMES, "#1", "{}", ",", "\0"]), {
        "_name": ["name"]
    }
    schema = df.select("n", "name").schema
    factories = csv_format, json_format
    formats = [
        factory("t", schema, {}, spec)
        for spec in (fragments, {})
        for factory in factories
    ]
    serialized = (
        with_fragments(df, fragments).select(*(fmt.record for fmt in formats)).collect()
    )
    assert all(row[:2] == row[2:] for row in serialized)


def test_republishing_empties_files_of_league_with_no_rows(spark, tmp_path):
    write_test_table(
        tmp_path, MATCHES, [{"event": 1, "league_entry_1": 1, "league_entry_2": 2}]
    )
    for members, expected_count in (([1, 2], 2), ([1], 0)):
        write_test_table(tmp_path, ENTRIES, [{"id": member} for member in members])
        jobs.match_standings(spark, str(tmp_path), f"{tmp_path}/site")
        (matches_json,) = read_league_files(tmp_path / "site", "matches.json")
        assert len(json.loads(matches_json)) == expected_count


def test_bootstrap_has_string_ids_explicit_nulls_and_only_source_columns(
    spark, tmp_path
):
    players = make_df(spark, PLAYERS, "id web_name", (10, None), (9, "Nine"))
    players = players.select("web_name", "code", "id", "season", "src_pos")
    players.write.parquet(PLAYERS.path(tmp_path))
    write_test_table(tmp_path, CLUBS, [])
    items = jobs.bootstrap_export(spark, str(tmp_path), f"{tmp_path}/site")
    assert collect_sorted_tuples(items, "field_names") == [("id,web_name",)] * 2
    assert read_league_files(tmp_path / "site", "bootstrap.json", league_id=None) == [
        '{"elements":[{"id":"10","web_name":null},{"id":"9","web_name":"Nine"}],"teams":[]}\n'
    ]


@pytest.mark.parametrize("group_rows", [1000, 2])
def test_undeclared_fields_pass_through_with_types_preserved(
    spark, tmp_path, group_rows
):
    member = {
        "id": 1,
        "entry_name": "A",
        "joined_time": "x",
        "team": 0,
        "Id": "7",
        "a,b": None,
    }
    other = {"id": 2, "entry_name": "B", "kit": {"z": [1.0, "é\n"], "a": True}}
    choice = {"element": 10, "round": 1, "id": 500, "note": 'say "hi"', "pick_order": 9}
    players = [{"id": 10, "round": 3, "note": 0.5}, {"id": 11, "news": ""}]
    responses = [
        make_fetch(
            "details",
            json.dumps({"league_entries": [member, other]}, indent=1),
            minute=1,
        ),
        make_fetch("details", {"league_entries": [{"id": 1, "superseded": 1}]}),
        make_fetch("choices", {"choices": [choice]}),
        make_fetch("choices", {"choices": [{"element": 11}]}, league_id=2),
        make_fetch("choices", {}, league_id=3),
    ]
    write_test_table(tmp_path, LEAGUE_PAYLOADS, responses)
    write_test_table(
        tmp_path, SEASON_PAYLOADS, [make_fetch("catalogue", {"elements": players})]
    )
    site_dir = tmp_path / "site"
    result_df = jobs.publish_source_fields(
        limited_session(spark, group_rows), str(tmp_path), str(site_dir)
    )
    columns = "league_id output record_no item_id field_count extras"
    assert collect_sorted_tuples(result_df.filter("record_no <= 2"), columns) == [
        (1, "draft_picks", 1, 10, 37, 'id_x=500;note_x=say "hi";note_y=0.5;round_y=3'),
        (1, "draft_picks", 2, 11, 37, "news="),
        (1, "gw_and_team", 1, 1, 12, "Id=7"),
        (1, "gw_and_team", 2, 2, 12, 'kit={"z":[1.0,"é\\n"],"a":true}'),
        (2, "draft_picks", 1, 10, 35, "note=0.5;round_y=3"),
        (2, "draft_picks", 2, 11, 35, "news="),
    ]
    first, second, *_ = json.loads(read_league_files(site_dir, "gw_and_team.json")[0])
    assert (first["Id"], first["kit"], first["team"], second["kit"]) == (
        "7",
        None,
        1,
        other["kit"],
    )
    assert parse_csv(read_league_files(site_dir, "gw_and_team.csv")[0])[0] == list(
        first
    )
    header, drafted_row, _ = parse_csv(
        read_league_files(site_dir, "original_draft_picks.csv")[0]
    )
    expected = {
        "id_x": "500",
        "id_y": "10",
        "round_x": "1",
        "note_x": 'say "hi"',
        "news": "",
    }
    assert expected.items() <= dict(zip(header, drafted_row)).items()
    assert read_league_files(site_dir, "draft_picks.json", 3) == ["[]\n"]
    assert (
        len(parse_csv(read_league_files(site_dir, "original_draft_picks.csv", 3)[0])[0])
        == 32
    )
