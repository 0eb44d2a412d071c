"""Tests for idempotency and rerun behaviour of the load and merge jobs."""

import pytest

from dugout.plans.ingest import jobs
from dugout.plans.league.jobs import league_table
from dugout.sources.tables import (
    ENTRIES,
    LEAGUE_PAYLOADS,
    MATCHES,
    SCORE_LINES,
    SEASON_PAYLOADS,
)
from dugout.versioned import resolve_current_path, read_current
from tests.support import (
    assert_rows_equal,
    dicts,
    make_fetch,
    run_statement,
    write_test_table,
    collect_sorted_tuples,
)


@pytest.mark.parametrize(
    ("job", "effect", "no_effect"),
    [
        (jobs.matches_upsert, "action", {"unchanged"}),
        (jobs.transfers_append, "is_new", {False}),
        (jobs.player_catalogue_merge, "action", {"unchanged", "departed"}),
        (jobs.standings_incremental, "rebuilt", {False}),
        (jobs.score_weeks_replace, "origin", {"stored", "refetched"}),
    ],
)
def test_merge_is_idempotent(spark, odd_tables, tmp_path, job, effect, no_effect):
    first_run = dicts(job(spark, odd_tables, str(tmp_path)).drop(effect))
    second_run = dicts(job(spark, odd_tables, str(tmp_path)))
    assert {row.pop(effect) for row in second_run} == no_effect
    assert_rows_equal(second_run, first_run)


def test_standings_apply_corrections_ignore_stale_fetches_and_can_become_empty(
    spark, tmp_path
):
    def make_details(first_score):
        base_match = {
            "league_entry_1": 1,
            "league_entry_2": 2,
            "league_entry_2_points": 20,
        }
        scores = enumerate((first_score, 30), 1)
        matches = [
            {**base_match, "event": gw, "league_entry_1_points": score}
            for gw, score in scores
        ]
        return {"league_entries": [{"id": 1}, {"id": 2}], "matches": matches}

    def ingest(body, minute):
        write_test_table(
            tmp_path, LEAGUE_PAYLOADS, [make_fetch("details", body, minute)]
        )
        standings_df = jobs.standings_incremental(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        return collect_sorted_tuples(
            standings_df.filter("team = 1"), "gw cumulative_result_points rebuilt"
        )

    write_test_table(tmp_path, ENTRIES, make_details(10)["league_entries"])
    write_test_table(tmp_path, MATCHES, make_details(10)["matches"])
    assert ingest(make_details(25), minute=5) == [(1, 3, True), (2, 6, True)]
    assert ingest(make_details(20), minute=4) == [(1, 3, False), (2, 6, False)]
    assert ingest({}, minute=6) == []


def test_week_is_overwritten_only_by_newer_fetch(spark, tmp_path):
    def ingest(points, minute):
        body = {
            "elements": {
                "7": {"explain": [[[{"stat": "minutes", "points": points}], 1]]}
            }
        }
        write_test_table(
            tmp_path, SEASON_PAYLOADS, [make_fetch("live", body, minute, gw=1)]
        )
        weeks = jobs.score_weeks_replace(spark, str(tmp_path), f"{tmp_path}/out")
        return collect_sorted_tuples(weeks, "total_points origin")

    write_test_table(
        tmp_path,
        SCORE_LINES,
        [{"element_id": 7, "gw": 1, "stat": "minutes", "points": 1}],
    )
    assert (
        ingest(2, minute=5)
        == ingest(2, minute=5)
        == ingest(9, minute=4)
        == [(2, "refetched")]
    )
    assert len(list(tmp_path.glob("out/score_lines/commit=*/season=*"))) == 2


def test_validation_stores_current_fetches_and_quarantines_invalid_ones(
    spark, tmp_path
):
    responses = [make_fetch("details", {"n": n}, n) for n in (1, 2)]
    responses += [
        make_fetch("details", "{", 3),
        make_fetch("choices", None, status=None),
    ]
    write_test_table(
        tmp_path, LEAGUE_PAYLOADS, [*responses, responses[2] | {"fetch_id": 2}]
    )
    write_test_table(tmp_path, SEASON_PAYLOADS, [])
    validation_df = jobs.fetch_validation(spark, str(tmp_path), f"{tmp_path}/out")
    assert collect_sorted_tuples(validation_df, "fetch_id deliveries verdict") == [
        (0, 1, "superseded"),
        (1, 1, "current"),
        (2, 2, "malformed"),
        (3, 1, "no_response"),
    ]
    version_path = resolve_current_path(spark, f"{tmp_path}/out/current")
    current_df = spark.read.parquet(f"{version_path}/feed=details/season=2030")
    assert collect_sorted_tuples(current_df, "body") == [('{"n": 2}',)]
    quarantine_df = read_current(spark, f"{tmp_path}/out/quarantine/fetches")
    assert collect_sorted_tuples(quarantine_df, "verdict body") == [
        ("malformed", "{"),
        ("no_response", None),
    ]


def test_loads_overwrite_existing_tables_and_feed_downstream_jobs(
    spark, odd_tables, tmp_path
):
    for load in (jobs.read_entries, jobs.read_matches, jobs.read_entries):
        load(spark, odd_tables, str(tmp_path))
    table = league_table(spark, str(tmp_path))
    assert table.count() == len(run_statement(odd_tables, "read_entries"))

    details = (
        row
        for row in run_statement(odd_tables, "judged_fetches")
        if row["feed"] == "details"
    )
    invalid_fetches = [row for row in details if row["defect"]]
    quarantine_df = read_current(spark, f"{tmp_path}/quarantine/{ENTRIES.name}")
    assert collect_sorted_tuples(quarantine_df, "fetch_id verdict body") == sorted(
        (row["fetch_id"], row["verdict"], row["body"]) for row in invalid_fetches
    )


def test_load_without_score_lines_raises_and_preserves_existing_data(spark, tmp_path):
    write_test_table(
        tmp_path, SCORE_LINES, [{"element_id": 1, "gw": 1, "stat": "minutes"}]
    )
    write_test_table(
        tmp_path, SEASON_PAYLOADS, [make_fetch("live", {"elements": {}}, gw=1)]
    )
    with pytest.raises(ValueError, match="no score lines"):
        jobs.read_score_lines(spark, str(tmp_path), str(tmp_path))
    assert SCORE_LINES.read(spark, str(tmp_path)).count() == 1
