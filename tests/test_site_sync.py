"""Test the files that readers see as a site is synced incrementally over multiple runs."""

import csv
import io
import json
import shutil
from functools import partial
from pathlib import Path

import pytest
from dugout.concurrency import run_concurrently
from dugout.plans.ingest.loading import LOADERS
from dugout.plans.publish import jobs
from dugout.plans.publish.tables import PUBLISHED_TABLES, TableBuilder, Options
from dugout.sources.fetches import read_all_fetches
from dugout.sources.tables import LEAGUE_PAYLOADS, SEASON_PAYLOADS
from tests.support import (
    timestamp_at,
    dicts,
    make_fetch,
    read_league_files,
    write_test_table,
    collect_sorted_tuples,
)

SHORT_SEASON = Options(gameweeks=2)
REPORT_COLUMNS = "league_id output status row_count points_sum"


def make_league_fetches(league_id, entry_name="A", minute=0):
    members = [
        {"id": 1, "entry_id": 5, "entry_name": entry_name, "kit": "red"},
        {"id": 2},
    ]
    match = {
        "event": 1,
        "league_entry_1": 1,
        "league_entry_2": 2,
        "league_entry_1_points": 30,
    }
    request = {"element_in": 10, "element_out": 11, "entry": 5, "event": 1, "kind": "w"}
    fetch_kwargs = {"league_id": league_id, "minute": minute}
    picks = [{"element": element, "position": 1} for element in (10, 11)]
    return [
        make_fetch(
            "details", {"league_entries": members, "matches": [match]}, **fetch_kwargs
        ),
        make_fetch(
            "choices",
            {"choices": [{"element": 10, "round": 1, "pick": 1}]},
            **fetch_kwargs,
        ),
        make_fetch(
            "transactions",
            {"transactions": [request | {"result": "a"}]},
            **fetch_kwargs,
        ),
        *(
            make_fetch("lineups", {"picks": picks}, entry_id=5, gw=gw, **fetch_kwargs)
            for gw in (1, 2)
        ),
    ]


def season(points=3):
    scores = {
        "elements": {"10": {"explain": [[[{"stat": "minutes", "points": points}], 1]]}}
    }
    players = {"elements": [{"id": 10, "total_points": 6, "news": "fit"}, {"id": 11}]}
    player_fetches = [make_fetch(feed, players) for feed in ("catalogue", "classic")]
    return player_fetches + [make_fetch("live", scores, gw=gw) for gw in (1, 2)]


INITIAL_FETCHES = (
    make_league_fetches(1) + make_league_fetches(2) + make_league_fetches(3)[:2]
)
UPDATED_FETCHES = (
    INITIAL_FETCHES
    + make_league_fetches(1, minute=5)
    + make_league_fetches(2, "Renamed", minute=5)[:1]
    + make_league_fetches(3, minute=5)
)


@pytest.fixture(scope="module")
def fetched(tmp_path_factory):
    def write_and_read_fetches(session, league_fetches, season_fetches):
        data_dir = tmp_path_factory.mktemp("data")
        write_test_table(data_dir, LEAGUE_PAYLOADS, league_fetches)
        write_test_table(data_dir, SEASON_PAYLOADS, season_fetches)
        return read_all_fetches(session, str(data_dir))

    return write_and_read_fetches


def get_actions_by_league(report_df):
    return dict(collect_sorted_tuples(report_df, "league_id action"))


def read_site_files(site_dir):
    return {
        path.relative_to(site_dir): path.read_bytes()
        for path in site_dir.glob("2030/*/data/[!.]*")
    }


def get_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def find_rewritten_tables(site_dir, previous_mtimes):
    """Return the tables whose JSON files were written since ``previous_mtimes``, by league."""
    tables_by_league = {}
    for path, mtime in get_mtimes(site_dir).items():
        if path.match("data/*.json") and previous_mtimes.get(path) != mtime:
            tables_by_league.setdefault(int(path.parents[1].name), set()).add(path.stem)
    return tables_by_league


def test_declared_feeds_match_loaded_feeds_for_every_table(spark, odd_tables):
    def get_loaded_feeds(table):
        loaded_feeds = set()

        def load(source_table):
            loaded_feeds.update(LOADERS[source_table].feeds)
            return source_table.read(spark, odd_tables).limit(0)

        table.build(TableBuilder(load))
        return loaded_feeds

    actual_feeds = run_concurrently(
        spark, *(partial(get_loaded_feeds, table) for table in PUBLISHED_TABLES)
    )
    assert actual_feeds == [set(table.reads) for table in PUBLISHED_TABLES]


def compute_file_stats(path):
    """Compute a file's summary statistics using the standard library's CSV and JSON parsers."""
    text = path.read_bytes().decode()
    is_csv = path.suffix == ".csv"
    records = (
        list(csv.DictReader(io.StringIO(text, newline="")))
        if is_csv
        else json.loads(text)
    )
    records = records["elements"] if path.name == "bootstrap.json" else records
    points_cols = ("team_points", "total_points_in", "total_points")
    return {
        "row_count": len(records),
        "points_sum": sum(
            float(record.get(name) or 0) for record in records for name in points_cols
        ),
        "field_names": ",".join(
            sorted({name for record in records for name in record})
        ),
        "filled": sum(
            value not in (None, "") for record in records for value in record.values()
        ),
    }


def test_site_sync_files_match_report_and_standalone_job_output(
    spark, odd_tables, tmp_path
):
    site_dir = tmp_path / "site"
    standalone_dir = tmp_path / "side"
    report, *_ = run_concurrently(
        spark,
        lambda: dicts(
            jobs.site_sync(spark, odd_tables, str(site_dir), moment=timestamp_at(60))
        ),
        lambda: jobs.publish_source_fields(spark, odd_tables, str(standalone_dir)),
        lambda: jobs.bootstrap_from_catalogue(spark, odd_tables, str(standalone_dir)),
    )
    assert report and len(report) == len(list(site_dir.glob("*/*/data/*")))
    for row in report:
        season_id, league_id, output = (
            row[name] for name in ("season", "league_id", "output")
        )
        assert row["path"] == f"{season_id}/{league_id}/data/{output}"
        assert compute_file_stats(site_dir / row["path"]).items() <= row.items()
        if "gw_and_team" in output or "draft_picks" in output or "bootstrap" in output:
            file_league_id = None if "bootstrap" in output else league_id
            content = (site_dir / row["path"]).read_bytes().decode()
            assert [content] == read_league_files(
                standalone_dir, output, file_league_id, season_id
            )

    # Refreshing with different options replaces every file in the site.
    states = collect_sorted_tuples(
        jobs.site_versions(spark, odd_tables, str(site_dir)), "version state"
    )
    assert {state for _, state in states[:-1]} == {"dead"} and states[-1][1] == "live"


def test_new_site_versions_are_compressed_and_existing_site_stays_uncompressed(
    spark, odd_tables, tmp_path
):
    new_site_dir = tmp_path / "new"
    uncompressed_dir = tmp_path / "plain"

    def refresh_uncompressed_site():
        jobs.league_refresh(spark, odd_tables, str(uncompressed_dir))
        return collect_sorted_tuples(
            jobs.site_versions(spark, odd_tables, str(uncompressed_dir)), "state"
        )

    versions, states = run_concurrently(
        spark,
        lambda: dicts(
            jobs.site_versions(
                spark, odd_tables, str(new_site_dir), moment=timestamp_at(60)
            )
        ),
        refresh_uncompressed_site,
    )
    assert {
        path.suffix for path in new_site_dir.glob("versions/*/*/league_id=*/*")
    } == {".zst"}
    bytes_on_disk = sum(
        path.stat().st_size for path in get_mtimes(new_site_dir / "versions")
    )
    assert (
        sum(row["live_bytes"] + row["dead_bytes"] for row in versions) == bytes_on_disk
    )
    assert states == [("live",)] and not list(uncompressed_dir.rglob("*.zst"))
