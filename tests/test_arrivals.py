"""Tests for the incremental refresh, which skips leagues with no new input."""

import pytest
from pyspark.sql import functions as F
from dugout.plans.publish.arrivals import compute_input_fingerprints
from dugout.plans.publish.tables import Options
from dugout.sources.fetches import read_all_fetches
from dugout.sources.tables import LEAGUE_PAYLOADS, SEASON_PAYLOADS
from tests.support import timestamp_at, write_test_table, collect_sorted_tuples
from tests.test_site_sync import (
    INITIAL_FETCHES,
    SHORT_SEASON,
    make_league_fetches,
    season,
)


@pytest.fixture
def fetched(spark, tmp_path_factory):
    def make_fetches_df(league_fetches, season_fetches=season()):
        data_dir = tmp_path_factory.mktemp("data")
        write_test_table(data_dir, LEAGUE_PAYLOADS, league_fetches)
        write_test_table(data_dir, SEASON_PAYLOADS, season_fetches)
        return read_all_fetches(spark, str(data_dir))

    return make_fetches_df


def test_fingerprints_track_fetches_season_bodies_and_options_without_reading_league_bodies(
    fetched,
):
    def collect_fingerprints(fetches_df, options=SHORT_SEASON):
        guarded_body = F.expr(
            "if(league_id IS NULL, body, raise_error('a body was read'))"
        )
        fingerprints_df = compute_input_fingerprints(
            fetches_df.withColumn("body", guarded_body), options
        )
        return set(collect_sorted_tuples(fingerprints_df, "league_id inputs"))

    def get_changed_leagues(*args):
        return {league_id for league_id, _ in collect_fingerprints(*args) - baseline}

    baseline = collect_fingerprints(fetched(INITIAL_FETCHES))
    refetches = [row | {"fetched_at": timestamp_at(9)} for row in season()]
    assert get_changed_leagues(fetched(INITIAL_FETCHES, season() + refetches)) == set()
    assert get_changed_leagues(
        fetched(
            INITIAL_FETCHES
            + 2 * [make_league_fetches(2, minute=5)[0] | {"fetch_id": 99}]
        )
    ) == {2}
    assert get_changed_leagues(fetched(INITIAL_FETCHES, season(points=4))) == {1, 2, 3}
    assert get_changed_leagues(fetched(INITIAL_FETCHES), Options(gameweeks=1)) == {
        1,
        2,
        3,
    }
