"""Test column pruning, predicate pushdown and pre-shuffle aggregation of the largest table."""

import re
import shutil
from pathlib import Path

from dugout.plans.ingest.jobs import bucket_teams, catalogue_field_presence
from dugout.plans.squads.jobs import best_free_agents, team_week_points
from dugout.plans.stages.jobs import attach_owner
from dugout.sources import feeds
from dugout.sources.tables import ENTRIES, PICKS
from tests.support import physical_plan


def test_picks_scan_prunes_unused_columns(spark, small_tables):
    plan = physical_plan(best_free_agents(spark, small_tables))
    assert (
        "ReadSchema: struct<season:int,league_id:bigint,gw:int,element:bigint>" in plan
    )


def test_team_week_points_shuffles_picks_once_after_partial_aggregation(
    spark, small_tables
):
    plan = physical_plan(team_week_points(spark, small_tables))
    assert len(re.findall(r"hashpartitioning\([^)]*entry_id", plan)) == 1
    assert "partial_collect_set" in plan


def shuffled_columns(df):
    """Return the input column names of each shuffle in the physical plan."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", physical_plan(df))
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def test_unowned_player_weeks_are_not_shuffled(spark, small_tables):
    shuffle_inputs = shuffled_columns(attach_owner(spark, small_tables))
    assert not any({"league_id", "element"} <= columns for columns in shuffle_inputs)


def test_feed_and_status_filters_are_pushed_down(spark, small_tables):
    plan = physical_plan(catalogue_field_presence(spark, small_tables))
    assert "EqualTo(feed,catalogue)" in plan and "EqualTo(http_status,200)" in plan
