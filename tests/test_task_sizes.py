"""Tests that sort and aggregation task counts scale with input size without changing results."""

import math
import re

import pytest

from dugout.operators import fixed_point, skew
from dugout.operators.ranking import RowNumber, TiedRank, with_ranks
from dugout.operators.skew import GROUP_LIMIT_SETTING, TASK_LIMIT_SETTING, GroupSizes
from dugout.plans.draft.board import build_ranked_board
from dugout.plans.draft.jobs import similar_squads
from dugout.plans.ingest.downloads import find_missing_documents
from dugout.plans.league.projection import project_season
from dugout.plans.publish import changes
from dugout.plans.publish.jobs import refresh_changes
from dugout.plans.squads.jobs import bench_regret, ownership_spells
from dugout.plans.stages.jobs import drafted_value_rank
from dugout.sources.fetches import read_all_fetches
from dugout.sources.tables import CHOICES, ENTRIES, MATCHES, PICKS, PLAYERS, read_tables
from dugout.storage import materialize
from tests.support import (
    assert_rows_equal,
    dicts,
    make_df,
    limited_session,
    physical_plan,
    run_statement,
    collect_sorted_tuples,
)

ROWS_PER_TASK = 500


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set(TASK_LIMIT_SETTING, str(ROWS_PER_TASK))
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_shuffle_partition_counts(df, key):
    """Return the partition count of each shuffle whose keys include ``key``."""
    shuffles = re.findall(
        r"Arguments: hashpartitioning\((.*), (\d+)\), ", physical_plan(df)
    )
    return [
        int(num_partitions)
        for keys, num_partitions in shuffles
        if re.search(rf"\b{key}\b", keys)
    ]


def expected_task_count(row_count):
    num_tasks = math.ceil(row_count / ROWS_PER_TASK)
    assert num_tasks > 1
    return num_tasks


def capture_stored_dfs(monkeypatch, module):
    """Patch ``module.materialize`` and return a list that records each DataFrame passed to it."""
    materialized_dfs = []

    def materialize_spy(df, *partition_by):
        materialized_dfs.append(df)
        return materialize(df, *partition_by)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return materialized_dfs


def test_similar_squads_partitions_scale_with_pair_count(spark, session, small_tables):
    session.conf.set(TASK_LIMIT_SETTING, "200")
    similar_df = similar_squads(session, small_tables)
    (num_partitions,) = {
        *get_shuffle_partition_counts(similar_df, "other"),
        *get_shuffle_partition_counts(similar_df, "id"),
    }
    assert num_partitions > 1
    assert_rows_equal(dicts(similar_df), dicts(similar_squads(spark, small_tables)))


def test_ranked_board_partitions_scale_with_row_count(session, small_tables):
    board_df = build_ranked_board(*read_tables(session, small_tables, CHOICES, PLAYERS))
    (num_partitions,) = get_shuffle_partition_counts(board_df, "element_type")
    assert num_partitions >= expected_task_count(board_df.count())


def test_solver_iterations_avoid_broadcast_for_large_system(spark, monkeypatch):
    session = spark.newSession()
    materialized_dfs = capture_stored_dfs(monkeypatch, fixed_point)
    session.conf.set(GROUP_LIMIT_SETTING, "1")
    nodes_df = session.range(3).selectExpr(
        "1 AS league", "id AS node", "1d AS constant"
    )
    edges_df = nodes_df.filter("node > 0").selectExpr(
        "league", "node", "node - 1 source", "0.5d weight"
    )
    solution_df = fixed_point.solve_by_group(
        nodes_df, edges_df, GroupSizes(edges_df, ["league"])
    )
    assert sorted(row["value"] for row in dicts(solution_df)) == [1, 1.5, 1.75]
    iteration_plans = [
        physical_plan(df) for df in materialized_dfs if "settled" in df.columns
    ]
    assert iteration_plans and not any("Broadcast" in plan for plan in iteration_plans)


def test_ownership_spells_uses_one_shuffle_sized_by_pick_count(session, small_tables):
    spells_df = ownership_spells(session, small_tables)
    assert get_shuffle_partition_counts(spells_df, "entry_id") == [
        expected_task_count(PICKS.read(session, small_tables).count())
    ]
    assert_rows_equal(dicts(spells_df), run_statement(small_tables, "ownership_spells"))


def test_score_change_detection_shuffles_only_lineups(spark, small_tables, monkeypatch):
    materialized_dfs = capture_stored_dfs(monkeypatch, changes)
    change_counts = dicts(refresh_changes(spark, small_tables))
    (scores_df,) = (df for df in materialized_dfs if "price" in df.columns)
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", physical_plan(scores_df)
    )
    assert len(shuffle_inputs) == 2 and all(
        "picks#" in columns for columns in shuffle_inputs
    )
    assert any(row["removed"] < row["old_rows"] for row in change_counts)


def test_bench_regret_uses_one_shuffle_sized_by_pick_count(session, small_tables):
    regret_df = bench_regret(session, small_tables)
    assert get_shuffle_partition_counts(regret_df, "entry_id") == [
        expected_task_count(PICKS.read(session, small_tables).count())
    ]
    assert_rows_equal(dicts(regret_df), run_statement(small_tables, "bench_regret"))


def test_large_league_projection_in_blocks_matches_default_result(spark):
    def run_projection(session):
        entries_df = make_df(
            session, ENTRIES, "id entry_name", *((n, "AB"[n % 2]) for n in range(20))
        )
        match_rows = [
            (gw, gw < 3, n, (n + gw) % 4, 10 + (n + gw) % 10, n * gw % 3)
            for gw in (1, 2, 3, 4)
            for n in range(10)
        ]
        team_columns = (
            "league_entry_1 league_entry_1_points league_entry_2 league_entry_2_points"
        )
        matches_df = make_df(
            session, MATCHES, f"event finished {team_columns}", *match_rows
        )
        return project_season(matches_df, entries_df, trials=50)

    default_df, by_block_df, by_range_df = map(
        run_projection, (spark, limited_session(spark, 10), limited_session(spark, 1))
    )
    assert get_shuffle_partition_counts(
        by_block_df, "first_trial"
    ) and not get_shuffle_partition_counts(by_block_df, "trial")
    expected = dicts(default_df)
    assert len(expected) == 20 and any(
        0 < row["title_probability"] < 1 for row in expected
    )
    assert_rows_equal(dicts(by_block_df), expected)
    assert_rows_equal(dicts(by_range_df), expected)


def test_drafted_value_rank_is_unchanged_with_more_partitions(session, small_tables):
    ranks_df = drafted_value_rank(session, small_tables)
    expected = run_statement(small_tables, "drafted_value_rank")
    (num_partitions,) = get_shuffle_partition_counts(ranks_df, "element_type")
    assert num_partitions >= expected_task_count(len(expected))
    assert_rows_equal(dicts(ranks_df), expected)


def test_attempt_aggregation_partitions_scale_with_fetch_count(session, small_tables):
    fetches_df = read_all_fetches(session, small_tables)
    missing_df = find_missing_documents(fetches_df)
    (num_partitions,) = get_shuffle_partition_counts(missing_df, "feed")
    assert num_partitions >= expected_task_count(fetches_df.count())
    assert_rows_equal(dicts(missing_df), run_statement(small_tables, "refetch_plan"))


def test_choice_deduplication_partitions_scale_with_row_count(session, odd_tables):
    session.conf.set(TASK_LIMIT_SETTING, "10")
    ranks_df = drafted_value_rank(session, odd_tables)
    (num_partitions,) = get_shuffle_partition_counts(ranks_df, "src_pos")
    assert (
        num_partitions == math.ceil(CHOICES.read(session, odd_tables).count() / 10) > 1
    )
    assert_rows_equal(dicts(ranks_df), run_statement(odd_tables, "drafted_value_rank"))


def test_skewed_group_ranking_scales_range_partitions_with_row_count(
    session, monkeypatch
):
    session.conf.set(GROUP_LIMIT_SETTING, "100")
    materialized_dfs = capture_stored_dfs(monkeypatch, skew)
    input_df = session.range(2000).selectExpr("7 AS league", "id", "id DIV 2 AS value")
    rank_specs = {
        "number": RowNumber(["id"]),
        "place": TiedRank("value", ascending=True),
    }
    ranked_rows = collect_sorted_tuples(
        with_ranks(input_df, ["league"], rank_specs), "id number place"
    )
    assert ranked_rows == [(n, n + 1, n - n % 2 + 1) for n in range(2000)]
    partition_counts = [
        df.rdd.getNumPartitions() for df in materialized_dfs if "_range" in df.columns
    ]
    assert partition_counts == [expected_task_count(2000)] * 2
