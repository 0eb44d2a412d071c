"""Test temporary storage and ``KeyedTable`` upserts."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from dugout import storage
from dugout.concurrency import run_concurrently
from dugout.operators.lookups import with_join_hint
from dugout.operators.skew import GroupSizes
from dugout.sinks.keyed_table import KeyedTable
from dugout.sizes import set_row_bound, get_row_bound, inherit_row_bounds
from dugout.storage import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    get_checkpoint_dir,
    temporary_tables,
)
from tests.support import limited_session, started_jobs, collect_sorted_tuples


def make_stub_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_configured_checkpoint_dir_is_used():
    conf = {CHECKPOINT_DIR_SETTING: "hdfs:///shared/"}
    assert get_checkpoint_dir(make_stub_session("yarn", conf)) == "hdfs:///shared"


def test_only_local_session_falls_back_to_local_checkpoint_dir():
    assert get_checkpoint_dir(make_stub_session("local[2]", {})).startswith("file:")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(make_stub_session("yarn", {}))


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert collect_sorted_tuples(materialized_df, "id") == [(0,), (1,), (2,)]
    assert all(
        get_checkpoint_dir(spark) in file for file in materialized_df.inputFiles()
    )


def test_temporary_tables_deletes_only_files_created_in_context(spark):
    def materialize_to_file():
        return Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file://"))

    existing_file = materialize_to_file()
    with temporary_tables(spark):
        temp_files = [
            materialize_to_file(),
            *run_concurrently(spark, materialize_to_file),
        ]
        assert all(file.exists() for file in temp_files)
    assert (
        existing_file.exists()
        and materialize_to_file().exists()
        and not any(file.exists() for file in temp_files)
    )


def test_measure_collects_metrics_on_write_and_avoids_count_jobs(spark):
    with started_jobs(spark) as jobs:
        df, metrics = storage.measure(spark.range(10), F.sum("id"), F.max("id"))
        with_join_hint(df.filter("id > 3"), no_larger_than=df)
        assert (
            GroupSizes(inherit_row_bounds(df.filter("id > 3"), df), ["id"]).oversized
            is None
        )
    assert (len(jobs), metrics, get_row_bound(df)) == (1, [45, 9], 10)


def test_measure_handles_empty_input_and_observation_timeout(spark, monkeypatch):
    empty_df = (
        spark.range(9)
        .filter("id > 9")
        .distinct()
        .join(spark.range(3).hint("merge"), "id")
    )
    materialized_df, metrics = storage.measure(
        empty_df, F.sum("id"), F.collect_set("id")
    )
    assert (metrics, get_row_bound(materialized_df)) == ([None, []], 0)
    monkeypatch.setattr(storage, "_OBSERVATION_SECONDS", 0)
    assert storage.measure(spark.range(4), F.sum("id"))[1] == [6]


def test_per_key_row_bound_applies_only_to_key_supersets(spark):
    df = (
        limited_session(spark, group_rows=2)
        .range(6)
        .selectExpr("id % 3 AS a", "id % 2 AS b")
    )
    set_row_bound(set_row_bound(df, 6), 2, per=["a"])
    assert [get_row_bound(df, keys) for keys in ([], ["a"], ["a", "b"], ["b"])] == [
        6,
        2,
        2,
        6,
    ]
    assert GroupSizes(df, ["a"]).parts == 0 and GroupSizes(df, ["b"]).parts == 4


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "key int, value string")


@pytest.fixture
def table(spark, tmp_path, rows):
    return KeyedTable(spark, str(tmp_path), rows().schema, ["key"], snapshot_every=2)


def test_commit_replaces_all_rows_for_matching_keys_only(table, rows):
    assert not table.exists() and table.read().isEmpty()
    table.commit(rows((1, "a"), (1, "b"), (2, "c"), (None, "d")))
    table.commit(rows((1, "e"), (None, "f"), (3, "g")))
    assert collect_sorted_tuples(table.read(), "key value") == [
        (None, "f"),
        (1, "e"),
        (2, "c"),
        (3, "g"),
    ]
    assert collect_sorted_tuples(table.read(before=1), "value") == [
        ("a",),
        ("b",),
        ("c",),
        ("d",),
    ]


def test_incomplete_commit_is_ignored_and_can_be_retried(table, rows):
    table.commit(rows((1, "old")))
    rows((1, "half"), (2, "half")).write.parquet(f"{table.path}/commit=1")
    Path(table.path, "commit=1", "_SUCCESS").unlink()
    assert collect_sorted_tuples(table.read(), "key value") == [(1, "old")]
    assert table.commit(rows((1, "new"))) == 1
    assert collect_sorted_tuples(table.read(), "key value") == [(1, "new")]


def test_replayed_batch_is_applied_once_without_deleting_files(table, rows):
    table.commit(rows((1, "old")), 0)
    with pytest.raises(Exception, match="stopped"):
        table.commit(
            rows((2, "half")).filter("raise_error('stopped' || key) IS NULL"), 1
        )
    table.commit(rows((2, "first"), (3, "first")), 1)
    before_replay_df = table.read()
    table.commit(rows((2, "again")), 1)
    assert collect_sorted_tuples(table.read_with_commits(), "key value commit") == [
        (1, "old", 0),
        (2, "again", 1),
    ]
    assert collect_sorted_tuples(before_replay_df, "key") == [
        (1,),
        (2,),
        (3,),
    ] and table.commits() == [0, 1]


def test_concurrent_commits_get_unique_numbers_without_data_loss(spark, table, rows):
    commit_tasks = (lambda key=key: table.commit(rows((key, "x"))) for key in range(4))
    assert len(set(run_concurrently(spark, *commit_tasks))) == 4
    assert collect_sorted_tuples(table.read(), "key") == [(0,), (1,), (2,), (3,)]


def test_commit_is_retried_after_concurrent_snapshot(table, rows, monkeypatch):
    table.commit(rows((1, "first")))
    original_write = KeyedTable._write

    def write_after_competing_commit(self, df, kind, number):
        if number == 1:
            assert table.commit(rows((2, "fast"), (3, "fast"))) == 2
        original_write(self, df, kind, number)

    monkeypatch.setattr(KeyedTable, "_write", write_after_competing_commit)
    assert table.commit(rows((3, "slow"), (4, "slow"))) == 3
    assert collect_sorted_tuples(table.read(), "value") == [
        ("fast",),
        ("first",),
        ("slow",),
        ("slow",),
    ]


def test_failed_commit_number_is_not_reused(spark, table, rows):
    with pytest.raises(Exception, match="stopped"):
        table.commit(rows((1, "a")).filter("raise_error('stopped' || key) IS NULL"))
    assert table.commit(rows((2, "b"))) == 1 and collect_sorted_tuples(
        table.read(), "key"
    ) == [(2,)]
    assert not storage.create_if_absent(spark, f"{table.path}/_claims/0")


def test_commit_changes_writes_only_changed_keys(table, rows):
    table.commit_changes(
        rows((1, "a"), (2, "b"), (2, "c"), (3, "d"), (None, "e"), (5, None))
    )
    table.commit_changes(rows((1, "a"), (2, "b"), (None, "f"), (4, "g"), (5, None)))
    table.commit_changes(rows((1, "a"), (None, "f")))
    assert table.commits() == [0, 1] and table.read().count() == 6
    assert collect_sorted_tuples(table.history([1]), "key value") == [
        (None, "f"),
        (2, "b"),
        (4, "g"),
    ]


def test_reads_start_from_the_latest_snapshot(table, rows):
    for key, value in ((1, "a"), (2, "b"), (1, "c"), (3, "d")):
        table.commit(rows((key, value)))
    merged_df = table.read_with_commits()
    assert collect_sorted_tuples(merged_df, "key value commit") == [
        (1, "c", 2),
        (2, "b", 1),
        (3, "d", 3),
    ]
    assert {Path(file).parent.name for file in merged_df.inputFiles()} == {
        "snapshot=2",
        "commit=3",
    }


def test_read_around_prunes_unrelated_league_buckets(spark, tmp_path):
    keys = [(1, 5), (1, 6), (1, 5000), (2, 5)]
    leagues_df = spark.createDataFrame(keys, "season int, league_id long")
    table = KeyedTable(
        spark, str(tmp_path), leagues_df.schema, leagues_df.columns, by_league=True
    )
    table.commit(leagues_df)
    for pruned_partition in ("season=1/league_bucket=4", "season=2/league_bucket=0"):
        next(tmp_path.glob(f"commit=0/{pruned_partition}/*.parquet")).write_text(
            "damaged for the test"
        )
    bucket_df = table.read_around(leagues_df.filter("league_id = 6"))
    assert collect_sorted_tuples(bucket_df, "season league_id") == [(1, 5), (1, 6)]
