"""Streams that are stopped and started again."""

import re

import pytest
from pyspark.errors import StreamingQueryException

from dugout.concurrency import run_concurrently
from dugout.jobs import JOBS, subject
from dugout.operators.skew import spread
from dugout.sinks.keyed_table import KeyedTable
from dugout.sources.tables import MATCHES, PICKS, PLAYERS, REQUESTS, SCORE_LINES
from dugout.streaming import jobs, market
from dugout.streaming.runner import (
    BATCH_LIMIT_SETTING,
    process_available_batches,
    read_table_stream,
)
from tests.odd_tables import generate_edge_case_rows
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    append_table_file,
    dicts,
    limited_session,
    physical_plan,
    records,
    run_statement,
    write_test_table,
    collect_sorted_tuples,
)

STREAMING_JOBS = [job for job in JOBS.values() if subject(job) == "streaming"]


@pytest.fixture(scope="module")
def results_after_each_delivery(spark, tmp_path_factory):
    """Rows arrive in two overlapping deliveries, out of order, with a run after each."""
    data, out = (str(tmp_path_factory.mktemp(name)) for name in ("data", "out"))
    tables = generate_edge_case_rows(seed=2)
    for static in (SCORE_LINES, PLAYERS):
        append_table_file(data, static, tables.pop(static))
    results = []
    for part in (
        lambda rows: rows[: len(rows) // 2],
        lambda rows: rows[len(rows) // 3 :],
    ):
        for table, rows in tables.items():
            append_table_file(data, table, part(rows))
        runs = (lambda job=job: dicts(job(spark, data, out)) for job in STREAMING_JOBS)
        actual = run_concurrently(spark, *runs)
        expected = (run_statement(data, job.__name__) for job in STREAMING_JOBS)
        results.append(dict(zip(STREAMING_JOBS, zip(actual, expected))))
    return results


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_a_later_run_carries_on_with_late_and_repeated_rows(
    results_after_each_delivery, job
):
    for results in results_after_each_delivery:
        assert_rows_equal(*results[job])


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_league_table,
        jobs.stream_current_documents,
        jobs.stream_player_demand,
    ],
)
def test_a_batch_that_was_stored_but_not_confirmed_counts_once(
    spark, odd_tables, tmp_path, monkeypatch, job
):
    commit = KeyedTable.commit

    def commit_and_stop(table, rows, number):
        commit(table, rows, number)
        if number == 1:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(KeyedTable, "commit", commit_and_stop)
        job(spark, odd_tables, str(tmp_path))
    assert_rows_equal(
        dicts(job(spark, odd_tables, str(tmp_path))),
        run_statement(odd_tables, job.__name__),
    )


def test_a_one_file_table_is_read_again_once_it_has_been_rewritten(spark, tmp_path):
    requests = generate_edge_case_rows(seed=2)[REQUESTS]
    for known in (requests[:5], requests):
        write_test_table(tmp_path, REQUESTS, known)
        demand = jobs.stream_player_demand(spark, str(tmp_path), f"{tmp_path}/out")
        assert_rows_equal(
            dicts(demand), run_statement(tmp_path, "stream_player_demand")
        )


def test_a_corrected_score_replaces_the_old_one_and_an_older_fetch_does_not(
    spark, tmp_path
):
    match = {"event": 1, "finished": True, "league_entry_1": 1, "league_entry_2": 2}
    for points, minute in ((50, 1), (52, 3), (40, 2)):
        scores = {"league_entry_1_points": points, "league_entry_2_points": 51}
        append_table_file(
            tmp_path, MATCHES, [match | scores | {"fetched_at": timestamp_at(minute)}]
        )
    table = jobs.stream_league_table(spark, str(tmp_path))
    shown = "team played points_for league_points league_position"
    assert collect_sorted_tuples(table, shown) == [(1, 1, 52, 3, 1), (2, 1, 51, 0, 2)]


def test_a_pick_that_is_moved_to_the_bench_counts_only_there(spark, tmp_path):
    write_test_table(
        tmp_path,
        SCORE_LINES,
        [{"element_id": 7, "gw": 1, "stat": "minutes", "points": 2}],
    )
    for pick in records(
        "position fetched_at", (1, timestamp_at(0)), (12, timestamp_at(1))
    ):
        append_table_file(
            tmp_path, PICKS, [pick | {"entry_id": 1, "gw": 1, "element": 7}]
        )
    totals = jobs.stream_manager_points(spark, str(tmp_path))
    assert collect_sorted_tuples(totals, "starter_points bench_points") == [(0, 2)]


def test_new_and_stored_picks_meet_in_one_shuffle(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    commit = KeyedTable.commit
    plans = []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def note_and_commit(table, rows, number):
        plans.append(physical_plan(rows))
        commit(table, rows, number)

    monkeypatch.setattr(KeyedTable, "commit", note_and_commit)
    write_test_table(
        tmp_path, SCORE_LINES, records("element_id gw stat points", (7, 1, "bonus", 2))
    )
    for picks in ([(1, 1, 7, 1), (2, 1, 7, 12)], [(1, 2, 7, 1), (1, 1, 7, 1)]):
        append_table_file(
            tmp_path, PICKS, records("entry_id gw element position", *picks)
        )
    totals = jobs.stream_manager_points(session, str(tmp_path))
    shown = "entry_id weeks starter_points bench_points"
    assert collect_sorted_tuples(totals, shown) == [(1, 2, 2, 0), (2, 1, 0, 2)]
    assert [len(re.findall(r"\) Exchange\n", plan)) for plan in plans] == [1, 1]


def test_batches_stay_within_the_byte_limit(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BATCH_LIMIT_SETTING, "1")
    for place in range(6):
        append_table_file(tmp_path, REQUESTS, [{"src_pos": place}])
    sizes, work_dir = [], f"{tmp_path}/out"
    stream = read_table_stream(session, REQUESTS, str(tmp_path), work_dir)
    process_available_batches(
        stream, work_dir, lambda batch, _: sizes.append(batch.count())
    )
    assert sizes == [1] * 6


def test_a_late_request_joins_two_sittings(spark, tmp_path):
    def after(*requests):
        append_table_file(tmp_path, REQUESTS, records("src_pos entry added", *requests))
        sittings = jobs.stream_transfer_sessions(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        return collect_sorted_tuples(sittings, "first_added requests")

    assert after((0, 1, timestamp_at(0)), (1, 1, timestamp_at(60))) == [
        (timestamp_at(0), 1),
        (timestamp_at(60), 1),
    ]
    assert after((2, 1, timestamp_at(30)), (3, 1, timestamp_at(90.001))) == [
        (timestamp_at(0), 3),
        (timestamp_at(90.001), 1),
    ]


def test_requests_far_apart_in_the_list_still_share_a_sitting(spark, tmp_path):
    requests = [
        (0, 1, timestamp_at(1)),
        (10**6, 1, timestamp_at(2)),
        (1, 1, timestamp_at(29)),
        (10**7, 1, timestamp_at(58)),
    ]
    append_table_file(
        tmp_path, REQUESTS, records("src_pos entry added", *requests, *requests)
    )
    sittings = jobs.stream_transfer_sessions(spark, str(tmp_path))
    assert collect_sorted_tuples(sittings, "first_added last_added requests") == [
        (timestamp_at(1), timestamp_at(58), 4)
    ]


def test_a_corrected_slot_replaces_a_signings_start_or_takes_it_back(spark, tmp_path):
    data, out = f"{tmp_path}/data", f"{tmp_path}/out"
    signing = {
        "entry": 5,
        "element_in": 10,
        "element_out": 11,
        "event": 1,
        "result": "a",
    }
    append_table_file(data, REQUESTS, [signing])
    deliveries = [
        (
            [
                (1, 3, timestamp_at(0)),
                (2, 3, timestamp_at(0)),
                (3, 12, timestamp_at(0)),
                (4, 1, timestamp_at(0)),
            ],
            [(1, 3), (2, 3)],
        ),
        (
            [
                (1, 4, timestamp_at(9)),
                (1, 7, timestamp_at(-9)),
                (2, 14, timestamp_at(9)),
                (3, 11, timestamp_at(9)),
            ],
            [(1, 4), (3, 11)],
        ),
    ]
    for slots, starts in deliveries:
        picks = records("gw position fetched_at", *slots)
        append_table_file(
            data, PICKS, [pick | {"entry_id": 5, "element": 10} for pick in picks]
        )
        assert (
            collect_sorted_tuples(
                jobs.stream_signing_starts(spark, data, out), "gw position"
            )
            == starts
        )


def test_signings_meet_picks_without_a_state_store_and_across_a_stop(
    spark, tmp_path, monkeypatch
):
    session = limited_session(spark, group_rows=1)
    commit = KeyedTable.commit
    data, out = tmp_path / "data", tmp_path / "out"
    for signed, picked in ((5, 6), (6, 5)):
        request = {
            "src_pos": signed,
            "entry": signed,
            "element_in": 10,
            "event": 1,
            "result": "a",
        }
        append_table_file(data, REQUESTS, [request, request])
        append_table_file(
            data,
            PICKS,
            records("entry_id gw element position", *[(picked, 2, 10, 3)] * 2),
        )

    def commit_and_stop(table, rows, number):
        commit(table, rows, number)
        if number == 1:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(KeyedTable, "commit", commit_and_stop)
        jobs.stream_signing_starts(session, str(data), str(out))
    starts = jobs.stream_signing_starts(session, str(data), str(out))
    assert collect_sorted_tuples(starts, "entry gw position") == [(5, 2, 3), (6, 2, 3)]
    assert not list(out.glob("*/checkpoint/state"))


def test_only_picks_of_weeks_with_signings_are_shuffled(spark, tmp_path, monkeypatch):
    session = limited_session(spark, group_rows=1)
    moved = []
    data, out = f"{tmp_path}/data", f"{tmp_path}/out"

    def note_and_spread(rows, *keys, row_count):
        if "position" in rows.columns:
            moved.extend(collect_sorted_tuples(rows, "season gw"))
        return spread(rows, *keys, row_count=row_count)

    def run(signed, picked):
        signing = {"src_pos": 0, "entry": 5, "element_in": 10, "result": "a"}
        pick = {"entry_id": 5, "element": 10, "position": 3}
        append_table_file(
            data,
            REQUESTS,
            [signing | row for row in records("season event", *signed)] * 2,
        )
        append_table_file(
            data, PICKS, [pick | row for row in records("season gw", *picked)] * 2
        )
        moved.clear()
        return collect_sorted_tuples(
            jobs.stream_signing_starts(session, data, out), "season gw"
        )

    monkeypatch.setattr(market, "spread", note_and_spread)
    picked = [(2030, 2), (2030, 9), (2031, 2), (2031, 9), (None, 2), (2030, None)]
    assert run([(2030, 1), (2032, 7), (2033, None), (None, 1)], picked) == [(2030, 2)]
    assert set(moved) == {(2030, 2)}
    assert run([(2031, 8)], [(2032, 9), (2032, 2)]) == [(2030, 2), (2031, 9), (2032, 9)]
    assert set(moved) == {(2031, 9), (2032, 9)}
