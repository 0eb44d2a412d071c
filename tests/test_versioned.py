"""Tests for replacing versioned tables while preserving earlier versions."""

import pytest

from dugout.concurrency import run_concurrently
from dugout.sources.tables import Table
from dugout.streaming.runner import process_available_batches, read_table_stream
from dugout.versioned import read_current, replace_table
from tests.support import collect_sorted_tuples

NUMBERS = Table("numbers", ("id",), "id bigint")


@pytest.fixture
def path(tmp_path):
    return NUMBERS.path(str(tmp_path))


def test_table_can_be_replaced_from_its_previous_version(spark, path, tmp_path):
    original_df = replace_table(spark.range(2), path)
    replace_table(original_df.selectExpr("id + 10 AS id"), path)
    assert collect_sorted_tuples(NUMBERS.read(spark, str(tmp_path)), "id") == [
        (10,),
        (11,),
    ]
    assert collect_sorted_tuples(original_df, "id") == [(0,), (1,)]


def test_failed_write_leaves_table_unchanged(spark, path):
    replace_table(spark.range(1), path)
    with pytest.raises(Exception, match="stopped"):
        replace_table(
            spark.range(9).filter("id < 8 OR raise_error('stopped') IS NULL"), path
        )
    assert collect_sorted_tuples(read_current(spark, path), "id") == [(0,)]
    replace_table(spark.range(0), path)
    assert read_current(spark, path).isEmpty()


def test_concurrent_writes_are_isolated(spark, path):
    writers = (
        lambda n=n: replace_table(spark.range(n, n + 2), path) for n in (0, 10, 20)
    )
    versions = [
        collect_sorted_tuples(df, "id") for df in run_concurrently(spark, *writers)
    ]
    assert versions == [[(n,), (n + 1,)] for n in (0, 10, 20)]
    assert collect_sorted_tuples(read_current(spark, path), "id") in versions


def test_refuses_to_overwrite_unversioned_data(spark, path, tmp_path):
    spark.range(1).write.parquet(path)
    (tmp_path / "notes").write_text("kept")
    for existing_path in (path, f"{tmp_path}/notes"):
        with pytest.raises(FileExistsError):
            replace_table(spark.range(5), existing_path)
    assert (
        read_current(spark, path).count() == 1
        and (tmp_path / "notes").read_text() == "kept"
    )


def test_stream_reads_only_current_version(spark, path, tmp_path):
    replace_table(spark.range(3), path)
    replace_table(spark.range(5, 7), path)
    work_dir, streamed_rows = f"{tmp_path}/work", []
    stream = read_table_stream(spark, NUMBERS, str(tmp_path), work_dir)
    process_available_batches(
        stream,
        work_dir,
        lambda batch_df, _: streamed_rows.extend(collect_sorted_tuples(batch_df, "id")),
    )
    assert sorted(streamed_rows) == [(5,), (6,)]
