"""Helpers for building small test tables and comparing results."""

import json
import math
import uuid
from collections import defaultdict
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from dugout.operators.lookups import BROADCAST_LIMIT_SETTING
from dugout.operators.skew import GROUP_LIMIT_SETTING
from dugout.statements import build_statement

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(minutes):
    """Return the timestamp `minutes` minutes after the start of the test season."""
    return datetime(2030, 8, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def _to_arrow_table(table, rows):
    """Build an Arrow table, defaulting to league 1 of 2030, sequential numbering and otherwise nulls."""
    columns = (column.split() for column in table.schema.split(","))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    defaults = {
        "season": 2030,
        "league_id": 1,
        "fetched_at": timestamp_at(0),
        "fixture_seq": 0,
    }
    rows_with_defaults = [
        {**defaults, "src_pos": n, "fetch_id": n, **row} for n, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(rows_with_defaults, schema)


def records(columns, *rows):
    """Convert tuples to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_df(spark, table, columns, *rows):
    """Create a DataFrame with the schema of a stored table."""
    return spark.createDataFrame(_to_arrow_table(table, records(columns, *rows)))


def write_test_table(data_dir, table, rows):
    """Write dicts as a single-file Parquet table."""
    pq.write_table(_to_arrow_table(table, rows), table.path(data_dir))


def append_table_file(data_dir, table, rows):
    """Append dicts to a table directory as a new Parquet file."""
    path = Path(table.path(data_dir))
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table, rows),
        path / f"delivery-{len(list(path.iterdir()))}.parquet",
    )


def make_fetch(feed, body, minute=0, status=200, **key_fields):
    """Build a fetch log record, serializing the body as JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "feed": feed,
        "body": text,
        "fetched_at": timestamp_at(minute),
        "http_status": status,
        **key_fields,
    }


def limited_session(spark, group_rows):
    """Create a session with a skew threshold of `group_rows` and broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set(GROUP_LIMIT_SETTING, str(group_rows))
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def physical_plan(rows):
    """Return a DataFrame's formatted physical plan."""
    explain = rows.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(rows._jdf.queryExecution(), "formatted")


def dicts(rows):
    """Collect a DataFrame as a list of dicts."""
    return rows.toArrow().to_pylist()


def _sort_nulls_first(tuples):
    def sort_key(row):
        rounded = (
            round(value, 7) if isinstance(value, float) else value for value in row
        )
        return [(value is not None, value) for value in rounded]

    return sorted(tuples, key=sort_key)


def collect_sorted_tuples(rows, columns):
    """Collect the space-separated columns of a DataFrame as tuples, sorted with nulls first."""
    return _sort_nulls_first(
        tuple(row.values()) for row in dicts(rows.select(columns.split()))
    )


def group_by_columns(rows, columns):
    """Group dicts by their values in the space-separated columns."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in columns.split())].append(row)
    return groups


def query_duckdb(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in a directory and return the rows as dicts."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return pa.table(connection.sql(sql)).to_pylist()


def run_statement(data_dir, name):
    """Run one of the library's SQL statements in DuckDB and return the rows as dicts."""
    return query_duckdb(data_dir, build_statement(name))


def assert_rows_equal(actual, expected):
    """Assert that two lists of dicts are equal, ignoring row order and rounding errors."""
    assert len(actual) == len(expected)
    if actual:
        assert list(actual[0]) == list(expected[0])
    pairs = zip(
        *(
            _sort_nulls_first(tuple(row.values()) for row in rows)
            for rows in (actual, expected)
        )
    )
    for actual_row, expected_row in pairs:
        assert actual_row == expected_row or all(
            a == b
            or (
                isinstance(a, float)
                and b is not None
                and math.isclose(a, b, abs_tol=1e-12)
            )
            for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def read_pointer_paths(site_dir, league_id=1, season=2030):
    """Read a league or season pointer file and return the part file paths for each output."""
    pointer_path = Path(site_dir, str(season), str(league_id or ""), "current.json")
    paths_by_output = json.loads(pointer_path.read_text())
    return {
        output: [Path(site_dir, path) for path in paths]
        for output, paths in paths_by_output.items()
    }


def current_paths(site_dir, output, league_id=1, season=2030):
    """Return the current file paths of one league output, in order, without using Spark."""
    return read_pointer_paths(site_dir, league_id, season)[output]


def read_league_files(site_dir, output, league_id=1, season=2030):
    """Read the current files of one league output as text, in order."""
    paths = current_paths(site_dir, output, league_id, season)
    return [pa.input_stream(path).read().decode() for path in paths]


@contextmanager
def started_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the block."""
    spark_context = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    spark_context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        spark_context.setLocalProperty("spark.jobGroup.id", None)
    spark_context._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += spark_context.statusTracker().getJobIdsForGroup(job_group)
