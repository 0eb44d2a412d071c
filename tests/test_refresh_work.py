"""Test that a refresh avoids extra shuffles, sorts and serialization without changing results."""

import json
import math
import re
from hashlib import sha256
from itertools import product

import pytest
from dugout.sinks.formats import csv_format, json_format, with_fragments
from dugout.sources import feeds
from dugout.sources.fetches import normalize_payloads, get_latest_valid_fetches
from dugout.sources.tables import LEAGUE_PAYLOADS
from tests.support import (
    assert_rows_equal,
    dicts,
    make_df,
    physical_plan,
    collect_sorted_tuples,
)

LINEUPS = [
    '{"picks":[{"element":10,"position":1},{"element":11}]}',
    '{"picks":[{"element":10,"position":1},{"element":10,"position":1},{"element":10},null]}',
    '{"picks":[]}',
    "{}",
]


def make_fetches_df(spark, *rows):
    payloads_df = make_df(
        spark, LEAGUE_PAYLOADS, "feed entry_id gw http_status body", *rows
    )
    return normalize_payloads(payloads_df, LEAGUE_PAYLOADS.name)


def sort_keys(df):
    """Return the key columns of each sort in the physical plan, in execution order."""
    sorts = re.findall(r"\) Sort.*\nInput .*\nArguments: (.*)", physical_plan(df))
    return [re.findall(r"(\w+)#", keys) for keys in sorts]


def test_fast_path_for_numeric_and_empty_fragments_matches_default_serialization(spark):
    values = [
        None,
        0.0,
        -0.0,
        2.5,
        -1e7,
        1e-4,
        2e23,
        1 / 3,
        math.nan,
        math.inf,
        -math.inf,
    ]
    data = list(product([None, "", "a,b"], [None, 1], [7], values))
    data = spark.createDataFrame(data, "name string, n int, id int, value double")
    schema = data.select("id", "value", "name", "n").schema
    fragments = {"_named": ["name", "n"]}
    format_builders = csv_format, json_format
    formats = [
        build("t", schema, {}, fragment_spec)
        for fragment_spec in (fragments, {})
        for build in format_builders
    ]
    serialized_rows = (
        with_fragments(data, fragments)
        .select(*(fmt.record for fmt in formats))
        .collect()
    )
    assert [row[:2] for row in serialized_rows] == [row[2:] for row in serialized_rows]
    assert "to_csv" not in physical_plan(
        with_fragments(data, {"_numbers": ["id", "value"]})
    )


def test_fetches_are_sorted_by_league_first(spark):
    keys = sort_keys(
        get_latest_valid_fetches(
            make_fetches_df(spark, ("details", None, None, 200, "{}"))
        )
    )
    assert keys and all(key[0] == "league_id" for key in keys)


def test_balance_scan_partitions_preserves_rows(spark):
    fetches_df = make_fetches_df(
        spark, *((feed, 5, 1, 200, "{}") for feed in ("lineups", "other", None) * 2)
    )
    assert_rows_equal(
        dicts(feeds.balance_scan_partitions(fetches_df)), dicts(fetches_df)
    )
