"""Test fetch validation and feed parsing. All payloads, including malformed ones, are synthetic."""

import json
import os

import pytest

from dugout.functions.documents import is_json_object
from dugout.sources import feeds
from dugout.sources.fetches import (
    get_latest_valid_fetches,
    read_fetches,
    get_rejected_fetches,
)
from dugout.sources.tables import SEASON_PAYLOADS
from tests.support import dicts, make_fetch, write_test_table, collect_sorted_tuples

VALID_JSON_OBJECTS = [
    "{}",
    ' \n{"a": {"b": [1, null]}}\n',
    '{"a": 1, "a": 2}',
    '{"seal": {"seal": "]"}}',
]
INVALID_JSON_OBJECTS = [
    *(None, "", "  ", "null", "7", '"text"', "[]", "[{}]", "<html>"),
    *("{", '{"a": "cut', '{"a": [1, 2}', '{"a": 1,}', '{"a": 1 "b": 2}', '{"a": tru}'),
    *("{} x", "{}{}", "{},{}", "{}]", '{},{"__end_of_document__":"0"}]', '{"a": ['),
    *('{"seal": {]"c": []}}', '{"a": {\f"c": []}}'),
    *(
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\t"}',
        '{"a": "\\x"}',
        "{/**/}",
    ),
]


@pytest.fixture
def logged(spark, tmp_path):
    def write_and_read_fetches(*fetches):
        write_test_table(tmp_path, SEASON_PAYLOADS, fetches)
        return read_fetches(spark, str(tmp_path), SEASON_PAYLOADS)

    return write_and_read_fetches


def test_is_json_object_accepts_only_a_single_strictly_valid_object(spark):
    bodies_df = spark.createDataFrame(
        [(body,) for body in VALID_JSON_OBJECTS + INVALID_JSON_OBJECTS], "body string"
    )
    validity_by_body = dict(
        collect_sorted_tuples(
            bodies_df.withColumn("ok", is_json_object("body")), "body ok"
        )
    )
    assert validity_by_body == dict.fromkeys(VALID_JSON_OBJECTS, True) | dict.fromkeys(
        INVALID_JSON_OBJECTS, False
    )


def test_latest_valid_fetch_is_selected_even_if_body_is_empty_object(logged):
    catalogue = {"elements": [{"id": 1}]}
    fetches_df = logged(
        make_fetch("catalogue", catalogue, minute=5),
        make_fetch("catalogue", {}, minute=5),
        make_fetch("catalogue", catalogue, minute=1),
        make_fetch("catalogue", catalogue, minute=9, status=503),
        make_fetch("catalogue", '{"elements": [', minute=9),
        make_fetch("catalogue", "", minute=9),
        make_fetch("catalogue", None, minute=9, status=None),
    )
    assert collect_sorted_tuples(get_latest_valid_fetches(fetches_df), "fetch_id") == [
        (1,)
    ]
    assert feeds.players(get_latest_valid_fetches(fetches_df)).isEmpty()
    rejection_reasons = dict(
        collect_sorted_tuples(get_rejected_fetches(fetches_df), "fetch_id verdict")
    )
    assert rejection_reasons == {
        3: "http_error",
        4: "malformed",
        5: "empty",
        6: "no_response",
    }


def test_score_lines_are_parsed_from_first_element_of_each_fixture(logged):
    line = {"stat": "minutes", "points": 2, "value": 90, "name": "Time", "unknown": [1]}
    players = {
        "10": {"explain": [[[line], 7], [[{"stat": "bonus"}, line], [line]]]},
        "20": {"explain": [[], None, [None, 1], [[], 2], [[line]]]},
        "30": {"explain": None},
        "40": {},
        "50": None,
    }
    bodies = [
        {"elements": players},
        {"elements": []},
        {"elements": None},
        {"elements": 3},
        {},
    ]
    fetches_df = logged(
        *(make_fetch("live", body, gw=gw) for gw, body in enumerate(bodies, 1))
    )
    assert collect_sorted_tuples(
        feeds.score_lines(fetches_df), "gw element_id fixture_seq src_pos stat points"
    ) == [
        (1, 10, 0, 0, "minutes", 2),
        (1, 10, 1, 0, "bonus", None),
        (1, 10, 1, 1, "minutes", 2),
        (1, 20, 4, 0, "minutes", 2),
    ]


def test_clubs_parser_tolerates_missing_teams_and_ids(logged):
    bodies = [{"elements": []}, {"teams": [{"short_name": "AAA"}, {"id": 2}]}]
    fetches_df = logged(
        *(make_fetch("catalogue", body, season=n) for n, body in enumerate(bodies))
    )
    assert dicts(feeds.clubs(fetches_df)) == [
        {"season": 1, "id": 2, "short_name": None}
    ]
